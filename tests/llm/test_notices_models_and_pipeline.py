"""Licence notices at any place, models built by hand, and the queries and pipeline over a small corpus."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from texts import WORD, prose

from dockyard.llm import queries
from dockyard.llm.licenses import NOTICES, license_notices
from dockyard.llm.quality_model import score_quality, train_quality_model
from dockyard.llm.sentencepiece_codec import decode_ids, encode_texts

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""


def shingles(text: str) -> set[tuple]:
    words = re.findall("[a-z0-9]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_a_notice_is_found_wherever_it_starts(spark):
    rng = random.Random(1)
    before, after = prose(rng, 130).split(" "), prose(rng, 60)
    texts = [f"{' '.join(before[:i])} {MIT} {after}" for i in range(120)] + [prose(rng, 90) for _ in range(20)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {(r["doc_id"], r["license"]) for r in license_notices(df).collect()}
    exact = {(i, name) for i, text in enumerate(texts) for name, notice in NOTICES.items()
             if (own := shingles(notice)) and len(own & shingles(text)) >= 0.8 * len(own)}
    assert found == exact == {(i, "MIT (permission)") for i in range(120)}


def hand_made_model(path: str, tidy: bool) -> None:
    """A unigram model of a few pieces, many of equal score, without any training."""
    model = sentencepiece_model_pb2.ModelProto()
    kinds = {"<unk>": 2, "<s>": 3, "</s>": 3} | {f"<0x{i:02X}>": 6 for i in range(256)}
    for piece in [*kinds, "▁", *"abcdeé", "ab", "bc", "cd", "▁a", "▁ab", "abc", "de", "e▁a"]:
        model.pieces.add(piece=piece, score=0.0 if piece in kinds else -float(len(piece)), type=kinds.get(piece, 1))
    model.trainer_spec.model_type = 1
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = tidy
    model.normalizer_spec.escape_whitespaces = True
    with open(path, "wb") as file:
        file.write(model.SerializeToString())


@pytest.mark.parametrize("tidy", [False, True])
def test_unigram_models(spark, scratch, tidy):
    path = os.path.join(scratch, "hand.model")
    hand_made_model(path, tidy)
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdeé  x\n😀", k=rng.randint(0, 40))) for _ in range(300)] + ["", " ", "abcabc de"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    encoded, original = encode_texts(df, path), SentencePieceProcessor(model_file=path)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    back = {r["doc_id"]: r["text"] for r in decode_ids(encoded, path).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["ids"] == original.encode(text), text
        assert rows[i]["decoded_equal"] == (back[i] == text)
        assert back[i] == (re.sub(" +", " ", text).strip(" ") if tidy else text)


def test_quality_is_learnt_if_every_document_is_labelled(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 80) if i % 3 else "$$ | ".join(prose(rng, 60).split())) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows], "doc_id long, quality int")
    held = [r for r in score_quality(texts, train_quality_model(texts, labels)).collect() if r["held_out"]]
    assert sum(r["predicted"] == (r["doc_id"] % 3 > 0) for r in held) >= 0.95 * len(held) > 60


def test_copied_passages_leave_the_right_words(spark, sf0001):
    """Every window of 50 words that starts in an earlier document, by brute force over whole texts."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    found, seen = {r["doc_id"]: r for r in queries.documents_without_copied_passages(spark, sf0001).collect()}, set()
    for doc_id, text in docs:
        words = WORD.findall(text or "")
        windows = [" ".join(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert tuple(found[doc_id])[1:] == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_pipeline(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf0001).collect()
    assert {r["doc_id"] for r in packed} < {r["doc_id"] for r in docs.select("doc_id").collect()}
    used: dict[int, list[tuple[int, int]]] = {}
    for r in packed:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in used.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
