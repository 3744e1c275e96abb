"""The operators on documents against brute-force versions."""

from __future__ import annotations

import collections
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from texts import WORD, prose
from tokenizers import Tokenizer

from dockyard.llm.licenses import NOTICES, Notices, license_notices
from dockyard.llm.line_dedup import remove_repeated_lines
from dockyard.llm.packing import pack_documents, packing_plan
from dockyard.llm.passages import remove_copied_passages
from dockyard.llm.sentencepiece_codec import Codec, decode_ids, encode_texts
from dockyard.llm.simhash import equal_bits, keep_one_per_group, simhash_groups, within_distance
from dockyard.llm.token_counts import count_tokens, stored_counts
from dockyard.llm.word_ids import tokenizer_path
from dockyard.llm.words import text_slices


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def simhash(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    group = {a: a for a in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_simhash_groups(docs, rows, empty):
    prints = {r[0]: simhash(r[1]) for r in rows}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = smallest_reachable(prints, links)
    found = by_id(simhash_groups(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {
        i: (f"{p:016x}", groups[i]) for i, p in prints.items()
    }
    kept = keep_one_per_group(docs, simhash_groups(docs))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(groups.values())
    assert simhash_groups(empty).count() == 0


@pytest.mark.parametrize(("distance", "segments"), [(0, 16), (1, 16), (3, 16), (3, 8), (5, 16), (20, 16), (40, 16), (63, 64)])
def test_fingerprints_in_distance_share_a_bucket(distance, segments):
    rng = np.random.default_rng(distance)
    masks = [m % (1 << 64) for m in equal_bits(distance, segments)]
    width = 64 // segments
    a = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, distance + 1), False)) for _ in a]
    b = a ^ np.array(flips, np.uint64)
    found = np.zeros(len(a), bool)
    for start in range(segments):
        turned = [(x >> start * width | x << (64 - start * width)) % (1 << 64) for x in flips]
        shared = np.array([any(not x & m for m in masks) for x in turned])
        found |= shared & within_distance(a, b, np.full(len(a), start), distance, segments)
    assert found.all()


def test_simhash_links_in_large_buckets(spark, monkeypatch):
    """Fingerprints within chains of few bits, in groups split into many small parts."""
    from dockyard.llm import links, simhash as module

    rng = np.random.default_rng(1)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    for _ in range(260):
        prints.append(prints[int(rng.integers(0, len(prints)))] ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), False)))
    table = spark.createDataFrame(
        [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "doc_id long, fp long"
    )
    monkeypatch.setattr(module, "fingerprints", lambda docs, words: table)
    monkeypatch.setattr(module, "in_bounded_groups", lambda *a: links.in_bounded_groups(*a, part_rows=7))
    pairs = [(a, b) for a, b in itertools.combinations(range(300), 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    found = {r["doc_id"]: r["component_id"] for r in simhash_groups(table).collect()}
    assert found == smallest_reachable(range(300), pairs)


def test_copied_passages(docs, rows, empty):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    found = by_id(remove_copied_passages(docs))
    removed = 0
    for i, text in ((r[0], r[1]) for r in rows):
        gone = {k + j for k in range(len(words[i]) - 49) if first[tuple(words[i][k : k + 50])] < i for j in range(50)}
        removed += len(gone)
        row = found[i]
        assert (row["n_words"], row["n_removed_words"]) == (len(words[i]), len(gone)), i
        assert WORD.findall(row["text"] or "") == [w for k, w in enumerate(words[i]) if k not in gone]
        assert gone or row["text"] == text
    assert removed > 1000
    assert remove_copied_passages(empty).count() == 0


def test_repeated_lines(spark, docs, empty):
    texts = {
        1: "a\nb\nc\nd", 2: "x\na\nb\n\nc \ny", 3: "b\nc\nd", 4: "q\nq\nq\nq\nq", 5: "a\nb\nz", 6: None, 7: "", 8: "a\n b\nc\nd\nb\nc\nd\ne"
    }
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, parts string")
    found = by_id(remove_repeated_lines(df))
    assert {i: r["text"] for i, r in found.items()} == {
        1: "a\nb\nc\nd", 2: "x\ny", 3: "", 4: "q", 5: "a\nb\nz", 6: None, 7: "", 8: "e"
    }
    assert {i: r["n_removed_lines"] for i, r in found.items()} == {1: 0, 2: 4, 3: 3, 4: 4, 5: 0, 6: 0, 7: 0, 8: 7}
    assert all(r["parts"] == "x" for r in found.values())

    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    seen, expected = set(), {}
    for i in sorted(rows):
        lines = (rows[i] or "").split("\n")
        filled = [k for k, x in enumerate(lines) if x.strip(" \t\r\x0b\x0c")]
        gone = set()
        for k in range(len(filled) - 2):
            window = tuple(lines[x].strip(" \t\r\x0b\x0c") for x in filled[k : k + 3])
            if window in seen:
                gone |= set(filled[k : k + 3])
            seen.add(window)
        expected[i] = [lines[k] for k in filled if k not in gone]
    result = {i: [x for x in (r["text"] or "").split("\n") if x.strip(" \t\r\x0b\x0c")] for i, r in by_id(remove_repeated_lines(docs)).items()}
    assert result == expected
    assert remove_repeated_lines(empty).count() == 0


def test_packing(docs, rows, empty):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = pack_documents(docs, path, keep_ids=True).collect()
    pieces = collections.defaultdict(list)
    for r in found:
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and len(r["ids"]) == r["length"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["ids"]))
    for i, text in ((r[0], r[1]) for r in rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert sorted(pieces[i]) == [(k, s, ids[s : s + 2048]) for k, s in enumerate(range(0, len(ids), 2048))], text
    places = collections.defaultdict(list)
    for r in found:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [0, *itertools.accumulate(n for _, n in own)][:-1] and sum(n for _, n in own) <= 2048
    assert len(places) == -(-sum(r["length"] for r in found) // 2048)
    assert pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("seed", range(12))
def test_packing_plan_is_best_for_small_cases(seed):
    """Against every way to fill sequences of 12 tokens."""
    rng = np.random.default_rng(seed)
    lengths = sorted((int(x) for x in rng.integers(1, 13, 8)), reverse=True)

    def fewest(rest, rooms):
        if not rest:
            return len(rooms)
        fits = {r: i for i, r in enumerate(rooms) if r >= rest[0]}
        tries = [fewest(rest[1:], [*rooms[:i], r - rest[0], *rooms[i + 1 :]]) for r, i in fits.items()]
        return min([*tries, fewest(rest[1:], [*rooms, 12 - rest[0]])])

    plan = packing_plan(dict(collections.Counter(lengths)), 12)
    assert max(plan["sequence"] + plan["width"]) <= fewest(lengths, [])


def test_token_counts(spark, docs, rows, empty, scratch):
    path, cache = tokenizer_path("word_bpe_49k.json"), f"{scratch}/counts"
    library = Tokenizer.from_file(path)
    expected = {r[0]: len(library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows}
    for _ in range(2):  # the second time from the stored counts alone
        found = by_id(count_tokens(docs, path, cache))
        assert {i: r["n_tokens"] for i, r in found.items()} == expected
        stored = stored_counts(spark, cache)
        assert stored.count() == stored.select("content").distinct().count()
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in found.values())
    assert {i: r["n_bytes"] for i, r in found.items()} == {r[0]: len((r[1] or "").encode()) for r in rows}
    model = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    found = by_id(count_tokens(docs, model, cache))
    assert {i: r["n_tokens"] for i, r in found.items()} == {r[0]: len(library.encode(r[1] or "")) for r in rows}
    assert count_tokens(empty, path, f"{scratch}/none").count() == 0


def test_sentencepiece_codec(docs, rows, empty):
    model = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    encoded = encode_texts(docs, model)
    assert {i: r["ids"] for i, r in by_id(encoded).items()} == {r[0]: library.encode(r[1] or "") for r in rows}
    assert encoded.where("not decoded_equal").count() == 0
    assert {i: r["text"] for i, r in by_id(decode_ids(encoded, model)).items()} == {r[0]: r[1] or "" for r in rows}
    assert encode_texts(empty, model).count() == 0


def test_new_words_are_encoded_in_one_batch():
    """All words of a slice go to the library's threads together, and only once."""
    codec = Codec(tokenizer_path("piece_bpe_32k.model"))
    tokenizer, sizes = codec.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, units, **options):
            sizes.append(len(units))
            return tokenizer.encode_batch_fast(units, **options)

        def __getattr__(self, name):
            return getattr(tokenizer, name)

    codec.tokenizer = Recorder()
    texts = ["one two  three", " ", "", "two ▁one  ", "naïve 😀 three"]
    for _ in range(2):
        for _, _, part in text_slices(pa.array(texts)):
            ids, cuts = codec.encode(part)
            assert [ids[a:b].tolist() for a, b in itertools.pairwise(cuts)] == codec.original.encode(texts)
    assert len(sizes) == 1 and sizes[0] > 5


def test_license_notices(spark, empty):
    rng = random.Random(4)
    texts = {i: f"{prose(rng, 200)}\n{notice}\n{prose(rng, 90)}" for i, notice in enumerate(NOTICES.values())}
    long = NOTICES["BSD-3-Clause"].replace("conditions are met", "rules are kept")
    texts |= {120: long, 121: "licensed UNDER the Apache license version 2.0", 122: "Released under the", 123: None, 124: "", 125: prose(rng, 500)}
    found = license_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    expected = {(i, name) for i, name in enumerate(NOTICES)} | {(120, "BSD-3-Clause"), (121, "Apache-2.0")}
    assert {(r["doc_id"], r["license"]) for r in found} == expected
    assert license_notices(empty).count() == 0


def test_common_licenses_are_told_apart(spark):
    """Licence texts as they stand in source files; the names in them are made up."""
    two = """Copyright (c) 2020, Jo Doe. Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. """
    three = """3. Neither the name of Doe Works nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission. """
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    gnu = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by
    the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
    texts = {
        "BSD-2-Clause": two + end, "BSD-3-Clause (names)": two + three + end, "All rights reserved": "(c) Doe. All Rights Reserved",
        "GPL-2.0": gnu.format("General Public License", 2), "GPL-3.0 (program)": gnu.format("General Public License", 3),
        "LGPL-2.1": gnu.format("Lesser General Public License", 2.1), "LGPL-3.0": gnu.format("Lesser General Public License", 3),
        "AGPL-3.0": gnu.format("Affero General Public License", 3),
    }
    found = license_notices(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == sorted((name, name) for name in texts)


def test_notices_cut_short_are_not_missed():
    """Notices just longer than a power of two shingles, of which a little over 80 % stand in each text."""
    rng = random.Random(9)
    notices = {f"{i:04}": [f"notice{i}x{k}" for k in range(37)] for i in range(3000)}
    texts = [" ".join([*(f"w{rng.random()}" for _ in range(50)), *words[:31], *(f"w{rng.random()}" for _ in range(50))]) for words in notices.values()]
    known = Notices({name: " ".join(words) for name, words in notices.items()})
    found = [at + t == i for at, _, part in text_slices(pa.array(texts)) for t, i, _ in known.find(part, 0.8)]
    assert len(found) == len(texts) and all(found)


def test_rows_without_an_id_and_clashing_columns(spark, scratch):
    """Rows without a doc_id keep their texts and are counted; columns named like inner ones survive."""
    text = "\n".join(f"word{i} and{i} more{i} lines{i}" for i in range(30))
    rows = [(1, text), (2, text), (None, text), (None, f"{text} tail"), (None, None), (3, None)]
    taken = ["_doc_id", "_RUNS", "_lines", "_parts", "_kept", "__kept", "a", "fp", "first", "window"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", *(F.lit("mine").alias(c) for c in taken))
    for cut in (remove_repeated_lines(docs), remove_copied_passages(docs)):
        found = cut.collect()
        assert all(r[c] == "mine" for r in found for c in taken)
        left = sorted(((r["doc_id"], (r["text"] or "").strip()) for r in found), key=str)
        assert left == sorted([(1, text), (2, ""), (None, text), (None, f"{text} tail"), (None, ""), (3, "")], key=str)
    path = tokenizer_path("word_bpe_49k.json")
    counts = count_tokens(docs, path, f"{scratch}/counts").collect()
    full = Tokenizer.from_file(path)
    expected = [len(full.encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    assert sorted(r["n_tokens"] for r in counts) == sorted(expected)
    assert keep_one_per_group(docs, simhash_groups(docs)).columns == docs.columns


def test_results_keep_repeated_rows(docs):
    """Rows that stand twice are returned twice."""
    twice = docs.unionByName(docs.where(F.col("doc_id") < 100))
    n = twice.count()
    assert simhash_groups(twice).count() == n
    assert remove_copied_passages(twice).count() == n
    assert remove_repeated_lines(twice).count() == n
    assert pack_documents(twice, tokenizer_path("word_bpe_49k.json")).where("piece = 0").count() == n
