"""Search against brute force, whitening against numpy's components, languages on held-out rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dockyard.llm import language_id, lexical_search
from dockyard.llm.language_id import identify_languages, train_language_model
from dockyard.llm.lexical_search import search_documents
from dockyard.llm.whitening import fit_whitening, principal_components, whiten
from dockyard.llm.words import text_slices

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def brute_force(docs: dict, text: str | None, most: int = 20) -> list[tuple[int, int]]:
    counts = {i: Counter(terms(t)) for i, t in docs.items() if terms(t)}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    scores = {}
    for i, c in counts.items():
        m = 75 + 25 * c.total() * n_docs // n_terms
        scores[i] = sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            for t in terms(text) if c[t]
        )
    return sorted(((i, s) for i, s in scores.items() if s), key=lambda r: (-r[1], r[0]))[:most]


@pytest.fixture(scope="module")
def library(docs, rows):
    """Made-up texts over few words, so that common and rare ones meet in many documents, after the small corpus."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = {r[0]: r[1] for r in rows}
    for i in range(500):
        text = " ".join(rng.choices(words, weights, k=rng.choice([5, 60, 200])))
        texts[10_000 + i] = texts[10_000 + i - 1] if i % 9 == 4 else text
    asked = [" ".join(rng.choices(words, weights, k=k)) for k in (1, 2, 7, 30, 80, 80)]
    asked += [None, "", "...", "nowhere", "W1 w1 w1 W200", "Ünï cödé, two", texts[10_003]]
    return texts, asked


@pytest.mark.parametrize("postings", [700, 2_000_000])
def test_search_equals_brute_force(spark, library, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "POSTINGS_AT_ONCE", postings)
    texts, asked = library
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()] + [(None, "w1 w2", "x", 1)],
                                 "doc_id long, text string, score string, rank int").repartition(3)
    items = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(asked)] + [(3, asked[3], "x")],
                                  "item_id int, text string, terms string")
    found = search_documents(docs, items).orderBy("item_id", "rank").collect()
    for i, text in enumerate(asked):
        got = [(r["doc_id"], r["score"]) for r in found if r["item_id"] == (i or None)]
        assert got == brute_force(texts, text), text
        assert [r["rank"] for r in found if r["item_id"] == (i or None)] == list(range(1, len(got) + 1))
    assert search_documents(docs.where("false"), items).count() == 0
    assert search_documents(docs, items.where("false")).count() == 0


def test_queries_in_blocks_find_the_same(spark, library, monkeypatch):
    texts, asked = library
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(asked)), "item_id int, text string")
    whole = search_documents(docs, items).collect()
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 5)
    assert sorted(search_documents(docs, items).collect()) == sorted(whole)


def test_pair_bounds_are_tighter_and_safe():
    largest = {(0, 0): 10, (1, 1): 20, (0, 1): 24, (2, 2): 30}
    query = lexical_search._bounded(np.array([0, 1, 2]), np.array([1, 3, 1]), largest, {(0, 1): 7})
    assert query.bounds.tolist() == [0, 10, 24 + 2 * 20, 24 + 2 * 20 + 30]
    assert query.least == 7


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [2] * 6, [7, 1e-9, 0], [1, 1 - 1e-15, 0.5], [4]])
def test_components_of_a_matrix(values):
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    a = turn @ np.diag(values) @ turn.T
    found, vectors = principal_components((a + a.T) / 2)
    assert np.allclose(found, values, atol=1e-14 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-14)
    assert np.allclose(vectors @ np.diag(found) @ vectors.T, a, atol=1e-14 * max(values))


def test_whitening(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 20)) * np.linspace(0.05, 0.4, 20)).astype(np.float32)
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 200, 0)])  # a third are copies of one
    odd = [None, [], [None, *[0.1] * 19], [float("nan")] * 20, [float("inf")] * 20, [1.0, 2.0]]
    given = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    given.append((None, vectors[5].tolist(), "x"))
    df = spark.createDataFrame(given, "vec_id long, embedding array<float>, component string").repartition(4)
    found = whiten(df, fit_whitening(df)).collect()

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, parts = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    assert len(found) == 16 * (len(vectors) + 1)
    assert {r["vec_id"] for r in found} == {*range(len(vectors)), None}
    for r in found:
        i, k = 5 if r["vec_id"] is None else r["vec_id"], r["component"]
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i], sums, strict=True))
        want = ((x[i] - 1_000_000) - (sums / n - 1_000_000)) @ parts[:, -k] / np.sqrt(values[-k])
        assert abs(abs(r["whitened"]) - abs(want)) < 1e-8
        assert abs(r["explained"] / (values[-k] / values.sum()) - 1) < 1e-9
        assert r["identity_error"] < 1e-9
    few = df.where("vec_id < 3")
    assert {r["component"] for r in whiten(few, fit_whitening(few)).collect()} == {1, 2}
    for none in (df.where("vec_id = 1"), df.where("vec_id = 1000"), df.where("false")):
        assert whiten(none, fit_whitening(none)).count() == 0


# Made-up languages: words are built from syllables of their own, and some that all share.
SYLLABLES = {"aa": "ka to mi ru se", "bb": "sch ein ich ung to", "cc": "ção que nh mi se", "dd": "жи ка ро то да"}


def made_up(rng: random.Random, language: str, n: int) -> str:
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def test_sequences_of_long_texts_are_the_same_in_parts(monkeypatch):
    column = pa.array(["Ab 12", "", "x", "abcdefgh" * 9])
    found = []
    for size in (7, 1 << 20):
        monkeypatch.setattr(language_id, "BYTES_AT_ONCE", size)
        texts = next(text_slices(column))[2]
        found.append({pair for part in language_id.grams(texts) for pair in zip(*(v.tolist() for v in part), strict=True)})
    assert found[0] == found[1] and len({g for t, g in found[0] if t == 3}) == 24


def test_languages(spark, docs, empty):
    rng = random.Random(6)
    given = []
    for i in range(900):
        language = rng.choices(list(SYLLABLES), [20, 5, 2, 1])[0]
        given.append((i, made_up(rng, language, rng.choice([4, 30, 300])), language if i % 10 else None, language))
    texts = spark.createDataFrame(given, "doc_id long, text string, lang string, held_out string").repartition(5)
    model = train_language_model(texts)
    assert model.languages == tuple(SYLLABLES)
    found = {r["doc_id"]: r for r in identify_languages(texts, model).collect()}
    assert all(found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i in found)
    held = [r for r in given if found[r[0]]["held_out"]]
    assert len(held) > 150 and sum(found[r[0]]["lang_pred"] == r[3] for r in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in found.values())

    odd = [(1, None), (2, ""), (3, " 12 \n--"), (4, "٣ 😀"), (5, "ж"), (None, made_up(rng, "bb", 9)),
           (7, made_up(rng, "cc", 900_000)), (7, "ka"), (7, "ka")]
    judged = [tuple(r) for r in identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()]
    names = sorted((str(i), lang) for i, _, lang, _ in judged)
    assert names == sorted([("1", "und"), ("2", "und"), ("3", "und"), ("4", "und"), ("5", "dd"), ("None", "bb"), ("7", "cc"),
                            ("7", "aa"), ("7", "aa")])
    assert identify_languages(docs, model).count() == docs.count()
    assert identify_languages(empty, model).count() == 0
    assert train_language_model(texts.where("lang IS NULL")) is None
    assert {r["lang_pred"] for r in identify_languages(texts, None).collect()} == {"und"}
