"""Quality model and rules on held-out rows; embedding groups against all pairs."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from texts import WORD, prose

from dockyard.llm.boosted_trees import train
from dockyard.llm.embedding_dedup import embedding_groups
from dockyard.llm.quality_model import score_quality, train_quality_model
from dockyard.llm.quality_rules import keep_good_documents, quality_report, train_quality_rules


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up documents, good ones of prose and bad ones of fragments and signs; half of them labelled."""
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(600):
        good = i % 5 > 0
        text = prose(rng, 80)
        texts.append((i, text if good else " | ".join(w + "$$" for w in text.split())))
        if i % 2:
            labels.append((i, int(good)))
    return (spark.createDataFrame(texts, "doc_id long, text string").repartition(4),
            spark.createDataFrame(labels, "doc_id long, quality int"))


def test_quality_model(judged, docs, empty):
    texts, labels = judged
    model = train_quality_model(texts, labels)
    assert 0.65 < model.prior < 0.95  # four fifths are good
    held = [r for r in score_quality(texts, model).collect() if r["held_out"]]
    assert len(held) > 80
    assert sum(r["predicted"] == (r["doc_id"] % 5 > 0) for r in held) >= 0.97 * len(held)
    scores = [r["score"] for r in score_quality(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert score_quality(empty, train_quality_model(empty, labels)).count() == 0


def test_quality_rules(judged, docs, rows, empty):
    texts, labels = judged
    rules = train_quality_rules(texts, labels)
    kept = {r["doc_id"] for r in keep_good_documents(texts, rules).collect()}
    assert sum((i in kept) == (i % 5 > 0) for i in range(600)) >= 590
    found = {r["doc_id"]: r for r in quality_report(docs, rules).collect()}
    for i, text in ((r[0], r[1] or "") for r in rows):
        words = WORD.findall(text)
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        row = found[i]
        assert tuple(row)[1:6] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        ), i
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])
    same = keep_good_documents(docs, rules)
    assert same.columns == docs.columns
    assert {r["doc_id"] for r in same.collect()} == {i for i, r in found.items() if r["kept"]}
    assert quality_report(empty, train_quality_rules(empty, labels)).count() == 0


def test_trees_keep_their_constraints():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 3))
    y = (x[:, 0] + np.sin(3 * x[:, 1]) + 0.5 * rng.normal(size=3000) > 0).astype(int)
    trees = train(x, y, np.array([1, -1, 0]))
    base = rng.normal(size=(200, 3))
    steps = np.linspace(-3, 3, 40)
    for feature, sign in ((0, 1), (1, -1)):
        lines = np.repeat(base, len(steps), 0)
        lines[:, feature] = np.tile(steps, len(base))
        assert (sign * np.diff(trees.margin(lines).reshape(len(base), -1), axis=1) >= -1e-9).all()
    assert ((trees.probability(x) > 0.5) == y).mean() > 0.7


def test_embedding_groups(spark, monkeypatch):
    from dockyard.llm import embedding_dedup, links

    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 16))
    near = base[rng.integers(0, 300, 300)] + 0.035 * rng.normal(size=(300, 16))
    hot = base[0] + 0.04 * rng.normal(size=(150, 16))
    vectors = [v.tolist() for v in np.concatenate([base, near, hot, base[:60], 3 * base[60:80]])]
    labels = [int(i) % 3 for i in rng.integers(0, 2, len(vectors))]
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf")] * 16, vectors[0], [1.0, 2.0], []]
    labels += [0, 0, 0, 0, 0, None, 0, 0]
    order = rng.permutation(len(vectors)).tolist()
    rows = [(k, vectors[i], labels[i], "x") for k, i in enumerate(order)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, copies string").repartition(4)
    monkeypatch.setattr(embedding_dedup, "in_bounded_groups", lambda *a: links.in_bounded_groups(*a, part_rows=40))
    found = {r["vec_id"]: r for r in embedding_groups(df, cell_rows=60).collect()}
    assert len(found) == len(rows)

    usable = {k: np.array(v) / np.linalg.norm(v) for k, v, label, _ in rows
              if v and label is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)}
    label = {r[0]: r[2] for r in rows}
    pairs = [(a, b) for a, b in itertools.combinations(usable, 2) if label[a] == label[b] and usable[a] @ usable[b] >= 0.98]
    degree = Counter(itertools.chain.from_iterable(pairs))
    assert sum(r["n_links"] for r in found.values()) >= 0.99 * 2 * len(pairs) > 5000
    assert all(r["n_links"] <= degree[i] for i, r in found.items())
    group = {k: k for k in found}
    for _ in range(20):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    assert sum(found[i]["component_id"] == group[i] for i in found) >= 0.99 * len(found)
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())
    assert embedding_groups(df.where("false")).count() == 0


@pytest.mark.parametrize("kind", ["float", "double"])
def test_no_link_of_a_hot_group_is_missed(spark, kind):
    """A third of the vectors are near copies of one, many times more than a cell holds."""
    rng = np.random.default_rng(6)

    def near(vectors, noise):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) + noise * rng.normal(size=vectors.shape)

    base = rng.normal(size=(1200, 32))
    vectors = np.concatenate([base, near(base[:800], 0.03), near(np.repeat(base[:1], 1000, 0), 0.025)]).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], f"vec_id long, embedding array<{kind}>, label int")
    found = {r["vec_id"]: r["n_links"] for r in embedding_groups(df.repartition(4), cell_rows=30).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98).sum(1) - 1
    assert 0.2 < (linked[2000:] / 1000).mean() < 0.98
    assert [found[i] for i in range(len(vectors))] == linked.tolist()


def test_vectors_without_an_id_stand_alone(spark):
    rows = [(2, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (None, [1.0, 0.001], 1), (5, [1.0, 0.002], 1), (7, [0.0, 1.0], 1)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = [tuple(r)[:4] for r in embedding_groups(docs).collect()]
    expected = [(2, 1, 2, True), (5, 1, 2, False), (7, 0, 7, True), (None, 0, None, True), (None, 0, None, True)]
    assert sorted(found, key=str) == sorted(expected, key=str)
