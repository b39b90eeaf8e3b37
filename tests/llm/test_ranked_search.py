"""Ranked documents against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from metermill.llm import ranked_search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs, items, count):
    found = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    n_docs, total = sum(bool(tf) for _, tf in found), sum(sum(tf.values()) for _, tf in found)
    df = Counter(t for _, tf in found for t in tf)
    out = Counter()
    for item_id, text, *_ in items:
        ranked = []
        for doc_id, tf in found:
            norm = 100 - 25 + 25 * sum(tf.values()) * n_docs // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * tf[t] // (1000 * tf[t] + 12 * norm)) for t in terms(text) if t in tf
            )
            if score > 0:
                ranked.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(ranked, key=lambda x: (x[0], x[1], x[2] or 0))[:count], 1):
            out[item_id, rank, doc_id, -score] += 1
    return out


@pytest.fixture(params=[None, 300])
def index_entries(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(ranked_search, "INDEX_ENTRIES", request.param)
        monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
        monkeypatch.setattr(ranked_search, "QUERIES_PER_BLOCK", 7)


def test_equals_scoring_everything(spark, index_entries):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Été", "漢字", "A-b", "don't", "X9"]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.randint(0, 60)), "x") for i in range(300)]
    docs += [(300 + i, docs[7][1], "x") for i in range(40)]  # ties
    docs += [(None, docs[7][1], "x"), (5, docs[7][1], "x"), (5, docs[7][1], "x"), (400, None, "x"), (401, " .,", "x"), (402, text(40_000), "x")]
    items = [(i, text(rng.randint(1, 12)), 0) for i in range(20)] + [(0, docs[7][1], 0), (None, "w1 W1 w2", 0), (21, None, 0), (22, "", 0), (23, "unknown", 0)]
    got = ranked_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3), spark.createDataFrame(items, "item_id long, text string, rank int")
    )
    assert Counter(map(tuple, got.collect())) == score_all(docs, items, 20)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).collect() == []
    assert ranked_search.best_documents(docs, items.limit(0)).collect() == []
    assert ranked_search.best_documents(docs.selectExpr("doc_id", "'' AS text"), items).collect() == []
