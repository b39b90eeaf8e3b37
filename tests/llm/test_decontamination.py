"""Copies of test items in made-up texts: verbatim and edited ones are found, other texts are left alone."""

from __future__ import annotations

import random

import numpy as np

from metermill.llm import decontamination


def smith_waterman(a, weights, b):
    rows = [[0.0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (weights[i - 1] if x == y else -0.5), rows[i - 1][j] - 0.5, rows[i][j - 1] - 0.5)
    return max(map(max, rows))


def test_alignment_equals_plain_table():
    rng = np.random.default_rng(2)
    for _ in range(30):
        item, stretches = rng.integers(1, 6, 9), rng.integers(1, 6, (4, 27))
        weights = rng.integers(1, 9, 9) / 4
        scores, ends = decontamination._aligned(item, weights, stretches)
        assert scores.tolist() == [smith_waterman(item, weights, x) for x in stretches]


def made_up(rng, n):
    return [f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(n)]


def test_finds_edited_copies(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 7)
    rng = random.Random(4)
    items = [(k, " ".join(made_up(rng, 15 + 3 * k))) for k in range(15)]
    docs, want = [], set()
    for k in range(120):
        words = made_up(rng, rng.randrange(1, 600))
        if k < 45:
            copy = items[k % 15][1].split()
            for _ in range(len(copy) // 8 * (k // 15)):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice(([], ["new"], [copy[at], "more"]))
            at = rng.randrange(len(words))
            words[at:at] = copy
            want.add((k, k % 15))
        docs.append((k, " ".join(words)))
    docs += [(None, items[3][1].upper()), (500, None), (501, ""), (502, "w1")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame([*items, (90, None), (91, " ")], "item_id long, text string")
    found = decontamination.copied_items(df, tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want | {(None, 3)}
    assert all(abs(r.score - 1) < 1e-9 for r in found if (r.doc_id or 0) < 15)
    kept = decontamination.without_copies(df, tests).collect()
    assert sorted(r.doc_id for r in kept) == [*range(45, 120), 500, 501, 502]


def test_finds_excerpts(spark):
    """Parts of a long item in made-up texts, 13 common words among them, are found; 12 words aren't."""
    rng = random.Random(5)
    common = [rng.choice(["the", "of", "and", "to", "in", "is", "it"]) for _ in range(40)]
    item = [f"i{k}" for k in range(160)] + common
    edited = [w for k, w in enumerate(item[20:110]) if k % 10]
    parts = [item[50:140], item[7:20], item[7:19], item[170:183], edited, item[:6] + ["x"] + item[7:13]]
    other = lambda: [rng.choice(["the", "of", "and", "o1", "o2", "o3"]) for _ in range(300)]
    docs = [(k, " ".join([*other(), "start", *part, "end", *other()])) for k, part in enumerate(parts)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.last_word for r in decontamination.copied_items(df, tests).collect()}
    assert found == {k: 300 + len(parts[k]) for k in (0, 1, 3, 4)}
    assert sorted(r.doc_id for r in decontamination.without_copies(df, tests).collect()) == [2, 5]


def test_no_rows(spark):
    df = spark.createDataFrame([(1, "a b c d", 2)], "doc_id long, text string, item_id int")
    items = df.select(df.item_id, df.text)
    assert decontamination.copied_items(df, items.where("false")).collect() == []
    assert decontamination.copied_items(df.where("false"), items).collect() == []
    assert decontamination.without_copies(df, items.where("false")).count() == 1
