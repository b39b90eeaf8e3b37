"""Runs against a search that tries every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np

from metermill.llm.periodic_runs import collapsed, find_runs


def every_run(words):
    found = {}
    n = len(words)
    for period in range(1, n // 3 + 1):
        begin = 0
        while begin + period < n:
            end = begin
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > begin and end + period - begin >= max(24, 3 * period):
                found.setdefault((begin, end + period), period)
            begin = end + 1
    return sorted((b, e - b, p) for (b, e), p in found.items())


def periodic(rng, period, length, letters):
    root = [rng.randrange(letters) for _ in range(period)]
    return (root * (length // period + 1))[:length]


def test_finds_every_run():
    rng = random.Random(5)
    for case in range(400):
        words = []
        while len(words) < rng.choice([0, 5, 60, 300, 900]):
            kind = rng.random()
            if kind < 0.5:
                words += periodic(rng, rng.randint(1, rng.choice([4, 20, 70, 200])), rng.randint(1, 600), rng.choice([2, 3, 50]))
            elif kind < 0.7 and words:
                at = rng.randrange(len(words))
                words += words[at : at + rng.randint(1, 100)]
            else:
                words += [rng.randrange(rng.choice([1, 2, 1000])) for _ in range(rng.randint(1, 60))]
        assert find_runs(np.array(words, np.int64)) == every_run(words), case


def test_nested_periods():
    inner = [0, 1] * 14 + [2]
    outer = (inner * 5 + [3]) * 4
    assert find_runs(np.array(outer)) == every_run(outer)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    assert find_runs(np.array(fibonacci[-1])) == every_run(fibonacci[-1])


def test_long_periods():
    rng = random.Random(1)
    words = periodic(rng, 70_001, 300_000, 9)
    assert find_runs(np.array([9, *words, 10])) == [(1, 300_000, 70_001)]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = every_run(words)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_texts(spark):
    texts = [None, "", " \n", "a", " a b  c\td ", "a " * 24, "A a " * 12, "x y z " * 50 + "end", "a " * 23, "a " * 23]
    texts += ["start " + " ".join(f"w{i % 40}" for i in range(130)) + "\n end", "  é " * 30, "ab " * 200_000]
    rows = [(i // 2 or None, text, 1) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int").coalesce(1)
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in collapsed(df).collect()]
    short = [(i, *plain(text)) for i, text, _ in rows[:-1]]
    assert got == [*short, (rows[-1][0], [(0, 200_000, 1)], "ab")]


def test_no_rows(spark):
    assert collapsed(spark.createDataFrame([], "doc_id long, text string")).collect() == []
