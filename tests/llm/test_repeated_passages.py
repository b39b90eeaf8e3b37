"""Removal of repeated passages against a scan that remembers every 100-byte string."""

from __future__ import annotations

import random
from itertools import groupby

from metermill.llm import repeated_passages as rp


def scan(rows):
    """What each row keeps; rows that share a doc_id take nothing from each other."""
    seen, out = set(), []
    for _, group in groupby(sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0)), key=lambda x: x[0]):
        found = set()
        for doc_id, text in group:
            data, own = (text or "").encode(), set()
            gone = [False] * len(data)
            for s in range(len(data) - 99):
                if data[s : s + 100] in seen or data[s : s + 100] in own:
                    gone[s : s + 100] = [True] * 100
                own.add(data[s : s + 100])
            found |= own
            spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
            out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
        seen |= found
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rp.without_repeats(df).collect()), key=str)


def test_merge():
    rng = random.Random(2)
    for n in (1, 2, 3, 7):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(1, 9))) for _ in range(rng.randrange(1, 30))) for _ in range(n)]
        at, got = [0] * n, []
        for run, shared in rp.merged(map(rp.front_coded, runs)):
            suffix = runs[run][at[run]]
            at[run] += 1
            want = 0
            while got and want < min(len(got[-1]), len(suffix)) and got[-1][want] == suffix[want]:
                want += 1
            assert shared == want
            got.append(suffix)
        assert got == sorted(x for run in runs for x in run)


def test_equals_scan(spark, monkeypatch):
    rng = random.Random(7)
    word = lambda: rng.choice(["the", "of", "é", "tion", "x1", "\n", f"{rng.random()}"])
    passages = [" ".join(word() for _ in range(rng.randrange(20, 90))) for _ in range(6)]
    rows = []
    for k in range(90):
        parts = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages)
            a, b = sorted(rng.randrange(len(passage)) for _ in range(2))
            parts += [passage[a:b] if rng.random() < 0.5 else passage, " ".join(word() for _ in range(rng.randrange(30)))]
        rows.append((k, " ".join(parts)))
    rows += [(200, rows[3][1]), (201, None), (202, ""), (203, "a" * 500), (204, "a" * 150), (205, "ab" * 300), (206, "x" * 99)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(df) == scan(rows)
    monkeypatch.setattr(rp, "RUN_ENTRIES", 20)
    assert result(df) == scan(rows)


def test_odd_rows(spark, monkeypatch):
    """Rows that share a doc_id, or have none, keep what they have in common, be their texts equal or not."""
    rng = random.Random(3)
    text, shared, other = ("".join(rng.choices("0123456789", k=300)) for _ in range(3))
    rows = [(1, text), (1, text), (None, other), (None, other), (None, None), (None, "y" * 10)]
    rows += [(2, shared + "a" * 90), (2, shared + "b" * 90), (2, "c" + shared), (3, text + "d"), (3, text + "d"), (4, shared + other + "e")]
    rows += [(5, "fg" + text[:120] * 2), (5, "fg" + text[:120] * 2), (6, "0123456789" * 30), (6, "0123456789" * 30), (7, "0123456789" * 20)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert result(df) == scan(rows)
    assert (1, 300, 0, 0, text.encode()) in result(df)
    monkeypatch.setattr(rp, "RUN_ENTRIES", 5)
    assert result(df) == scan(rows)
    assert rp.without_repeats(df.where("false")).collect() == []
