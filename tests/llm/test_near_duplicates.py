"""Near-duplicate groups against a comparison of all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metermill.llm import near_duplicates
from metermill.llm.shared import connected_in_groups
from metermill.llm.words import whole_groups


def brute_force(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {x: x for x in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {x: (len(sets[x]), find(x), find(x) == x) for x in ids}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def edited(words, share, rng):
    return [w if rng.random() > share else f"x{rng.random():.6f}" for w in words]


@pytest.mark.parametrize("block", [1024, 16])
def test_equals_all_pairs(spark, monkeypatch, block):
    """A hub with edited copies around the limit, exact copies, short and odd texts; also with groups cut into blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(3)
    hub = [f"w{rng.randrange(400)}" for _ in range(150)]
    rows = [(i, " ".join(edited(hub, 0.04 * rng.random(), rng))) for i in range(60)]
    rows += [(100 + i, " ".join(hub).upper()) for i in range(5)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "one"), (204, "One"), (205, "one two"), (206, "a\x0bb c d e"), (207, "a b c d e"), (208, "é É"), (209, "é é")]
    rows += [(300 + i, " ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 40)))) for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert found(near_duplicates.near_duplicate_groups(df, 4)) == brute_force(rows, 4, 80)


def test_large_group_is_sent_once(spark):
    """Members that all resemble each other are joined through the hubs; those of two halves need a second look."""
    sent = spark.sparkContext.accumulator(0)

    def same_kind(batches):
        for table, cuts in whole_groups(batches, "unit"):
            sent.add(table.num_rows)
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                own = table.slice(begin, end - begin).to_pandas().groupby("kind")["node"]
                links = [(node, nodes.iloc[0]) for _, nodes in own for node in nodes.iloc[1:]]
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    def linked(kinds):
        sent.value = 0
        nodes = spark.range(5000).select(F.col("id").alias("node"), (F.col("id") % kinds).alias("kind"))
        connected = connected_in_groups(nodes.select(F.lit(1).cast("long").alias("group"), "node"), nodes, same_kind, 100)
        return {(r.root, r.n) for r in connected.groupBy("root").agg(F.count("*").alias("n")).collect()}

    assert linked(1) == {(0, 5000)}
    assert 5000 <= sent.value < 5000 + 50 * 40
    assert linked(2) == {(0, 2500), (1, 2500)}


def test_odd_rows(spark):
    """Repeated rows agree, rows without id are kept, clashing column names do no harm, no rows give no rows."""
    text = "the same seven words in each text"
    rows = [(5, text, 1), (5, text, 1), (3, text, None), (None, text, 2), (9, None, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(df).collect())
    assert got == [(0, None, True), (3, 3, True), (5, 3, False), (5, 3, False), (9, 9, True)]
    assert near_duplicates.near_duplicate_groups(df.where("false")).count() == 0


def test_one_row_of_each_group(spark):
    """Also where rows repeat a doc_id, with the same text or with others."""
    texts = {k: " ".join(f"{k}{i}" for i in range(20)) for k in "abcde"}
    rows = [(1, texts["a"], 1), (1, texts["a"], 1), (2, texts["b"], 2), (3, texts["b"], 3), (3, texts["c"], 4), (4, texts["d"], 5), (4, texts["d"].upper(), 5)]
    rows += [(5, texts["e"], 6), (6, texts["e"], 7), (7, None, 8), (7, "", 9), (None, texts["a"], 10), (None, texts["a"], 11)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node int").repartition(3)
    kept = near_duplicates.one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(r.node for r in kept.collect()) == [1, 2, 4, 5, 6, 8, 9, 10, 11]
    plain = near_duplicates.one_of_each_group(df.where("node IN (2, 3, 6, 7)")).collect()
    assert sorted(r.node for r in plain) == [2, 6]


def test_table_equals_all_pairs(spark, tables_small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_small}/documents.parquet").collect()]
    assert found(near_duplicates.near_duplicate_report(spark, tables_small)) == brute_force(rows, 4, 80)
