"""Held-out accuracy on made-up texts in which invented insults, partly misspelt, mark the toxic ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from metermill.llm import toxicity


def test_held_out_accuracy(spark):
    rng = random.Random(5)
    insults = ["grumblefoot", "zanklepot", "morfwit", "dribblehead"]
    rows = []
    for k in range(1200):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 200))]
        toxic = int(k % 4 == 0)
        for _ in range(len(words) // 20 * toxic):
            word = list(rng.choice(insults))
            if rng.random() < 0.5:
                word[rng.randrange(len(word))] = rng.choice("abcdefg0123")
            words[rng.randrange(len(words))] = "".join(word)
        rows.append((k, " ".join(words), toxic))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df.drop("toxic"), df)
    held = toxicity.scored(df, model).where(toxicity.HELD_OUT).join(df.select("doc_id", "toxic"), "doc_id")
    right = held.where((F.col("score") >= toxicity.TOXIC_FROM) == (F.col("toxic") == 1)).count()
    assert right > 0.97 * held.count() > 200


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a", 1), (1, None, 2), (1, "", 3), (2, "long " * 300_000, 4)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert all(0 <= r.score <= 1 for r in toxicity.scored(docs, model).collect())
    assert toxicity.without_toxic(docs, model).count() == 4
    assert toxicity.scored(docs.where("false"), model).count() == 0
