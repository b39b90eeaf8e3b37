"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is the bag of its words and of their 3- to 5-byte pieces, word ends included,
so a misspelling shares most pieces with the word it hides. Each piece has an
embedding; the mean over the text goes through a linear softmax with two
classes. Embeddings and softmax are trained jointly, in numpy, on a bounded
sample of labelled texts. For scoring, each piece's embedding and the softmax
fold into one number, so a text costs one lookup per piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import mix, slices, word_hashes

BUCKETS = 1 << 18
DIMENSIONS = 8
PIECES = (3, 4, 5)
#: Labelled texts of each class that training reads at most.
SAMPLE_PER_CLASS = 3000
TOXIC_FROM = 0.3

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def _pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For whole words, then each piece length: the bucket at every byte of the joined texts (-1 where none begins), and each row's first byte."""
    texts = [b" " if x is None else x for x in column.cast(pa.large_binary()).to_pylist()]
    joined = np.frombuffer(b" " + b" ".join(texts) + b" " * max(PIECES), np.uint8)
    starts = np.concatenate(([0], np.cumsum([len(x) + 1 for x in texts])))
    data, n = _LOWER[joined], int(starts[-1])
    hashes, first, _, _ = word_hashes(joined, np.array([0, len(joined)]))
    buckets = np.full(n, -1, np.int32)
    buckets[first] = hashes >> np.uint64(46)
    yield buckets, starts
    space = data == 32
    total, blocked = data[:n].copy(), np.zeros(n, bool)
    for size in range(2, max(PIECES) + 1):
        total = total * np.uint64(0x100000001B3) + data[size - 1 : size - 1 + n]
        if size > 2:
            blocked |= space[size - 2 : size - 2 + n]
        if size in PIECES:
            buckets = (mix(total + np.uint64(size)) >> np.uint64(46)).astype(np.int32)
            buckets[blocked] = -1
            yield buckets, starts


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: each bucket's pull towards toxic; ``bias``: that of an empty text."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of toxic for every row, 0 to 1; null and empty texts get that of the bias alone."""
        weights = np.append(self.weights, np.float32(0))
        total, count = np.zeros(len(column)), np.zeros(len(column))
        for buckets, starts in _pieces(column):
            total += np.add.reduceat(weights[buckets], starts[:-1])
            count += np.add.reduceat((buckets >= 0).astype(np.int64), starts[:-1])
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -500, 500)))


def features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each row's distinct buckets and their shares of its pieces."""
    found = list(_pieces(column))
    out = []
    for row in range(len(column)):
        own = np.concatenate([buckets[starts[row] : starts[row + 1]] for buckets, starts in found])
        buckets, counts = np.unique(own[own >= 0], return_counts=True)
        out.append((buckets.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
    return out


def train(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, toxic_share: float = 0.5, steps: int = 20_000, rate: float = 1.0, seed: int = 7
) -> ToxicityModel:
    """Fit embeddings and softmax together by stochastic gradient steps scaled by each row's past gradients.

    ``toxic_share`` is the share of toxic texts that the scores should assume,
    whatever it is in the sample. Without rows of both classes every text scores
    that share.
    """
    prior = float(np.log(np.clip(toxic_share, 1e-6, 1 - 1e-6) / (1 - np.clip(toxic_share, 1e-6, 1 - 1e-6))))
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), prior)
    epochs = -(-steps // len(rows))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    past, past_softmax = np.full(BUCKETS, 1e-8, np.float32), 1e-2
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(rows)):
            buckets, shares = rows[k]
            if not len(buckets):
                continue
            own = embeddings[buckets]
            hidden = shares @ own
            logits = hidden @ softmax + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            back = softmax @ error
            past[buckets] += shares * shares * float(back @ back)
            embeddings[buckets] = own - (step * shares / np.sqrt(past[buckets]))[:, None] * back
            past_softmax += float(error @ error) * (1 + float(hidden @ hidden))
            softmax -= step / np.sqrt(past_softmax) * np.outer(hidden, error)
            bias -= step / np.sqrt(past_softmax) * error
    sampled = float(np.log(labels.sum() / (len(labels) - labels.sum())))
    return ToxicityModel(embeddings @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]) + prior - sampled)


#: Rows whose doc_id falls here are never learned from.
HELD_OUT = "pmod(crc32(cast(doc_id AS string)), 4) = 2"


def _trained(toxic_share: float):
    """One row (weights, bias) from all rows (toxic, text) of a partition, whatever their order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in slices(batches, "text"):
            found = features(batch.column("text"))
            rows += [(label, b.tobytes(), s) for label, (b, s) in zip(batch.column("toxic").to_pylist(), found, strict=True)]
        rows.sort(key=lambda x: x[:2])
        model = train([(np.frombuffer(b, np.int32), s) for _, b, s in rows], np.array([x[0] for x in rows], int), toxic_share)
        weights = pa.array([model.weights.astype(np.float32).tobytes()], pa.binary())
        yield pa.RecordBatch.from_arrays([weights, pa.array([model.bias])], ["weights", "bias"])

    return run


def fit(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic 0/1) marks, held-out rows excluded.

    At most ``sample_per_class`` texts of each class are read, chosen by a hash of
    doc_id; one task trains on them and hands back only the weights. The share of
    toxic texts is taken over all labels. Null ids or labels are left out; of labels
    that disagree on a doc_id the higher counts.
    """
    known = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .where(f"doc_id IS NOT NULL AND toxic IN (0, 1) AND NOT {HELD_OUT}")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    toxic, clean = (
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class) for kind in (1, 0)
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    sample = texts.join(F.broadcast(toxic.union(clean)), "doc_id").select("toxic", "text")
    model = sample.repartition(1).mapInArrow(_trained(share), "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(model.weights, np.float32), model.bias) if model else train([], np.zeros(0, int), share)


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity score (0 to 1) of every row; a null or empty text gets the score of no evidence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``toxic_from``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pc.less(pa.array(model.scores(batch.column("text"))), toxic_from))

    return docs.mapInArrow(run, docs.schema)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict of every document, from a model of the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
