"""The highest-scoring documents for each query text, by exact scores.

A document's score for a term grows with the term's rarity and its frequency in the
document, and falls with the document's length (BM25 in whole numbers, see
:func:`impacts`). The score for a query is the sum over its terms.

One pass over the texts keeps, per document, its length and the frequencies of
terms that a query has; counts over all documents give each term's weight. Then
tasks search their documents in blocks of bounded size, each with an index of its
own whose lists are sorted by impact (NRA, no random access): the lists of a query's
terms are read in step, best entries first. A document's lower bound is the sum of
what was read of it, and its upper bound adds, for every list in which it wasn't met,
the impact that the list has come down to. Reading ends when no other document can
enter the best ones and their scores are final. What a task found in earlier blocks
raises the bar for later ones, and the best of all tasks are ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import store
from .words import slices, text_bytes, word_hashes

BEST = 20
#: Query texts searched together; more take further passes over the kept frequencies.
QUERIES_PER_BLOCK = 20_000
#: Entries of an index that a task builds at once.
INDEX_ENTRIES = 2_000_000
#: Entries read of each list at first; each further reading doubles what was read.
FIRST_READ = 64

#: Bytes between terms: ASCII characters other than letters and digits.
_APART = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_RESULT = "item_id long, query int, doc_id long, score long"


class Queries:
    """Query texts as numbered terms, each with the number of its repeats."""

    def __init__(self, rows: list):
        self.ids = [r.item_id for r in rows]
        hashes, _, _, begins = word_hashes(*text_bytes(pa.array([r.text for r in rows], pa.string())), _APART)
        self.terms, numbers = np.unique(hashes, return_inverse=True)
        self.queries = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(begins[:-1], begins[1:], strict=True)]


def _frequencies(terms: np.ndarray):
    """Length of each document and the number and frequency of each of its terms that is in ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, _, _, begins = word_hashes(*text_bytes(batch.column("text")), _APART)
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = np.flatnonzero(terms[at] == hashes)
            rows = np.searchsorted(begins, known, "right") - 1
            pairs, counts = np.unique(rows * len(terms) + at[known], return_counts=True)
            ends = np.searchsorted(pairs // len(terms), np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pairs % len(terms), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(begins)), *lists], ["doc_id", "n", "terms", "tf"])

    return run


def impacts(weights: np.ndarray, tf: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What each term adds to a document's score, in whole numbers.

    BM25 with k1 = 1.2 and b = 0.25, in thousandths: ``length`` is the number of terms of
    the document, ``total`` that of all ``documents``.
    """
    norm = 75 + 25 * length * documents // total
    return weights * (1_000_000_000 * tf // (1000 * tf + 12 * norm))


def _weight(documents: int, having: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


class _Index:
    """The lists of some documents, by term and falling impact."""

    def __init__(self, n_documents: int, n_terms: int, document: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.lexsort((-impact, term))
        self.document, self.impact, self.n = document[order], impact[order], n_documents
        self.begins = np.searchsorted(term[order], np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, repeats: np.ndarray, order: np.ndarray, count: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``count`` best, and their scores, which are at least ``bar``.

        ``order`` ranks the documents among those of equal scores.
        """
        at, end = self.begins[terms], self.begins[terms + 1]
        lower, missing = np.zeros(self.n, np.int64), np.ones((len(terms), self.n), bool)
        step = FIRST_READ
        while True:
            until = np.minimum(at + step, end)
            for k in np.flatnonzero(until > at).tolist():
                met = self.document[at[k] : until[k]]
                lower[met] += self.impact[at[k] : until[k]] * repeats[k]
                missing[k, met] = False
            at, step = until, 2 * step
            left = at < end
            ahead = np.where(left, self.impact[np.minimum(at, len(self.impact) - 1)] * repeats, 0)
            upper = lower + ahead[left] @ missing[left]
            # The count-th lower bound: a document that can't reach it is out.
            least = max(bar, 1, int(np.partition(lower, -count)[-count]) if self.n >= count else 0)
            able = np.flatnonzero(upper >= least)
            if (upper[able] == lower[able]).all():
                best = able[np.lexsort((order[able], -lower[able]))[:count]]
                return best, lower[best]


def _search(queries: Queries, weights: np.ndarray, documents: int, total: int, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)

        def search(block: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(block).combine_chunks()
            # A missing doc_id comes last among equal scores.
            ids = table.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
            sizes = table.column("terms").combine_chunks().value_lengths().to_numpy()
            term, tf = (table.column(k).combine_chunks().flatten().to_numpy().astype(np.int64) for k in ("terms", "tf"))
            if not len(term):
                return
            row = np.repeat(np.arange(len(ids)), sizes)
            length = table.column("n").to_numpy()[row]
            index = _Index(len(ids), len(weights), row, term, impacts(weights[term], tf, length, documents, total))
            for k, (terms, repeats) in enumerate(queries.queries):
                if len(terms):
                    old_ids, old = found[k]
                    rows, scores = index.best(terms, repeats, ids, count, int(old[-1]) if len(old) == count else 1)
                    all_ids, scores = np.concatenate((old_ids, ids[rows])), np.concatenate((old, scores))
                    first = np.lexsort((all_ids, -scores))[:count]
                    found[k] = all_ids[first], scores[first]

        block, entries = [], 0
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy()
            begin = 0
            for row, size in enumerate(sizes.tolist()):
                if entries and entries + size > INDEX_ENTRIES:
                    search([*block, batch.slice(begin, row - begin)])
                    block, entries, begin = [], 0, row
                entries += size
            block.append(batch.slice(begin))
        if block:
            search(block)
        numbers = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
        if len(numbers):
            ids, scores = (np.concatenate([x[k] for x in found]) for k in (0, 1))
            items = pa.array(queries.ids, pa.int64()).take(pa.array(numbers))
            doc_ids = pa.array(ids, mask=ids == np.iinfo(np.int64).max)
            yield pa.RecordBatch.from_arrays([items, pa.array(numbers.astype(np.int32)), doc_ids, pa.array(scores)], ["item_id", "query", "doc_id", "score"])

    return run


def _ranked_block(docs: DataFrame, queries: Queries, count: int) -> DataFrame:
    kept = store(docs.mapInArrow(_frequencies(queries.terms), "doc_id long, n long, terms array<int>, tf array<int>"), "term-frequencies", "zstd")
    documents, total = kept.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(len(queries.terms), np.int64)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(len(having), np.int64)
        for batch in batches:
            own += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(own))
        met = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(own[met])], ["term", "documents"])

    # No more rows than the block's queries have terms.
    for term, n in kept.select("terms").mapInArrow(count_documents, "term long, documents long").groupBy("term").sum("documents").collect():
        having[term] = n
    weights = np.array([_weight(documents, int(n)) for n in having], np.int64)
    best = kept.where("n > 0").mapInArrow(_search(queries, weights, documents, max(total, 1), count), _RESULT)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return best.withColumn("rank", place).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, count: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``count`` best rows of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. A
    term that a query repeats counts as often. Only scores above 0 are ranked; equal
    ones by rising doc_id, null last. Null and empty texts match nothing. Rows of either table that repeat are
    ranked each. Terms are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = -(-items.count() // QUERIES_PER_BLOCK)
    out = [docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for k in range(blocks):
        queries = Queries(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect())
        if len(queries.terms):
            out.append(_ranked_block(docs, queries, count))
    return reduce(DataFrame.union, out)


def best_documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return best_documents(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))
