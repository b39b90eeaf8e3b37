"""Training texts that hold copies of test items, edited ones included.

1. Seeds: word triples of the test items that are rare in the corpus, judged by
   how often their words occur in all of it. (Counting the triples themselves
   would discard those of an item that has been copied often.)
2. Every text is searched for seeds; each hit names an item and where in the
   text its copy should lie.
3. Smith-Waterman alignment of the item with that stretch of the text, word by
   word, scores the copy: 1 for a verbatim one, less with every edit.
4. An excerpt counts too, however small a part of the item it is, if 13 words in a
   row match, or more of them with edits between. Every such run holds a seed.

Test items are handled in blocks of bounded size that each task holds in full;
each further block costs one more pass over the texts, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import shingle_hashes, slices, text_bytes, word_hashes

SEED_WORDS = 3
#: A triple is rare if chance alone would give it at most this share of all word positions, or less than one place in the corpus.
RARE = 1e-8
MISMATCH, GAP = 0.5, 0.5
MIN_SCORE = 0.5
#: An excerpt has this many matching words, and ``EDIT`` more for each mismatch and gap; so at least four in five words match.
EXCERPT_WORDS, EDIT = 13, 4
ITEMS_PER_BLOCK = 20_000


@dataclass(frozen=True)
class TestItems:
    """A block of test items: ids, word hashes and weights with each item's first word, and seeds sorted by hash."""

    ids: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    rows: np.ndarray
    seeds: np.ndarray
    seed_items: np.ndarray
    seed_places: np.ndarray


def _hashed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, _, rows = word_hashes(*text_bytes(column))
    return hashes, rows


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each word of ``vocabulary`` (sorted hashes) occurs in all texts, and the number of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slices(batches, "text"):
            hashes, _ = _hashed(batch.column("text"))
            at = np.searchsorted(vocabulary, hashes)
            known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes
            counts[:-1] += np.bincount(at[known], minlength=len(vocabulary))
            counts[-1] += len(hashes)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["word", "n"])

    out = np.zeros(len(vocabulary) + 1, np.int64)
    for word, n in docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        out[word] = n
    return out[:-1], int(out[-1])


def _prepared(docs: DataFrame, items: list) -> TestItems:
    ids = np.array([x.item_id for x in items], np.int64)
    words, rows = _hashed(pa.array([x.text for x in items], pa.string()))
    vocabulary, at = np.unique(words, return_inverse=True)
    counts, total = _word_counts(docs, vocabulary)
    rarity = np.append(np.log((counts[at] + 1) / (total + 1)), np.zeros(SEED_WORDS))
    seeds, offsets = shingle_hashes(words, rows, SEED_WORDS)
    item = np.repeat(np.arange(len(ids)), np.diff(offsets))
    place = np.arange(len(seeds)) - offsets[item]
    chance = sum(rarity[rows[item] + place + k] for k in range(SEED_WORDS))
    rare = chance <= max(np.log(RARE), -np.log(total + 1))
    for k in range(len(ids)):  # an item of common words only is sought by its rarer half
        own = slice(offsets[k], offsets[k + 1])
        if offsets[k] < offsets[k + 1]:
            rare[own] |= chance[own] <= np.median(chance[own])
        within = EXCERPT_WORDS - SEED_WORDS + 1
        if offsets[k + 1] - offsets[k] >= within:  # the rarest triple of every possible excerpt
            least = np.lib.stride_tricks.sliding_window_view(chance[own], within).argmin(axis=1)
            rare[offsets[k] + np.arange(len(least)) + least] = True
    order = np.flatnonzero(rare)[np.argsort(seeds[rare], kind="stable")]
    weights = -rarity[: len(words)] + 1e-9
    weights *= np.repeat(np.diff(rows) / np.add.reduceat(weights, rows[:-1]), np.diff(rows))
    return TestItems(ids, words, weights, rows, seeds[order], item[order], place[order])


def _aligned(item: np.ndarray, weights: np.ndarray, stretches: np.ndarray, mismatch: float = MISMATCH, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of ``item`` with each row of ``stretches``, and the column where it ends.

    A match gains the word's weight (1 on average); a mismatch and a gap cost ``mismatch`` and ``gap``.
    """
    slope = gap * np.arange(stretches.shape[1] + 1)
    last = np.zeros((len(stretches), stretches.shape[1] + 1))
    best, end = np.zeros(len(stretches)), np.zeros(len(stretches), np.int64)
    for word, weight in zip(item, weights, strict=True):
        now = np.maximum(last - gap, 0)
        np.maximum(now[:, 1:], last[:, :-1] + np.where(stretches == word, weight, -mismatch), out=now[:, 1:])
        last = np.maximum.accumulate(now + slope, axis=1) - slope
        top = last.argmax(axis=1)
        score = last[np.arange(len(last)), top]
        end = np.where(score > best, top - 1, end)
        best = np.maximum(best, score)
    return best, end


def _excerpts(item: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of ``stretches`` hold an excerpt of ``item``, and the column where each ends."""
    # Of some 13 words in a row at least 9 are the item's, or four in five can't match.
    known = np.cumsum(np.pad(np.isin(stretches, item), ((0, 0), (1, 0))), axis=1)
    rows = np.flatnonzero((known[:, EXCERPT_WORDS:] - known[:, :-EXCERPT_WORDS] >= 9).any(axis=1))
    matches, ends = _aligned(item, np.ones(len(item)), stretches[rows], EDIT, EDIT)
    found = matches >= EXCERPT_WORDS
    return rows[found], ends[found]


def _copies(column: pa.Array, items: TestItems, min_score: float) -> list[tuple[int, int, float, int]]:
    """(row, item, score, word where the copy ends) of the best copy of each item in each text."""
    words, rows = _hashed(column)
    grams, offsets = shingle_hashes(words, rows, SEED_WORDS)
    first, after = (np.searchsorted(items.seeds, grams, side) for side in ("left", "right"))
    hits = np.flatnonzero(after > first)
    n = (after - first)[hits]
    seed = np.arange(n.sum()) + np.repeat(first[hits] - np.cumsum(n) + n, n)
    gram = np.repeat(hits, n)
    row = np.searchsorted(offsets, gram, "right") - 1
    item = items.seed_items[seed]
    size = np.diff(items.rows)[item]
    bin_ = (gram - offsets[row] - items.seed_places[seed]) // size
    found: dict[tuple[int, int], tuple[float, int]] = {}
    places = np.unique(np.stack((item, row, bin_)), axis=1)
    for k in np.unique(places[0]).tolist():
        _, row, bin_ = places[:, places[0] == k]
        own = items.words[items.rows[k] : items.rows[k + 1]]
        size = len(own)
        begin = rows[row] + bin_ * size - size // 2
        at = begin[:, None] + np.arange(3 * size)
        inside = (at >= rows[row][:, None]) & (at < rows[row + 1][:, None])
        stretches = np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
        scores, ends = _aligned(own, items.weights[items.rows[k] : items.rows[k + 1]], stretches)
        scores /= size
        copied = scores >= min_score
        if size >= EXCERPT_WORDS and not copied.all():
            rest = np.flatnonzero(~copied)
            parts, part_ends = _excerpts(own, stretches[rest])
            copied[rest[parts]], ends[rest[parts]] = True, part_ends
        for r, score, end in zip(row[copied].tolist(), scores[copied].tolist(), (begin + ends - rows[row])[copied].tolist(), strict=True):
            if score > found.get((r, k), (0, 0))[0]:
                found[r, k] = (score, end)
    return [(r, k, score, end) for (r, k), (score, end) in sorted(found.items())]


def _blocks(docs: DataFrame, items: DataFrame) -> Iterator[TestItems]:
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(r"text RLIKE '[^\\x20\\x09-\\x0D]'")
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select(F.coalesce("item_id", F.lit(-1)).alias("item_id"), "text")
        if rows := sorted(block.collect(), key=lambda x: (x.item_id, x.text)):
            yield _prepared(docs, rows)


def copied_items(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row for each text of ``docs`` (doc_id, text) and test item of ``items`` (item_id, text) that it holds a copy of.

    Columns: doc_id, item_id, score (``min_score`` to 1, less for an excerpt) and
    last_word, the index of the word where the copy ends. Null, empty and blank texts hold none and have
    none; a null item_id is reported as -1. Rows that repeat are reported each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(block: TestItems):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = _copies(batch.column("text"), block, min_score)
                row, item, score, end = (list(x) for x in zip(*found, strict=True)) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(block.ids[item] if item else [], pa.int64()), pa.array(score, pa.float64()), pa.array(end, pa.int64())],
                    ["doc_id", "item_id", "score", "last_word"],
                )

        return docs.mapInArrow(run, "doc_id long, item_id long, score double, last_word long")

    none = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, last_word long")
    return reduce(DataFrame.union, map(search, _blocks(docs, items)), none)


def without_copies(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no copy of a test item."""

    def clean(rest: DataFrame, block: TestItems) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in _copies(batch.column("text"), block, min_score)]] = False
                yield batch.filter(pa.array(keep))

        return rest.mapInArrow(run, docs.schema)

    return reduce(clean, _blocks(docs, items), docs)


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold copies of benchmark items."""
    return copied_items(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))
