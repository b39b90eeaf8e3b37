"""Stretches of text that repeat with a short period, and texts with the repeats collapsed.

A run is a maximal stretch of words with smallest period p that holds at least
``MIN_PERIODS`` periods and ``MIN_WORDS`` words: looping menus, stuck
generators, copied list items. All runs are found, whatever their period:

- Periods below ``FIRST_SCALE`` are found by comparing the text with itself, shifted by each.
- Longer ones go by dyadic scales. At each, a hash of the words that follow selects
  positions: those whose hash is the least in some window. Since the choice depends on
  nearby words alone, a run's positions repeat with its period (a string synchronising
  set), so the distance between neighbouring positions of equal context proposes it.
  Extending the match to both sides confirms it.
- Positions inside highly periodic contexts would crowd the selection. They are left out; the
  runs of small period that cause them are known from the scales before.

Contexts are compared by 64-bit hashes, but every run is confirmed on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix, slices

MIN_PERIODS = 3
MIN_WORDS = 24
#: Below it, periods are tried one by one. A context of 1.5 times as many words then has MIN_WORDS.
FIRST_SCALE = 16

RUNS = "array<struct<start:long,length:long,period:long>>"
_NONE = np.uint64(2**64 - 1)
_SPACES = "[\x09-\x0d\x20]+"


def _stretches(same: np.ndarray, least: int) -> np.ndarray:
    """(begin, end) of every stretch of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False])).view(np.int8))).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= least]


def _least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values, in time that doesn't depend on ``size``."""
    n = len(values) - size + 1
    blocks = np.concatenate((values, np.full(-len(values) % size, _NONE))).reshape(-1, size)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onwards[:n], up_to[size - 1 : size - 1 + n])


def _selected(contexts: np.ndarray, window: int) -> np.ndarray:
    """Positions whose context hash is the least in some window of ``window`` positions."""
    if len(contexts) < window:
        return np.zeros(0, np.int64)
    least = _least_in_windows(contexts, window)
    ends = np.full(window - 1, np.uint64(0))
    # The greatest of the minima of all windows around a position: negated, the least again.
    highest = ~_least_in_windows(~np.concatenate((ends, least, ends)), window)
    return np.flatnonzero((contexts == highest) & (contexts != _NONE))


def _same_ahead(words: np.ndarray, left: int, right: int) -> int:
    """How many words from ``left`` on equal those from ``right`` on."""
    done, step = 0, 64
    while right + done < len(words):
        a, b = words[left + done : left + done + step], words[right + done : right + done + step]
        differ = np.flatnonzero(a[: len(b)] != b)
        if len(differ):
            return done + int(differ[0])
        done += len(b)
        step *= 2
    return done


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in an array of word numbers, by start and period.

    Texts can be joined by numbers that occur once: no run crosses those.
    """
    runs: dict[tuple[int, int], int] = {}  # by first and end word; the smallest period comes first
    for period in range(1, min(FIRST_SCALE, len(words) // MIN_PERIODS + 1)):
        least = max(MIN_WORDS, MIN_PERIODS * period) - period
        for begin, end in _stretches(words[:-period] == words[period:], least).tolist():
            runs.setdefault((begin, end + period), period)
    # The hash of 2^k words from each position on comes from those of half as many.
    hashes, scale = mix(words.astype(np.uint64) + np.uint64(1)), 1
    shorter = hashes
    backwards = words[::-1]
    while MIN_PERIODS * scale <= len(words):
        if scale >= FIRST_SCALE:
            half = scale // 2
            doubled = _joined(hashes, hashes, scale)
            # Periods from low to high - 1; a context has at least as many words as the period.
            for contexts, size, low, high in ((_joined(hashes, shorter, scale), scale + half, scale, scale + half), (doubled, 2 * scale, scale + half, 2 * scale)):
                if MIN_PERIODS * low > len(words):
                    break
                _add_runs(words, backwards, _outside(contexts, runs, size), 2 * low - size + 1, low, high, runs)
        shorter, hashes = hashes, _joined(hashes, hashes, scale)
        scale *= 2
    return sorted((begin, end - begin, period) for (begin, end), period in runs.items())


def _joined(first: np.ndarray, second: np.ndarray, distance: int) -> np.ndarray:
    """Hashes of contexts made of one from ``first`` and the one ``distance`` words later from ``second``."""
    n = max(0, min(len(first), len(second) - distance))
    return mix(first[:n] * np.uint64(0x9E3779B97F4A7C15) + mix(second[distance : distance + n] ^ np.uint64(distance)))


def _outside(contexts: np.ndarray, runs: dict[tuple[int, int], int], size: int) -> np.ndarray:
    """The contexts of ``size`` words, without those that have a period of at most a third of it."""
    out = contexts
    for (begin, end), period in runs.items():
        if 3 * period <= size <= end - begin:
            out = contexts.copy() if out is contexts else out
            out[begin : end - size + 1] = _NONE
    return out


def _add_runs(words: np.ndarray, backwards: np.ndarray, contexts: np.ndarray, window: int, low: int, high: int, runs: dict[tuple[int, int], int]) -> None:
    """Add the runs with a period from ``low`` to ``high`` - 1."""
    places = _selected(contexts, window)
    places = places[np.argsort(contexts[places], kind="stable")]
    distance = np.diff(places)
    near = np.flatnonzero((contexts[places[:-1]] == contexts[places[1:]]) & (distance >= low) & (distance < high)) if len(places) else []
    proposed = sorted(zip(distance[near].tolist(), places[near].tolist(), strict=True)) if len(near) else []
    last, covered = 0, 0
    for period, at in proposed:
        if period == last and at < covered:
            continue
        end = at + period + _same_ahead(words, at, at + period)
        n = len(words)
        begin = at - _same_ahead(backwards, n - at - period, n - at)
        last, covered = period, end - period
        if end - begin >= MIN_PERIODS * period:
            runs.setdefault((begin, end), period)


def _word_numbers(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words, the number of each different one, and every row's first word (one more entry than rows)."""
    parts = pc.split_pattern_regex(pc.fill_null(texts, ""), _SPACES)
    rows, words = parts.offsets.to_numpy().astype(np.int64), parts.flatten()
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    before = np.concatenate(([0], np.cumsum(full)))
    words = words.filter(pa.array(full))
    return words, words.dictionary_encode().indices.to_numpy(), before[rows - rows[0]]


def _collapsed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without the repeats, joined by one space."""
    words, numbers, rows = _word_numbers(texts)
    n = len(texts)
    # A number of its own after each text keeps runs from crossing into the next.
    apart = np.insert(numbers.astype(np.int64), rows[1:], len(numbers) + np.arange(n))
    runs = np.array(find_runs(apart), np.int64).reshape(-1, 3)
    row = np.searchsorted(rows[1:] + np.arange(n), runs[:, 0])
    runs[:, 0] -= row
    keep = np.ones(len(numbers), bool)
    for start, length, period in runs.tolist():
        keep[start + period : start + length] = False
    kept_rows = np.concatenate(([0], np.cumsum(keep)))[rows]
    kept = pa.ListArray.from_arrays(pa.array(kept_rows, pa.int32()), words.filter(pa.array(keep)))
    runs[:, 0] -= rows[row]
    fields = [pa.array(column, pa.int64()) for column in runs.T]
    found = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return found, pc.binary_join(kept, " ")


def collapsed(docs: DataFrame) -> DataFrame:
    """doc_id, runs and text of every row of ``docs`` (doc_id, text), without the words that only repeat a run's first period.

    Words are separated by spaces, tabs and line breaks (ASCII only) and compared as they are.
    runs lists start (word number from 0), length and period, in words, by start and period. Each run keeps its
    first period; a word goes if any run repeats it. The words that stay are joined by one
    space. A null, empty or blank text has no runs and becomes empty. Rows that
    repeat are treated each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_collapsed(batch.column("text"))], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, runs {RUNS}, text string")
