"""Vectorised words and word shingles of Arrow text columns.

Used inside ``mapInArrow`` tasks. A word is a run of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return; ``A-Z`` compare as
``a-z``. Words and shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; keeps the 8-byte-per-byte work arrays small whatever the batch size.
SLICE_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += 32
_PLACES = [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB]

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES)
        with np.errstate(over="ignore"):
            _powers = np.full(size, _MULTIPLIER, np.uint64)
            _inverses = np.full(size, _INVERSE, np.uint64)
            _powers[0] = _inverses[0] = 1
            np.multiply.accumulate(_powers, out=_powers)
            np.multiply.accumulate(_inverses, out=_inverses)
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row starts in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text gets a batch of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        begin, size = 0, 0
        for row, length in enumerate(lengths.tolist()):
            if size and size + length > limit:
                yield batch.slice(begin, row - begin)
                begin, size = row, 0
            size += length
        if begin < len(lengths):
            yield batch.slice(begin)


def word_hashes(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and each row's first word (one more entry than rows).

    ``apart`` tells for each byte value whether it separates words.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = apart[data]
    begins, ends = ~space, ~space
    begins[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[row_starts] = ~space[row_starts]
    row_ends = np.append(row_starts[1:], n) - 1
    ends[row_ends] = ~space[row_ends]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverses = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER[data] * powers[:n], out=total[1:])
    return mix((total[last] - total[first]) * inverses[first]), first, last, np.searchsorted(first, offsets)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each row, repeats kept, and where each row's begin.

    A row with fewer words has its whole sequence as its one shingle; a row without words has none.
    """
    counts = np.diff(rows)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.zeros(len(rows), np.int64)
    np.cumsum(per_row, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(rows[:-1] - offsets[:-1], per_row)
    left = np.repeat(rows[1:], per_row) - at
    padded = np.append(words, np.zeros(size, np.uint64))
    out = np.minimum(left, size).astype(np.uint64)
    for k in range(size):
        out += np.where(left > k, padded[at + k], np.uint64(0)) * np.uint64(_PLACES[k % 5] ^ (k // 5 * 2))
    return mix(out), offsets


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables holding whole runs of equal ``key`` from a stream sorted by it, with each run's first row (and the end)."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        values = table.column(key).to_numpy()
        return table, np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]))

    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != values[0]:
            yield cut(pa.Table.from_batches(held).combine_chunks())
            held = []
        last = int(np.searchsorted(values, values[-1])) if values[0] != values[-1] else 0
        if last:
            yield cut(pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks())
            held = []
        held.append(batch.slice(last))
    if held:
        yield cut(pa.Table.from_batches(held).combine_chunks())
