"""Remove passages of 100 bytes or more that occur earlier in the corpus.

A distributed merge sort of suffixes that sends as few of them as possible:

1. Of every 100-byte window one start of a 50-byte gram, that with the least
   hash, is its anchor. Equal windows have equal anchors, so only suffixes at
   anchors whose gram occurs twice in the corpus take part (about one byte in 26
   is an anchor).
2. Tasks sort these suffixes, settle equal ones among themselves, and exchange
   the rest as front-coded runs: each suffix without the prefix it shares with
   the one before.
3. Each bucket merges its runs with a loser tree that knows how much of its
   prefix each suffix shares with the last one merged, and compares only beyond.
   The shared lengths then tell which windows around the anchors are equal.

Grams are dealt to buckets by hash, so that each bucket is sorted on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import store
from .words import _power_tables, mix, slices, text_bytes

WINDOW, GRAM = 100, 50
STARTS = WINDOW - GRAM + 1
#: Anchors of one bucket, on average, and entries of one sorted run at most.
BUCKET_ANCHORS, RUN_ENTRIES = 1_000_000, 100_000
_PLACE = np.uint64((1 << 24) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For every anchor: row, gram hash, place, and the first and last start of the windows that it stands for (in ``data``)."""
    n = len(data)
    if n < WINDOW:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64, np.int64))
    powers, inverses = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=total[1:])
    grams = mix((total[GRAM:] - total[:-GRAM]) * inverses[: n - GRAM + 1])
    least = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64) & _PLACE
    width = 1
    while width < STARTS:
        step = min(width, STARTS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.arange(len(least))
    at = starts + ((least & _PLACE).astype(np.int64) - starts & int(_PLACE))
    row = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + WINDOW <= offsets[row + 1]
    starts, at, row = starts[inside], at[inside], row[inside]
    first = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(row, prepend=-1))
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    return row[first], grams[at[first]], at[first], starts[first], starts[last]


def _dealt(buckets: int):
    """Rows (bucket, hashes, owners, places): packed anchors of some texts whose grams fall into a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            grams, owners, places = (np.concatenate([x[k] for x in held]) for k in range(3))
            bucket = (grams % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            found, cuts = np.unique(bucket[order], return_index=True)
            # Half of a hash tells the grams of one bucket apart; two that it confuses only take part in vain.
            halves = (grams >> np.uint64(32)).astype(np.uint32)
            parts = [np.split(x[order], cuts[1:]) for x in (halves, owners, places)]
            return pa.RecordBatch.from_arrays([pa.array(found), *(pa.array([x.tobytes() for x in part], pa.binary()) for part in parts)], ["bucket", "hashes", "owners", "places"])

        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            row, grams, at, _, _ = anchors(data, offsets)
            held.append((grams, batch.column("row").to_numpy()[row], (at - offsets[row]).astype(np.int32)))
            size += len(at)
            if size > 4 * RUN_ENTRIES:
                yield flush()
                held, size = [], 0
        if size:
            yield flush()

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """(row, places) of the anchors whose gram occurs at two or more places in a bucket; copies of a row are one place."""
    grams, owners, places = (np.frombuffer(b"".join(table.column(k).to_pylist()), kind) for k, kind in (("hashes", np.uint32), ("owners", np.int64), ("places", np.int32)))
    order = np.argsort(grams, kind="stable")
    same = np.diff(grams[order]) == 0
    chosen = order[np.append(same, False) | np.append(False, same)]
    chosen = chosen[np.lexsort((places[chosen], owners[chosen], grams[chosen]))]
    differs = lambda *columns: np.any([np.diff(x[chosen]) != 0 for x in columns], axis=0)
    chosen = chosen[np.append(True, differs(grams, owners, places))[: len(chosen)]]
    same = ~differs(grams)
    chosen = chosen[(np.append(same, False) | np.append(False, same))[: len(chosen)]]
    chosen = chosen[np.argsort(owners[chosen], kind="stable")]
    rows, cuts = np.unique(owners[chosen], return_index=True)
    parts = [x.tobytes() for x in np.split(places[chosen], cuts[1:])] if len(rows) else []
    return pa.table({"row": pa.array(rows, pa.int64()), "places": pa.array(parts, pa.binary())})


def front_coded(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted suffixes as shared prefix lengths, lengths, and the bytes beyond the shared prefixes."""
    shared = [0, *(len(commonprefix(pair)) for pair in zip(suffixes[:-1], suffixes[1:], strict=True))][: len(suffixes)]
    return bytes(shared), bytes(map(len, suffixes)), b"".join(x[n:] for x, n in zip(suffixes, shared, strict=True))


def unfolded(run: tuple[bytes, bytes, bytes]) -> Iterator[tuple[int, bytes]]:
    """(length shared with the one before, suffix) of each entry of a front-coded run."""
    last, at = b"", 0
    for shared, size in zip(run[0], run[1], strict=True):
        last = last[:shared] + run[2][at : at + size - shared]
        at += size - shared
        yield shared, last


def merged(runs: Iterable[tuple[bytes, bytes, bytes]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs; yields for each suffix in order its run and how much it shares with the one before.

    A loser tree: each inner node holds the suffix that lost there and the length
    it shares with the one that beat it. The one that shares more with the last
    suffix merged is the smaller; only if both share the same are bytes compared,
    from that length on.
    """
    runs = [unfolded(x) for x in runs]
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    ended = (-1, b"", -1)
    following = lambda k: (*next(runs[k], (-1, b"")), k) if k < len(runs) else ended

    def played(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser, the loser with what it shares with the winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        x, y, n = a[1], b[1], a[0]
        if x[n:] > y[n:]:
            a, b, x, y = b, a, y, x
        most = min(len(x), len(y))
        while n < most and x[n] == y[n]:
            n += 1
        return a, (n, b[1], b[2])

    losers: list[tuple] = [ended] * leaves
    level = [following(k) for k in range(leaves)]
    while len(level) > 1:
        half = len(level) // 2
        for k in range(half):
            level[k], losers[half + k] = played(level[2 * k], level[2 * k + 1])
        level = level[:half]
    winner = level[0]
    while winner[0] >= 0:
        yield winner[2], winner[0]
        node = (leaves + winner[2]) >> 1
        winner = following(winner[2])
        while node:
            if losers[node][0] >= winner[0]:
                winner, losers[node] = played(winner, losers[node])
            node >>= 1


_ENTRY = np.dtype([("doc", "<i8"), ("row", "<i8"), ("at", "<i4"), ("least", "i1"), ("most", "i1"), ("left", "u1", STARTS - 1)])
RUNS = "bucket int, shared binary, sizes binary, tails binary, entries binary"


def _sorted_runs(buckets: int):
    """Front-coded runs of each bucket, and, as runs without sizes, entries all of whose windows occur earlier in the same run."""

    def flush(suffixes: list[bytes], grams: list[int], entries: np.ndarray) -> Iterator[tuple]:
        rank = np.empty(len(entries), np.int64)
        rank[np.lexsort((entries["at"], entries["row"], entries["doc"]))] = np.arange(len(entries))
        docs, rows, places = (entries[name].tolist() for name in ("doc", "row", "at"))
        bucket = [g % buckets for g in grams]
        around = [bytes((least, most)) + left.tobytes() for least, most, left in entries[["least", "most", "left"]]]
        order = sorted(range(len(entries)), key=lambda i: (bucket[i], suffixes[i], around[i], rank[i]))
        known, runs = {}, {}
        first = 0
        for last, i in zip([None, *order[:-1]], order, strict=True):
            if last is None or suffixes[last] != suffixes[i] or around[last] != around[i]:
                first = i
            elif rows[last] == rows[i] and places[last] == places[i]:
                continue  # the same place in a copy of the row
            elif docs[first] != docs[i] or rows[last] == rows[i]:
                known.setdefault(bucket[i], []).append(i)
                continue
            runs.setdefault(bucket[i], []).append(i)
        for key, own in runs.items():
            shared, sizes, tails = front_coded([suffixes[i] for i in own])
            yield key, shared, sizes, zstandard.compress(tails), zstandard.compress(entries[own].tobytes())
        for key, own in known.items():
            yield key, b"", b"", b"", zstandard.compress(entries[own].tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: tuple) -> pa.RecordBatch:
            out = list(zip(*flush(held[0], held[1], np.concatenate(held[2])), strict=True))
            return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int32()), *(pa.array(x, pa.binary()) for x in out[1:])], ["bucket", "shared", "sizes", "tails", "entries"])

        held: tuple = ([], [], [])
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            row, grams, at, first, last = anchors(data, offsets)
            places = [np.frombuffer(b"".join(x or []), np.int32) for x in batch.column("places").to_pylist()]
            wanted = np.concatenate([x + offsets[k] for k, x in enumerate(places)])
            chosen = np.isin(at, wanted)
            row, grams, at, first, last = (x[chosen] for x in (row, grams, at, first, last))
            entries = np.zeros(len(at), _ENTRY)
            for name in ("doc", "row"):
                entries[name] = batch.column(name).to_numpy()[row]
            entries["at"], entries["least"], entries["most"] = at - offsets[row], at - last, at - first
            back = np.arange(1, STARTS)
            entries["left"] = np.where(back <= (at - first)[:, None], data[np.maximum(at[:, None] - back, 0)], 0)
            joined = data.tobytes()
            held[0].extend(joined[a:b] for a, b in zip(at.tolist(), np.minimum(last + WINDOW, at + WINDOW).tolist(), strict=True))
            held[1].extend(grams.tolist())
            held[2].append(entries)
            if len(held[0]) > RUN_ENTRIES:
                yield packed(held)
                held = ([], [], [])
        if held[0]:
            yield packed(held)

    return run


def _marks(rows: np.ndarray, places: np.ndarray, starts: np.ndarray) -> pa.Table:
    """(row, marks): packed place and the bits of the starts before it from which a window occurs earlier; once for all copies of a row."""
    rows, places, starts = (x[starts != 0] for x in (rows, places, starts))
    order = np.lexsort((places, rows))
    rows, places, starts = (x[order] for x in (rows, places, starts))
    if len(rows):
        own = np.flatnonzero(np.append(True, (np.diff(rows) != 0) | (np.diff(places) != 0)))
        rows, places, starts = rows[own], places[own], np.bitwise_or.reduceat(starts, own)
    owners, cuts = np.unique(rows, return_index=True)
    both = np.stack((places.astype(np.int64), starts.view(np.int64)), axis=1)
    parts = [x.tobytes() for x in np.split(both, cuts[1:])] if len(owners) else []
    return pa.table({"row": pa.array(owners, pa.int64()), "marks": pa.array(parts, pa.binary())})


def _repeats(values: np.ndarray, docs: np.ndarray, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which entries, in order of (doc, row, place), have an equal value in a smaller doc or further up in the same row."""
    order = np.argsort(values, kind="stable")
    docs, rows, places = docs[order], rows[order], places[order]
    begins = np.append(True, np.diff(values[order]) != 0)[: len(order)]
    nth = np.arange(len(order))
    of_value = np.maximum.accumulate(np.where(begins, nth, 0))
    of_row = np.maximum.accumulate(np.where(begins | np.append(True, np.diff(rows) != 0)[: len(order)], nth, 0))
    out = np.empty(len(order), bool)
    out[order] = (docs != docs[of_value]) | (places != places[of_row])
    return out


def _earlier(table: pa.Table) -> pa.Table:
    """Merge the runs of a bucket and mark every window that has an equal one earlier in the corpus."""
    runs, inputs, settled = [], [], []
    for shared, sizes, tails, entries in zip(*(table.column(k).to_pylist() for k in ("shared", "sizes", "tails", "entries")), strict=True):
        entries = np.frombuffer(zstandard.decompress(entries), _ENTRY)
        if sizes:
            runs.append(entries)
            inputs.append((shared, sizes, zstandard.decompress(tails)))
        else:
            low, high = entries["least"].astype(np.uint64), entries["most"].astype(np.uint64)
            settled.append((entries["row"], entries["at"], (np.uint64(2) << high) - (np.uint64(1) << low)))
    order = np.array(list(merged(inputs)), np.int64).reshape(-1, 2)
    begins = np.concatenate(([0], np.cumsum([len(x) for x in runs])))
    source, shared = order[:, 0], order[:, 1]
    nth = np.empty(len(source), np.int64)
    by_run = np.argsort(source, kind="stable")
    nth[by_run] = np.arange(len(source)) - begins[source[by_run]]
    entries = np.concatenate(runs)[begins[source] + nth]
    docs, rows, places = (np.ascontiguousarray(entries[name]) for name in ("doc", "row", "at"))
    rank = np.lexsort((places, rows, docs))
    starts, left = np.zeros(len(entries), np.uint64), np.zeros(len(entries), np.uint64)
    for before in range(STARTS):
        if before:
            left = mix(left + entries["left"][:, before - 1].astype(np.uint64) + np.uint64(1))
        equal = np.cumsum(shared < WINDOW - before).astype(np.uint64)
        own = rank[(entries["least"][rank] <= before) & (before <= entries["most"][rank])]
        values = mix(left[own] + mix(equal[own] + np.uint64(0xA0761D6478BD642F)))
        starts[own[_repeats(values, docs[own], rows[own], places[own])]] |= np.uint64(1 << before)
    return _marks(*(np.concatenate(x) for x in zip((rows, places, starts), *settled, strict=True)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts, spans, removed = [], [], []
        for text, marks in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("marks").to_pylist(), strict=True):
            data = np.frombuffer(text or b"", np.uint8)
            if not marks:
                texts.append(text or b"")
                removed.append(0)
                spans.append(0)
                continue
            found = np.frombuffer(b"".join(marks), np.int64).reshape(-1, 2)
            mark, before = np.nonzero(found[:, 1:] >> np.arange(STARTS) & 1)
            starts, n = found[mark, 0] - before, len(data) + 1
            gone = np.cumsum(np.bincount(starts, minlength=n) - np.bincount(starts + WINDOW, minlength=n))[:-1] > 0
            texts.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(gone & ~np.concatenate(([False], gone[:-1])))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(t) + n for t, n in zip(texts, removed, strict=True)], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(texts, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the bytes of passages that occur earlier.

    A byte goes if it lies in a 100-byte string that also starts earlier: in a
    smaller doc_id, or further up in the same text. Strings are judged on the texts
    as given and never cross them. Of rows with the same doc_id, or without one,
    none is earlier than another. Returns doc_id, n_bytes, n_removed, n_spans and
    kept (bytes). Null texts are empty. Rows without doc_id come before all others.
    Rows that repeat both doc_id and text keep the same.
    """
    text, doc_id = F.coalesce(F.col("text").cast("string"), F.lit("")), F.col("doc_id").cast("long")
    rows = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(-(2**63))).alias("doc"), text.alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc", "text"))
    expected = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (STARTS // 2)
    buckets = max(1, 2 * rows.sparkSession.sparkContext.defaultParallelism, expected // BUCKET_ANCHORS)
    dealt = rows.select("row", "text").mapInArrow(_dealt(buckets), "bucket int, hashes binary, owners binary, places binary")
    repeated = dealt.groupBy("bucket").applyInArrow(_repeated, "row long, places binary")
    places = repeated.groupBy("row").agg(F.collect_list("places").alias("places"))
    runs = rows.select("row", "doc", "text").join(places, "row").select("row", "doc", "text", "places").mapInArrow(_sorted_runs(buckets), RUNS)
    marks = store(runs.groupBy("bucket").applyInArrow(_earlier, "row long, marks binary"), "marks")
    by_row = marks.groupBy("row").agg(F.collect_list("marks").alias("marks"))
    return rows.join(by_row, "row", "left").select("doc_id", "text", "marks").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from each document, and a digest of what it leaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = pa.array([hashlib.sha256(x).hexdigest() for x in batch.column("kept").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], digests], [*batch.schema.names[:4], "kept_sha256"])

    kept = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
