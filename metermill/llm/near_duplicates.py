"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes its set of word shingles. From the minima of 128 hash
   functions, four at a time form 32 band keys, and their low 4 bits are packed
   into a 64-byte signature.
2. Texts with equal sets count as one node, so exact copies never form pairs.
3. Nodes that share a band key are compared by the number of equal low bits,
   corrected for chance collisions. Within a bucket only the links of a spanning
   forest leave the task.
4. The groups found so are confirmed on full sets: their members are compared
   exactly, and again only a spanning forest leaves the task.

Buckets and groups over ``BLOCK`` members are cut into blocks that share some
members; only what these don't connect is compared across blocks. So no task holds
an unbounded group, and no link between different groups is left out. At the default
similarity of 0.8 a pair misses all 32 bands with a chance of 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import join_checked
from .shared import connected_in_groups, store
from .words import mix, shingle_hashes, slices, text_bytes, whole_groups, word_hashes

BANDS, ROWS, BITS = 32, 4, 4
HASHES = BANDS * ROWS
#: The estimate's error at similarity 0.8 is 0.037 (one standard deviation); pairs this far below the limit are still confirmed.
MARGIN = 0.18
BLOCK = 1024
#: Up to this many linked document ids are broadcast to fetch their texts again (about 40 MB); above it they are shuffled.
MAX_BROADCAST_IDS = 2_000_000

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row, ascending, and where each row's begin."""
    hashes, _, _, rows = word_hashes(*text_bytes(batch.column("text")))
    values, offsets = shingle_hashes(hashes, rows, size)
    sets = [np.unique(values[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate(([0], np.cumsum([len(x) for x in sets], dtype=np.int64)))


def _set_ids(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit identifier of each row's set; 0 for the empty set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    sizes = np.diff(offsets).astype(np.uint64)
    return np.where(sizes > 0, mix(total[offsets[1:]] - total[offsets[:-1]] + sizes), np.uint64(0)).view(np.int64)


def _signed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, offsets = _sets(batch, size)
            full = np.flatnonzero(np.diff(offsets))
            minima = np.zeros((batch.num_rows, HASHES), np.uint64)
            for k, factor in enumerate(_FACTORS if len(full) else ()):
                minima[full, k] = np.minimum.reduceat(values * factor, offsets[full])
            minima >>= np.uint64(20)
            keys = np.full((batch.num_rows, BANDS), np.arange(BANDS), np.uint64)
            for k in range(ROWS):
                keys = mix(keys + minima[:, k::ROWS])
            planes = [np.packbits((minima >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1) for b in range(BITS)]
            packed = np.ascontiguousarray(np.concatenate(planes, axis=1))
            ends = np.arange(batch.num_rows + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(_set_ids(values, offsets)),
                    pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(ends * BANDS, pa.array(keys.view(np.int64).ravel())),
                    pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends * packed.shape[1]), pa.py_buffer(packed)]),
                ],
                ["doc_id", "node", "n_shingles", "bands", "signature"],
            )

    return run


def _forest(n: int, linked) -> list[tuple[int, int]]:
    """Links that connect all that ``linked`` connects; ``linked(i)`` gives the earlier members linked to i."""
    label, out = np.arange(n), []
    for i in range(1, n):
        near = linked(i)
        found, first = np.unique(label[near], return_index=True)
        if len(found):
            out += [(i, int(near[k])) for k in first]
            label[i] = found[0]
            if len(found) > 1:
                label[: i + 1][np.isin(label[: i + 1], found)] = found[0]
    return out


def _links(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([x[k] for x in pairs] or [np.zeros(0, np.int64)]).astype(np.int64) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _estimated(least: float):
    """Within each bucket, links between signatures whose corrected share of equal minima is at least ``least``."""
    chance = 2.0**-BITS
    most_unequal = int(HASHES * (1 - least) * (1 - chance))

    def unequal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        differ = (x ^ y).reshape(-1, BITS, HASHES // 64)
        return np.bitwise_count(np.bitwise_or.reduce(differ, axis=1)).sum(axis=1, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "unit"):
            nodes = table.column("node").to_numpy()
            bits = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(len(nodes), -1)
            sizes, out = np.diff(cuts), []
            two = cuts[:-1][sizes == 2]
            near = two[unequal(bits[two], bits[two + 1]) <= most_unequal]
            out.append((nodes[near], nodes[near + 1]))
            for begin, n in zip(cuts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                own, ids = bits[begin : begin + n], nodes[begin : begin + n]
                forest = np.array(_forest(n, lambda i, own=own: np.flatnonzero(unequal(own[:i], own[i]) <= most_unequal)), np.int64)
                if len(forest):
                    out.append((ids[forest[:, 0]], ids[forest[:, 1]]))
            yield _links(out)

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, offsets = _sets(batch, size)
            sets = [values[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(values, offsets)), pa.array(sets, pa.binary())], ["node", "shingles"])

    return run


def _confirmed(percent: int):
    """Within each unit, links between sets whose shared part is at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "unit"):
            nodes, shingles, out = table.column("node").to_numpy(), table.column("shingles"), []
            for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                first = np.sort(np.unique(nodes[begin:end], return_index=True)[1])
                ids = nodes[begin + first]
                sets = [np.frombuffer(shingles[begin + k].as_py(), np.uint64) for k in first.tolist()]
                sizes = np.array([len(x) for x in sets])
                # Posting lists of the unit: walking a set's shingles counts what it shares with every earlier one.
                values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
                owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(inverse, kind="stable")]
                starts = np.concatenate(([0], np.cumsum(counts)))
                offsets = np.concatenate(([0], np.cumsum(sizes)))

                def linked(i: int) -> np.ndarray:
                    own = inverse[offsets[i] : offsets[i + 1]]
                    own = own[counts[own] > 1]
                    n = counts[own]
                    at = np.arange(n.sum()) + np.repeat(starts[own] - np.cumsum(n) + n, n)
                    shared = np.bincount(owners[at], minlength=i + 1)[:i]
                    return np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[:i] - shared))

                forest = np.array(_forest(len(ids), linked), np.int64)
                if len(forest):
                    out.append((ids[forest[:, 0]], ids[forest[:, 1]]))
            yield _links(out)

    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets overlap by at least ``percent`` of their union.

    ``docs`` has doc_id and text; other columns are ignored. Returns per row:
    doc_id, n_shingles (size of the set), component_id (smallest doc_id that can
    be reached over links) and kept (doc_id is component_id).

    A text with fewer words than a shingle has its whole sequence as its one
    shingle. Null, empty or wordless texts are linked with nothing. Rows that
    repeat a doc_id with the same text get the same result. A row without doc_id
    is kept, with a null component, and links nothing.
    """
    return _grouped(docs, shingle_words, percent).select("doc_id", "n_shingles", "component_id", "kept")


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The groups with each row's ``node`` and the ``root`` of its group; texts that share a doc_id may be in different ones."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = store(
        docs.mapInArrow(_signed(shingle_words), "doc_id long, node long, n_shingles long, bands array<long>, signature binary"),
        "signatures",
    )
    nodes = store(
        signed.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("signature").alias("signature")),
        "nodes",
    )
    banded = nodes.select("node", F.explode("bands").alias("group"))
    near = connected_in_groups(banded, nodes.select("node", "signature"), _estimated(percent / 100 - MARGIN), BLOCK)
    groups = store(near, "candidates")
    ids = nodes.join(groups.select("node"), "node").select(F.col("first_id").alias("doc_id"))
    texts, _ = join_checked(docs, ids, ["doc_id"], "left_semi", MAX_BROADCAST_IDS)
    sets = store(texts.select("text").mapInArrow(_full_sets(shingle_words), "node long, shingles binary"), "sets")
    roots = connected_in_groups(groups.select(F.col("root").alias("group"), "node"), sets, _confirmed(percent), BLOCK)
    classes = nodes.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = classes.join(classes.groupBy("root").agg(F.min("first_id").alias("lowest")), "root").select("node", "lowest", "root")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "node")
        .join(lowest, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), "node", "root")
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over four-word shingles, one row per document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)


def _with_node(schema: T.StructType, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_set_ids(*_sets(batch, size)))], schema.names)

    return run


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs``, with all columns, for each group: that with the smallest doc_id.

    If texts of a group share this doc_id, one of them stays. Rows without doc_id
    or without words are in no group and all stay.
    """
    groups = store(_grouped(docs, shingle_words, percent), "groups")
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    dropped = groups.where("NOT kept").select("doc_id")
    if repeated.isEmpty():
        return join_checked(docs, dropped, ["doc_id"], "left_anti", MAX_BROADCAST_IDS)[0].select(docs.columns)
    # A doc_id of several rows doesn't tell which of them to keep; their sets do.
    repeated = store(repeated, "repeated-ids")
    once, _ = join_checked(docs, dropped.union(repeated).distinct(), ["doc_id"], "left_anti", MAX_BROADCAST_IDS)
    several, _ = join_checked(docs, repeated, ["doc_id"], "left_semi", MAX_BROADCAST_IDS)
    schema = T.StructType([*docs.schema.fields, T.StructField("_node", T.LongType())])
    several = several.select(docs.columns).mapInArrow(_with_node(schema, shingle_words), schema)
    chosen = groups.where("kept AND n_shingles > 0").groupBy("root", "doc_id").agg(F.min("node").alias("_node")).select("doc_id", "_node")
    row = F.min_by(F.struct(*docs.columns), F.xxhash64(F.coalesce("text", F.lit("")))).alias("_row")
    first = several.where("_node <> 0").join(chosen, ["doc_id", "_node"], "left_semi").groupBy("doc_id", "_node").agg(row).select("_row.*")
    return once.select(docs.columns).union(several.where("_node = 0").select(docs.columns)).union(first)
