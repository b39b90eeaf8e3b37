"""Documents in flat files of token ids that have no index.

Each file is a plain sequence of 16- or 32-bit ids in which one id ends every
document. Blocks of a file are searched for it at once; a prefix scan over the
blocks then carries on the count of documents and the last end before a block,
so a document may span any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import store

BLOCK_IDS = 1 << 18
#: Bytes of a file that are one row of work.
RANGE_BYTES = 1 << 26


def _opened(path: str) -> pa.NativeFile:
    """A file of shared storage, for reading at any place."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem().open_input_file("/" + path[5:].lstrip("/"))
    filesystem, target = pafs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
    return filesystem.open_input_file(target)


def _in_reach(path: str) -> bool:
    try:
        _opened(path).close()
    except (OSError, ValueError, NotImplementedError):
        return False
    return True


def document_spans(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per document of every file in ``path``: file (its whole path), document (from 0), start (in ids), n_tokens without the end, ended.

    Ids are little-endian. ``ended`` is false for ids after a file's last end; an
    empty file has no documents; bytes after the last whole id are ignored. Tasks
    read ranges of the files, of any size; only on storage that ``pyarrow.fs`` can't
    open is a file read in one piece, up to Spark's limit of 2 GB.
    """

    blocks_each = max(1, RANGE_BYTES // (block_ids * id_bytes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, first, last, content in zip(*(batch.column(k).to_pylist() for k in range(4)), batch.column(4), strict=True):
                total = length // id_bytes
                with pa.BufferReader(content.as_buffer()) if content.is_valid else _opened(path) as source:
                    for block in range(first, last):
                        begin = block * block_ids
                        source.seek(begin * id_bytes)
                        part = np.frombuffer(source.read(min(block_ids, total - begin) * id_bytes), f"<u{id_bytes}")
                        ends = np.flatnonzero(part == end_id) + begin
                        left = begin + block_ids >= total and part[-1] != end_id
                        ends = np.append(ends, total) if left else ends
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([path]), pa.array([block], pa.int32()), pa.array([ends.astype(np.int64)]), pa.array([not left])],
                            ["file", "block", "ends", "ended"],
                        )

    files = spark.read.format("binaryFile").load(path)
    n_blocks = F.ceil(F.floor(F.col("length") / id_bytes) / block_ids).cast("int")
    known = files.agg(F.min("path"), F.sum("length")).first()
    if known[0] is None or _in_reach(known[0]):
        tasks = max(2 * spark.sparkContext.defaultParallelism, (known[1] or 0) // RANGE_BYTES)
        begins = F.explode(F.sequence(F.lit(0), n_blocks - 1, F.lit(blocks_each))).alias("first")
        ranges = files.select("path", "length").where(n_blocks > 0).select("path", "length", begins)
        ranges = ranges.select("path", "length", "first", F.least(F.col("first") + blocks_each, n_blocks).alias("last"), F.lit(None).cast("binary").alias("content"))
        ranges = ranges.repartition(tasks, "path", "first")
    else:
        ranges = files.select("path", "length", F.lit(0).alias("first"), n_blocks.alias("last"), "content")
    blocks = ranges.mapInArrow(search, "file string, block int, ends array<long>, ended boolean")
    blocks = store(blocks, "document-ends")
    # The scan sees two numbers a block, however many documents end there.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"), F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last_end")
    )
    stitched = blocks.join(before, ["file", "block"])
    spans = stitched.select("file", "documents", "last_end", "ends", "ended", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("last_end")).otherwise(F.get("ends", F.col("k") - 1)) + 1
    return spans.select(
        "file",
        (F.col("documents") + F.col("k")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("ended") | (F.col("k") < F.size("ends") - 1)).alias("ended"),
    )
