"""Fetch raw monthly files into the landing area as a distributed Spark job.

Each pending file is fetched by an executor task, streamed in chunks to a
temporary name beside its destination and renamed into place only when it has
the announced size, so a cut-off file never looks landed. A failed fetch is
recorded as a status row and does not stop the others. Destinations may be
local/shared paths or any URI ``pyarrow.fs`` understands.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from types import ModuleType

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..fs import FileSystem
from ..operators.joins import materialize

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

REPAIR_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

_CHUNK = 8 * 1024 * 1024


def _copy_whole(response, out) -> int:
    """Copy a reply and return its size; a reply shorter than it announced is an error."""
    size = 0
    while chunk := response.read(_CHUNK):
        out.write(chunk)
        size += len(chunk)
    announced = response.headers.get("Content-Length")
    if announced is not None and int(announced) != size:
        raise EOFError(f"the reply ended after {size} of {announced} bytes")
    return size


def ship_with_tasks(*modules: ModuleType) -> None:
    """Send the modules' task code along with jobs, so that executors need no installed copy of it."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def storage(path: str):
    """The file system of ``path`` and the path in it."""
    from pyarrow import fs as pafs

    if "://" in path:
        return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return pafs.LocalFileSystem(), path.removeprefix("file:")


@contextmanager
def _fetched(url: str, filesystem, target: str, timeout: float) -> Iterator[tuple[str, int]]:
    """A temporary file beside ``target`` with all that ``url`` sends, and its size; it is removed unless moved away."""
    import urllib.request

    from pyarrow import fs as pafs

    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
    tmp = f"{target}.part-{uuid.uuid4().hex}.tmp"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response, filesystem.open_output_stream(tmp) as out:
            size = _copy_whole(response, out)
        yield tmp, size
    finally:
        if filesystem.get_file_info(tmp).type == pafs.FileType.File:
            filesystem.delete_file(tmp)


def _fetch_one(url: str, path: str, timeout: float) -> tuple[str, int | None, str | None]:
    from pyarrow import fs as pafs

    try:
        filesystem, target = storage(path)
        info = filesystem.get_file_info(target)
        if info.type == pafs.FileType.File:
            return "already_landed", int(info.size), None
        with _fetched(url, filesystem, target, timeout) as (tmp, size):
            filesystem.move(tmp, target)
        return "downloaded", size, None
    except Exception as exc:  # a failed fetch becomes a status row
        return "failed", None, f"{type(exc).__name__}: {exc}"


def _rows_if_whole(filesystem, path: str) -> int | None:
    """The number of rows of a Parquet file, None if it is cut off, empty or no Parquet file.

    The footer comes last and says where each column's data lies, so a file that ends
    with a sound footer and has room for the data before it is whole.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    with filesystem.open_input_file(path) as file:
        size = file.size()
        try:
            metadata = pq.ParquetFile(file).metadata
        except (pa.ArrowInvalid, OSError):
            return None
    groups = [metadata.row_group(k) for k in range(metadata.num_row_groups)]
    columns = [group.column(c) for group in groups for c in range(group.num_columns)]
    ends = [min(c.data_page_offset, c.dictionary_page_offset or c.data_page_offset) + c.total_compressed_size for c in columns]
    return metadata.num_rows if max(ends, default=0) <= size - metadata.serialized_size - 8 else None


def _repair_one(url: str, path: str, timeout: float) -> tuple[str, int | None, int | None, str | None]:
    from pyarrow import fs as pafs

    try:
        filesystem, target = storage(path)
        info = filesystem.get_file_info(target)
        landed = info.type == pafs.FileType.File
        n_rows = _rows_if_whole(filesystem, target) if landed else None
        if n_rows is not None:
            return "kept", n_rows, int(info.size), None
        with _fetched(url, filesystem, target, timeout) as (tmp, size):
            n_rows = _rows_if_whole(filesystem, tmp)
            if n_rows is None:
                raise EOFError(f"the source sent {size} bytes that aren't a whole Parquet file")
            if landed:
                folder, name = target.rsplit("/", 1)
                filesystem.move(target, f"{folder}/_broken-{uuid.uuid4().hex[:8]}-{name}")
            filesystem.move(tmp, target)
        return "replaced" if landed else "fetched", n_rows, size, None
    except Exception as exc:  # a failed repair becomes a status row
        return "failed", None, None, f"{type(exc).__name__}: {exc}"


def _each_file(work: Callable[[str, str, float], tuple], schema: T.StructType, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [(period, url, path, *work(url, path, timeout)) for period, url, path in zip(pdf["period"], pdf["url"], pdf["path"])]
            whole_numbers = {f.name: "Int64" for f in schema.fields if isinstance(f.dataType, T.LongType)}
            yield pd.DataFrame(out, columns=schema.fieldNames()).astype(whole_numbers)

    return run


def _over_files(files: DataFrame, work: Callable[[str, str, float], tuple], schema: T.StructType, timeout: float, parallelism: int | None) -> DataFrame:
    """Do ``work`` for every file, in tasks of their own, and keep the status rows."""
    ship_with_tasks(sys.modules[__name__])
    root = FileSystem(files.sparkSession).qualify("/")
    home = "" if root.startswith("file:") else root.rstrip("/")
    path = F.when(F.col("path").startswith("/"), F.concat(F.lit(home), "path")).otherwise(F.col("path"))
    rows = files.select("period", "url", path.alias("path"))
    n = parallelism or max(1, rows.count())
    return materialize(rows.repartition(n).mapInPandas(_each_file(work, schema, timeout), schema))


def ingest_files(pending: DataFrame, timeout: float = 300.0, parallelism: int | None = None) -> DataFrame:
    """Fetch every ``(period, url, path)`` row; one status row per file.

    A plain path means the cluster's default file system. The files are spread
    evenly over tasks. The status table is
    materialized once in the shared checkpoint folder, so later actions on it
    never fetch again.
    """
    return _over_files(pending, _fetch_one, STATUS_SCHEMA, timeout, parallelism)


def repair_landed_files(manifest: DataFrame, timeout: float = 300.0, parallelism: int | None = None) -> DataFrame:
    """Check the landed Parquet file of every ``(period, url, path)`` row and fetch those that aren't whole.

    status is ``kept`` for a whole file, which stays as it is, ``replaced`` for a cut-off or empty
    one, ``fetched`` for an absent one and ``failed`` if the source can't send a whole
    file; then what had landed stays. n_rows counts the rows of the landed file. A
    replaced file is kept beside the new one under a name that starts with ``_broken-``,
    which Spark's readers skip. Only footers of landed files are read.
    """
    return _over_files(manifest, _repair_one, REPAIR_SCHEMA, timeout, parallelism)
