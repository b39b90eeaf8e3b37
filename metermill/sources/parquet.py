"""Parquet sources: typed raw scans, period scans and partitioned read-back."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..fs import FileSystem
from ..publishing import moved_folders
from ..schemas import PERIOD, PERIOD_TRIP_SCHEMA, RAW_TRIP_SCHEMA
from .landing import month_range, period_paths
from .ingest import ship_with_tasks, storage

# A raw monthly file names its period as yyyy-MM just before the extension; a file
# written by Spark is a folder of that name holding part files.
PERIOD_IN_FILE_NAME = r"(\d{4}-\d{2})\.parquet(/[^/]*)?$"

ROW_ID = ("__file", "__row")


def scan_typed_parquet(spark: SparkSession, *paths: str, tagged: bool = False) -> DataFrame:
    """Read raw trip files under the declared 19-column schema, every column nullable.

    Names match regardless of case, a missing column reads as NULL and a 32-bit
    integer widens to 64 bits. With ``tagged`` the files carry their period in
    a ``source_period`` column, which is read too and placed first.
    """
    schema = PERIOD_TRIP_SCHEMA if tagged else RAW_TRIP_SCHEMA
    return spark.read.schema(schema).parquet(*paths)


def with_row_identity(scan: DataFrame) -> DataFrame:
    """Add a physical row identity from a file scan: a hash of the file path and the row's index in it.

    Must be applied directly to a file scan. The identity is stable when a task
    is recomputed, unlike a generated id.
    """
    return scan.select(
        "*",
        F.xxhash64(F.col("_metadata.file_path")).alias(ROW_ID[0]),
        F.col("_metadata.row_index").alias(ROW_ID[1]),
    )


def period_from_file(column: str = "_metadata.file_path") -> F.Column:
    """The ``yyyy-MM`` period a raw file's name (or its folder's name) ends with."""
    return F.regexp_extract(F.col(column), PERIOD_IN_FILE_NAME, 1)


@dataclass(frozen=True)
class PeriodScan:
    """Raw rows of the periods found, tagged with their period, and the periods without a file."""

    trips: DataFrame
    found: list[str]
    missing: list[str]


def scan_periods(
    spark: SparkSession,
    root: str,
    first: str = "2024-01",
    last: str = "2024-12",
    name: str = "trips",
) -> PeriodScan:
    """Read the monthly raw files of a period range in one scan.

    Expected files are ``<root>/yyyy/MM/<name>_yyyy-MM.parquet``. Absent months
    are listed first (a missing path would fail the scan) and reported; each
    row's period comes from its file's name, never from its timestamps.
    """
    fs = FileSystem(spark)
    found, paths, missing = [], [], []
    for period, path in period_paths(root, month_range(first, last), name):
        if fs.exists(path):
            found.append(period)
            paths.append(path)
        else:
            missing.append(period)
    if not paths:
        empty = spark.createDataFrame([], PERIOD_TRIP_SCHEMA)
        return PeriodScan(empty, found, missing)
    scan = scan_typed_parquet(spark, *paths)
    trips = scan.select(period_from_file().alias(PERIOD), *RAW_TRIP_SCHEMA.fieldNames())
    return PeriodScan(trips, found, missing)


def _where_it_lies(fs: FileSystem, path: str, moved: Mapping[str, str | None]) -> list[str]:
    """The paths that hold the published content of ``path`` while some of it is still to be moved there."""
    if path in moved:
        return [moved[path]] if moved[path] else []
    inside = {m[len(path) + 1 :].split("/")[0] for m in moved if m.startswith(f"{path}/")}
    if not inside:
        return [path]
    names = inside | {n for n in fs.list_names(path) if n[0] not in "_."}
    return [p for name in sorted(names) for p in _where_it_lies(fs, f"{path}/{name}", moved)]


def scan_partitioned_parquet(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    period: str | None = None,
) -> DataFrame:
    """Read written output back, recovering ``source_period`` and ``pickup_date`` from folder names.

    ``schema`` lists the data and partition columns. With ``period`` only that
    period's folder is read. A filter on ``pickup_date`` prunes folders. A
    period with no folder reads as zero rows. Nothing is moved: months that a
    writer has published but not yet moved into place are read where they lie.
    A month replaced while a query reads it can fail that query; run it again.
    """
    fs = FileSystem(spark)
    root = root.rstrip("/")
    start = f"{root}/{PERIOD}={period}" if period is not None else root
    by_base: dict[str, list[str]] = {}
    for path in _where_it_lies(fs, start, moved_folders(fs, root)):
        if fs.exists(path):
            by_base.setdefault(path.rsplit(f"/{PERIOD}=", 1)[0], []).append(path)
    reader = spark.read.schema(schema)
    parts = [reader.option("basePath", base).parquet(*found).select(*schema.fieldNames()) for base, found in by_base.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


# What a file's physical column can be for a declared type.
_WIDENS_TO = {"bigint": {"int", "smallint", "tinyint"}, "double": {"float"}}


SCHEMA_CHECK = "file string, column string, declared_type string, file_column string, file_type string, status string"


def _compared(physical: Mapping[str, str], declared: Mapping[str, str]) -> Iterator[tuple]:
    """(column, declared type, file column, file type, status) of every declared and every extra column of one file."""
    folded = {name.lower(): name for name in physical}
    seen = set()
    for column, want in declared.items():
        name = column if column in physical else folded.get(column.lower())
        if name is None:
            yield column, want, None, None, "missing"
            continue
        seen.add(name)
        got = physical[name]
        renamed = "" if name == column else "renamed_by_case"
        if got == want:
            yield column, want, name, got, renamed or "ok"
        elif got in _WIDENS_TO.get(want, set()):
            yield column, want, name, got, f"{renamed},widened" if renamed else "widened"
        else:
            yield column, want, name, got, "mistyped"
    for name, got in physical.items():
        if name not in seen:
            yield None, None, name, got, "undeclared"


def _physical_columns(path: str) -> dict[str, str]:
    """Column names and Spark types by a file's footer."""
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import from_arrow_type

    filesystem, inside = storage(path)
    with filesystem.open_input_file(inside) as file:
        return {f.name: from_arrow_type(f.type, prefer_timestamp_ntz=True).simpleString() for f in pq.ParquetFile(file).schema_arrow}


def raw_schema_check(spark: SparkSession, paths: Sequence[str], declared: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    """Compare each file's physical schema with the declared schema before reading it.

    One row per (file, column): ``ok``, ``missing`` (reads as NULL),
    ``renamed_by_case`` (matches ignoring case), ``widened`` (a narrower type
    the reader widens), ``mistyped`` (the read would fail) or ``undeclared``
    (an extra column, ignored). A file whose footer can't be read has one row, ``unreadable``. Of a folder every
    part file is checked and named. Tasks read the footers, and nothing else, of the files that
    Spark lists, through ``pyarrow.fs``.
    """
    types = {f.name: f.dataType.simpleString() for f in declared.fields}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path in pdf["path"]:
                try:
                    physical = _physical_columns(path)
                except Exception:  # a broken file becomes a status row
                    rows.append((path, None, None, None, None, "unreadable"))
                else:
                    rows += [(path, *row) for row in _compared(physical, types)]
            yield pd.DataFrame(rows, columns=["file", "column", "declared_type", "file_column", "file_type", "status"])

    ship_with_tasks(sys.modules[__name__], sys.modules[storage.__module__])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(list(paths))
    return files.select("path").mapInPandas(run, SCHEMA_CHECK)
