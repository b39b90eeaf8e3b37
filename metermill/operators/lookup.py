"""Dimension lookups: left joins onto small tables with unique keys.

A lookup never changes the row count of the fact side, so the dimension's key
must be unique; this is checked on the small side before joining. The
dimension is broadcast only after its row count has been measured against a
bound; above the bound the join is left to the planner (sort-merge or an
adaptive broadcast) instead of shipping an unbounded table to every executor.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import PAYMENT_TYPE_LABELS


class DuplicateDimensionKey(ValueError):
    """The dimension repeats a key, so a lookup would multiply fact rows."""


def measure_dimension(dim: DataFrame, key: str) -> tuple[int, int]:
    """Row count and number of repeated non-NULL keys of a dimension (one small action)."""
    row = dim.agg(
        F.count(F.lit(1)).alias("n"),
        (F.count(F.col(key)) - F.count_distinct(F.col(key))).alias("repeats"),
    ).first()
    return int(row["n"]), int(row["repeats"] or 0)


def prepare_dimension(dim: DataFrame, key: str, max_broadcast_rows: int) -> DataFrame:
    """Check a dimension's key and size; return it with a broadcast hint when it is small enough."""
    n, repeats = measure_dimension(dim, key)
    if repeats:
        raise DuplicateDimensionKey(
            f"dimension key {key!r} repeats {repeats} time(s); a lookup would multiply rows"
        )
    return F.broadcast(dim) if n <= max_broadcast_rows else dim


def lookup_dimension(
    df: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Mapping[str, str],
    checked: bool = False,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Left-join ``dim`` onto ``df`` on ``fact_key = dim_key`` and add ``columns`` (source -> new name).

    The dimension key and any dimension column not asked for are not carried.
    Pass ``checked=True`` when ``dim`` already went through :func:`prepare_dimension`.
    """
    renamed = {dim_key: f"__lk_{dim_key}"}
    side = dim.select(
        F.col(dim_key).alias(renamed[dim_key]),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    if not checked:
        side = prepare_dimension(side, renamed[dim_key], max_broadcast_rows)
    joined = df.join(side, df[fact_key] == side[renamed[dim_key]], "left")
    return joined.drop(renamed[dim_key])


def code_table(spark: SparkSession, labels: Mapping[int, str], code: str, label: str) -> DataFrame:
    """An inline dimension from literal (code, label) pairs; its size is fixed by the literal.

    Built from literals inside the JVM (an inline table), not from Python rows.
    """
    rows = [F.struct(F.lit(int(k)).cast(T.LongType()).alias(code), F.lit(v).alias(label)) for k, v in labels.items()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def lookup_payment_type(df: DataFrame, labels: Mapping[int, str] = PAYMENT_TYPE_LABELS) -> DataFrame:
    """Replace ``payment_type`` codes with their labels under the same column name.

    The code table is a literal of a handful of rows, so it is broadcast without a size check.
    """
    dim = F.broadcast(code_table(df.sparkSession, labels, "__payment_code", "__payment_label"))
    joined = df.join(dim, df["payment_type"] == dim["__payment_code"], "left")
    return joined.drop("payment_type", "__payment_code").withColumnRenamed("__payment_label", "payment_type")


def lookup_zone_names(df: DataFrame, zones: DataFrame, checked: bool = False, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Add ``Pickup_Zone`` and ``Dropoff_Zone``: the same zone table in two roles.

    The borough is not carried. Spark reuses one broadcast of the zone table for both joins.
    """
    side = zones.select("LocationID", "Zone")
    if not checked:
        side = prepare_dimension(side, "LocationID", max_broadcast_rows)
    out = lookup_dimension(df, side, "PULocationID", "LocationID", {"Zone": "Pickup_Zone"}, checked=True)
    return lookup_dimension(out, side, "DOLocationID", "LocationID", {"Zone": "Dropoff_Zone"}, checked=True)
