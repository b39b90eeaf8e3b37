"""Taking refunded trips out of the clean trips.

A refund arrives as a record of its own with the amount negated. Cleaning
quarantines it, but the charge it takes back is a valid trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize
from ..sinks.parquet import write_periods

#: What a refund has in common with the charge it cancels, besides the opposite amount.
REFUND_KEY = ("VendorID", "PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime")


def mark_refunded(charges: DataFrame, refunds: DataFrame) -> DataFrame:
    """``charges`` with a column ``refunded``: whether a refund has the same key, NULLs equal, and exactly the opposite total.

    Only positive totals can be refunded. ``refunds`` has decoded times; its periods and repeats don't matter.
    """
    total = F.col("total_amount")
    keys = refunds.where(total < 0).select(*[F.col(k).alias(f"__{k}") for k in REFUND_KEY], (-total).alias("__total")).distinct().withColumn("__refunded", F.lit(True))
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in REFUND_KEY] + [total == F.col("__total")]
    return charges.join(keys, same, "left").select(*charges.columns, F.coalesce("__refunded", F.lit(False)).alias("refunded"))


def cancel_refunded_trips(clean: DataFrame, refunds: DataFrame, kept_root: str, cancelled_root: str, periods: Sequence[str]) -> tuple[dict[str, int], dict[str, int]]:
    """Write the clean trips that no refund cancels to one output and the cancelled ones to another; return the rows per period of both.

    Both outputs are replaced whole for ``periods``.
    """
    marked = materialize(mark_refunded(clean, refunds))
    return (
        write_periods(marked.where("NOT refunded").drop("refunded"), kept_root, periods),
        write_periods(marked.where("refunded").drop("refunded"), cancelled_root, periods),
    )
