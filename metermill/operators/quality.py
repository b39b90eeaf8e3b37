"""Validation, quarantine, deduplication and rejection tracking.

The order of the rules matters and is fixed here: validity of the measures,
then a positive duration, then one survivor per trip key. A row that fails
validity never displaces a valid twin, and speed is only computed for rows with
a positive duration.

Deduplication ranks rows inside each key with ``row_number() = 1``. Spark plans
that with a partial ``WindowGroupLimit`` before the shuffle, so every map task
forwards at most one row per key: a key holding a large share of all rows is
reduced map-side and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as MF
from ..schemas import MEASURES, PERIOD, TRIP_KEY

# The survivor of a key is the first row by these columns, then by every remaining column.
SURVIVOR_LEAD = ("tpep_dropoff_datetime", "VendorID", "total_amount")

DISPOSITIONS = ("quarantine", "null_measure", "bad_duration", "duplicate", "clean")


def filter_valid(enriched: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rows whose measures are all > 0; NULL fails, NaN passes. Predicates reach the Parquet scan."""
    return enriched.where(MF.positive_predicate(measures))


def drop_null_required(df: DataFrame, required: Sequence[str] = ("passenger_count",)) -> DataFrame:
    """Rows whose required columns are all non-NULL; NaN is not NULL."""
    return df.na.drop(how="any", subset=list(required))


def with_trip_duration(df: DataFrame) -> DataFrame:
    """Add ``trip_duration`` in whole minutes (a double) from the decoded times."""
    return df.withColumn("trip_duration", MF.trip_duration("tpep_pickup_datetime", "tpep_dropoff_datetime"))


def filter_positive_duration(df: DataFrame) -> DataFrame:
    """Add ``trip_duration`` and keep rows where it is > 0, that is at least 30 whole seconds."""
    return with_trip_duration(df).where(F.col("trip_duration") > F.lit(0.0))


def quarantine_invalid(enriched: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rows with any measure <= 0. NULL and NaN do not qualify; nothing is deduplicated."""
    return enriched.where(MF.not_positive_predicate(measures))


def survivor_order(columns: Sequence[str], key: Sequence[str] = TRIP_KEY, lead: Sequence[str] = SURVIVOR_LEAD) -> list[Column]:
    """Ascending, NULLs last (NaN sorts above every number): the lead columns, then all others in order."""
    rest = [c for c in columns if c not in key and c not in lead]
    return [F.col(c).asc_nulls_last() for c in [*lead, *rest] if c in columns]


def dedup_trips(
    df: DataFrame,
    key: Sequence[str] = TRIP_KEY,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per ``key`` (NULL keys equal each other), the first by ``order``.

    The default order is :func:`survivor_order` over the frame's columns, so the
    survivor is fully determined and running the operator twice changes nothing.
    """
    order = list(order) if order is not None else survivor_order(df.columns, key)
    # Rows are sorted by the key. The period comes last in it, since comparing two rows by their period hardly ever settles their order.
    w = Window.partitionBy(*sorted(key, key=lambda c: c == PERIOD)).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def candidate_condition(measures: Sequence[str] = MEASURES) -> Column:
    """Valid measures and a positive duration: the rows deduplication chooses among.

    Requires ``trip_duration``.
    """
    return MF.all_positive(measures) & F.coalesce(F.col("trip_duration") > F.lit(0.0), F.lit(False))


def rule_checks(measures: Sequence[str] = MEASURES) -> list[tuple[str, Column]]:
    """Every validation rule as (reason name, violated?) with never-NULL conditions.

    Requires ``trip_duration``.
    """
    checks = [(f"{m}_not_positive", F.coalesce(F.col(m) <= F.lit(0), F.lit(False))) for m in measures]
    checks += [(f"{m}_null", F.col(m).isNull()) for m in measures]
    dur = F.col("trip_duration")
    checks.append(("trip_duration_null", dur.isNull()))
    checks.append(("trip_duration_not_positive", F.coalesce(dur <= F.lit(0.0), F.lit(False))))
    return checks


def with_rule_outcome(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Add ``__outcome``: the first failing rule ('quarantine', 'null_measure', 'bad_duration')
    or 'candidate', and ``reject_reasons``: one name per violated rule.

    Requires ``trip_duration``.
    """
    reasons = [F.when(cond, F.lit(name)) for name, cond in rule_checks(measures)]
    dur = F.col("trip_duration")
    outcome = (
        F.when(MF.any_not_positive(measures), F.lit("quarantine"))
        .when(MF.any_null(measures), F.lit("null_measure"))
        .when(~F.coalesce(dur > F.lit(0.0), F.lit(False)), F.lit("bad_duration"))
        .otherwise(F.lit("candidate"))
    )
    return df.withColumns({"__outcome": outcome, "reject_reasons": F.array_compact(F.array(*reasons))})


def track_rejections(
    decoded: DataFrame,
    row_id: Sequence[str],
    key: Sequence[str] = TRIP_KEY,
    measures: Sequence[str] = MEASURES,
    output: Sequence[str] | None = None,
) -> DataFrame:
    """Give every row one disposition and the reasons it was rejected.

    ``decoded`` holds decoded trips with ``trip_duration`` and a physical row
    identity ``row_id`` (for file scans, the file and the row's index in it).
    Rows that pass every rule are ranked in two skew-safe steps: the survivor
    of every key is chosen by :func:`dedup_trips` (reduced map-side), and they
    learn whether they are their key's survivor by one left join on the row
    identity, which is unique and so spreads evenly however many rows share a
    trip key. Rows failing a rule keep the first rule they failed and take no part in the join.
    """
    labelled = with_rule_outcome(decoded, measures)
    keep = list(output) if output is not None else [c for c in decoded.columns if c not in row_id]
    candidate = F.col("__outcome") == F.lit("candidate")
    # The duration follows from the pickup, in the key, and the dropoff, first in the order.
    ranked_cols = [c for c in decoded.columns if c not in row_id and c != "trip_duration"]
    order = survivor_order(ranked_cols, key) + [F.col(c).asc() for c in row_id]
    survivors = dedup_trips(labelled.where(candidate).select(*ranked_cols, *row_id), key, order).select(
        *row_id, F.lit(True).alias("__survivor")
    )
    survived = F.coalesce(F.col("__survivor"), F.lit(False))
    passed = labelled.where(candidate).select(*keep, *[c for c in row_id if c not in keep]).join(survivors, list(row_id), "left")
    failed = labelled.where(~candidate).select(*keep, F.col("__outcome").alias("disposition"), "reject_reasons")
    return failed.union(
        passed.select(
            *keep,
            F.when(survived, F.lit("clean")).otherwise(F.lit("duplicate")),
            F.when(survived, F.array().cast("array<string>")).otherwise(F.array(F.lit("duplicate"))),
        )
    )


def disposition_totals(
    decoded: DataFrame,
    key: Sequence[str] = TRIP_KEY,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Per period: raw rows, rows per failing rule and per reason, candidates and distinct candidate keys.

    No row is ranked. Counts per period combine inside each map task, so only
    a few rows per task are shuffled; the clean count is the number of
    distinct candidate keys (each yields exactly one survivor), for which only
    the key columns of candidate rows are shuffled. Reason counts are in
    ``reason__<name>``.
    """
    labelled = with_rule_outcome(decoded, measures)
    o = F.col("__outcome")
    checks = rule_checks(measures)
    per_period = labelled.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(o == "quarantine").alias("n_quarantine"),
        F.count_if(o == "null_measure").alias("n_null_measure"),
        F.count_if(o == "bad_duration").alias("n_bad_duration"),
        F.count_if(o == "candidate").alias("n_candidates"),
        *[F.count_if(cond).alias(f"reason__{name}") for name, cond in checks],
    )
    keys = labelled.where(o == "candidate").select(*key).distinct()
    clean = keys.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("n_clean"))
    return per_period.join(clean, PERIOD, "left").withColumn("n_clean", F.coalesce(F.col("n_clean"), F.lit(0)))
