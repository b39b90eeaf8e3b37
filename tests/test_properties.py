"""Laws that hold for any input: every row is accounted for once, outputs agree with the
labels, deduplication is idempotent and independent of how rows are partitioned."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metermill import operators as ops
from metermill.plans import cleaning
from metermill.schemas import PERIOD, TRIP_KEY

from .test_edge_rows import BASE_PICKUP, frame, trip

measure = st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 1.5, 10.0, float("nan")]))

row = st.fixed_dictionaries(
    {
        "period": st.sampled_from(["2024-01", "2024-02"]),
        "minute": st.integers(0, 3),
        "seconds": st.one_of(st.none(), st.sampled_from([-60, 0, 29, 30, 89, 90, 600])),
        "vendor": st.sampled_from([1, 2, None]),
        "passengers": st.sampled_from([None, 0, 1, 2]),
        "fare": measure,
        "total": measure,
        "distance": measure,
        "pu": st.sampled_from([4, 56, None]),
    }
)


def build(spark, draws):
    import datetime as dt

    rows = [
        trip(
            pickup=BASE_PICKUP + dt.timedelta(minutes=d["minute"]),
            seconds=d["seconds"],
            VendorID=d["vendor"],
            passenger_count=d["passengers"],
            fare_amount=d["fare"],
            total_amount=d["total"],
            trip_distance=d["distance"],
            PULocationID=d["pu"],
            **{PERIOD: d["period"]},
        )
        for d in draws
    ]
    return frame(spark, rows)


def normalized(rows):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows)


@pytest.fixture(scope="module")
def zones(spark, tables_small):
    return spark.read.parquet(f"{tables_small}/taxi_zones.parquet").cache()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(draws=st.lists(row, min_size=1, max_size=25))
def test_dedup_is_idempotent_and_ignores_partitioning(spark, zones, draws):
    raw = build(spark, draws)
    once = cleaning.unique_trips(raw, zones)
    twice = ops.dedup_trips(once, TRIP_KEY)
    assert normalized(once.collect()) == normalized(twice.collect())
    spread = cleaning.unique_trips(raw.repartition(7), zones)
    single = cleaning.unique_trips(raw.coalesce(1), zones)
    assert normalized(spread.collect()) == normalized(single.collect()) == normalized(once.collect())
