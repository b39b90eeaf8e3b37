"""Approximate reports stay within their error bounds of a brute-force answer."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from metermill import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_routes_within_five_percent(spark, data_root, scale):
    tables = str(data_root / scale)
    clean = jobs.clean_trip_rows(spark, tables).select("pickup_date", "PULocationID", "DOLocationID").collect()
    exact, trips = defaultdict(set), defaultdict(int)
    for r in clean:
        exact[r.pickup_date].add((r.PULocationID, r.DOLocationID))
        trips[r.pickup_date] += 1
    got = {r.pickup_date: r for r in jobs.approx_daily_distinct_routes(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, pairs in exact.items():
        assert got[day].n_trips == trips[day]
        assert abs(got[day].approx_routes - len(pairs)) <= 0.05 * len(pairs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_speed_quantiles_within_one_percent_of_rank(spark, data_root, scale):
    tables = str(data_root / scale)
    speeds, trips = defaultdict(list), defaultdict(int)
    for r in jobs.clean_trip_rows(spark, tables).select("PULocationID", "average_speed").collect():
        trips[r.PULocationID] += 1
        if r.average_speed is not None and not math.isnan(r.average_speed):
            speeds[r.PULocationID].append(r.average_speed)
    got = {r.PULocationID: r for r in jobs.approx_zone_speed_quantiles(spark, tables).collect()}
    assert set(got) == set(trips)
    for zone, n_trips in trips.items():
        row = got[zone]
        assert row.n_trips == n_trips
        values = sorted(speeds[zone])
        n = len(values)
        if n == 0:
            assert row.p50_speed is None and row.p90_speed is None
            continue
        for q, value in ((0.5, row.p50_speed), (0.9, row.p90_speed)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"zone {zone}: {value} is not one of its speeds"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n
