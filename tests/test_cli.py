"""The three commands, run in-process on files the test lays out."""

from __future__ import annotations

import datetime as dt
import uuid

from metermill.__main__ import main
from metermill.schemas import PERIOD, RAW_COLUMNS

from .test_edge_rows import frame, trip


def test_extract_backfill_and_load_commands(spark, tables_small, tmp_path):
    source, raw = tmp_path / "source", tmp_path / "raw"
    rows = [trip(), trip(VendorID=2), trip(fare_amount=-3.0)]
    rows += [trip(pickup=dt.datetime(2024, 2, 5, 9), **{PERIOD: "2024-02"})]
    for period in ("2024-01", "2024-02"):
        part = frame(spark, [r for r in rows if r[PERIOD] == period]).select(*RAW_COLUMNS).coalesce(1)
        part.write.parquet(str(tmp_path / f"tmp-{period}"))
        [piece] = list((tmp_path / f"tmp-{period}").glob("part-*.parquet"))
        source.mkdir(exist_ok=True)
        piece.rename(source / f"trips_{period}.parquet")
    zones_csv = tmp_path / "zones.csv"
    zones = spark.read.parquet(f"{tables_small}/taxi_zones.parquet").orderBy("LocationID").collect()
    zones_csv.write_text("LocationID,Borough,Zone\n" + "".join(f"{z.LocationID},{z.Borough or ''},{z.Zone}\n" for z in zones))

    fetched = main(["extract", "--raw-root", str(raw), "--url-template", f"file://{source}/trips_{{period}}.parquet",
                    "--first", "2024-01", "--last", "2024-03"], spark)
    assert sorted(f["status"] for f in fetched["files"]) == ["downloaded", "downloaded", "failed"]

    cleaned = main(["backfill", "--raw-root", str(raw), "--zones", str(zones_csv), "--clean-root", str(tmp_path / "clean"),
                    "--quarantine-root", str(tmp_path / "quarantine"), "--first", "2024-01", "--last", "2024-03"], spark)
    assert cleaned["published"] == ["2024-01", "2024-02"] and cleaned["missing"] == ["2024-03"]
    assert cleaned["counts"]["2024-01"] == {"n_raw": 3, "n_clean": 1, "n_quarantine": 1}

    url = f"jdbc:derby:memory:cli{uuid.uuid4().hex[:8]};create=true"
    load = ["load", "--clean-root", str(tmp_path / "clean"), "--url", url, "--table", "trips",
            "--driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver", "--first", "2024-01", "--last", "2024-03", "--resume"]
    first, again = main(load, spark), main(load, spark)
    assert first["loaded"] == {"2024-01": 1, "2024-02": 1} and first["without_data"] == ["2024-03"]
    assert again["loaded"] == {} and again["already_loaded"] == ["2024-01", "2024-02"]
