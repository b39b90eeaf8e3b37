"""Cut-off downloads, folders whose parts differ, and small hand-made reports."""

from __future__ import annotations

import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metermill import operators as ops
from metermill.sources import raw_schema_check, repair_landed_files
from metermill.sources.ingest import _copy_whole, ingest_files


class Reply(io.BytesIO):
    """A stand-in for a server's reply."""

    def __init__(self, body: bytes, announced: int | None):
        super().__init__(body)
        self.headers = {} if announced is None else {"Content-Length": str(announced)}


def test_short_reply_is_an_error():
    assert _copy_whole(Reply(b"123456789", 9), io.BytesIO()) == 9
    assert _copy_whole(Reply(b"123456789", None), io.BytesIO()) == 9
    with pytest.raises(EOFError, match="9 of 100"):
        _copy_whole(Reply(b"123456789", 100), io.BytesIO())


def test_every_error_is_a_status_row(spark, tmp_path):
    (tmp_path / "source").write_bytes(b"abc")
    url = f"file://{tmp_path}/source"
    rows = [("a", url, f"{tmp_path}/landed/a"), ("b", url, f"{tmp_path}/source/no-folder/b"), ("c", url, "nosuch://host/c"), ("d", url + "x", f"{tmp_path}/landed/d")]
    got = {r.period: r.status for r in ingest_files(spark.createDataFrame(rows, "period string, url string, path string")).collect()}
    assert got == {"a": "downloaded", "b": "failed", "c": "failed", "d": "failed"}


def test_broken_landed_files_are_replaced(spark, tmp_path):
    source, landing = tmp_path / "source", tmp_path / "landing"
    source.mkdir()
    landing.mkdir()
    pq.write_table(pa.table({"a": range(5000)}), source / "whole", row_group_size=1000)
    whole = (source / "whole").read_bytes()
    (source / "cut").write_bytes(whole[:-10])
    # Made-up damage: cut off, empty, text, and a sound footer with data missing before it.
    landed = {"whole": whole, "cut": whole[: len(whole) // 2], "empty": b"", "text": b"not found", "hollow": whole[:4] + whole[3000:], "no-source": b"", "cut-source": b"PAR1"}
    for name, content in landed.items():
        (landing / name).write_bytes(content)
    names = [*landed, "absent"]
    urls = {"no-source": "nothing", "cut-source": "cut"}
    manifest = spark.createDataFrame([(n, f"file://{source}/{urls.get(n, 'whole')}", f"{'file:' if n == 'cut' else ''}{landing}/{n}") for n in names], "period string, url string, path string")

    def repaired():
        return {r.period: (r.status, r.n_rows) for r in repair_landed_files(manifest).collect()}

    failed = {"no-source": ("failed", None), "cut-source": ("failed", None)}
    replaced = {n: ("replaced", 5000) for n in ("cut", "empty", "text", "hollow")}
    assert repaired() == {"whole": ("kept", 5000), "absent": ("fetched", 5000)} | replaced | failed
    assert repaired() == {n: ("kept", 5000) for n in names} | failed
    assert (landing / "cut-source").read_bytes() == b"PAR1"
    kept_aside = [p.name for p in landing.iterdir() if p.name not in names]
    assert len(kept_aside) == 4 and all(n.startswith("_broken-") for n in kept_aside)


def test_schema_check_reads_every_part(spark, tmp_path):
    path = str(tmp_path / "month.parquet")
    spark.createDataFrame([(1,)], "VendorID int").coalesce(1).write.parquet(path)
    spark.createDataFrame([("x",)], "VendorID string").coalesce(1).write.mode("append").parquet(path)
    found = raw_schema_check(spark, [path]).where("column = 'VendorID'").collect()
    assert sorted(r.status for r in found) == ["mistyped", "ok"] and len({r.file for r in found}) == 2


def test_revenue_by_payment_type(spark):
    nan = float("nan")
    rows = [("m1", "Cash", 1.0, None, 2.0), ("m1", "Cash", nan, None, 3.0), ("m1", None, 5.0, 1.0, nan)]
    clean = spark.createDataFrame(rows, "source_period string, payment_type string, fare_amount double, tip_amount double, total_amount double")
    got = {tuple(r) for r in ops.monthly_revenue_by_payment_type(clean).collect()}
    assert got == {("m1", "Cash", 2, 1.0, 0.0, 5.0), ("m1", None, 1, 5.0, 1.0, 0.0)}


def test_profile(spark):
    rows = [("m1", 1, 0.0, "Y"), ("m1", 1, -0.0, "y"), ("m1", None, float("nan"), None), ("m1", 4, None, ""), ("m2", None, None, None)]
    got = {tuple(r) for r in ops.profile_raw_trips(spark.createDataFrame(rows, "source_period string, a int, b double, c string")).collect()}
    assert got == {
        ("m1", "a", 4, 1, 0, 2, 1.0, 4.0, 2.0),
        ("m1", "b", 4, 1, 1, 2, 0.0, 0.0, 0.0),
        ("m1", "c", 4, 1, 0, 3, None, None, None),
        ("m2", "a", 1, 1, 0, 0, None, None, None),
        ("m2", "b", 1, 1, 0, 0, None, None, None),
        ("m2", "c", 1, 1, 0, 0, None, None, None),
    }
