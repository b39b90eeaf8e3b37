"""Whole months stay in view through stops, later deliveries and writers at work side by side."""

from __future__ import annotations

import json
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from metermill.fs import FileSystem
from metermill.sinks.parquet import publish_periods, stage_partitioned, write_periods
from metermill.sources.parquet import scan_partitioned_parquet


class Stopped(Exception):
    """Stands for a run that ends at once."""


class StoppingFileSystem(FileSystem):
    def __init__(self, spark, moves: int):
        super().__init__(spark)
        self.left = moves

    def rename(self, src, dst):
        if not self.left:
            raise Stopped
        self.left -= 1
        super().rename(src, dst)


def staged(spark, root, n, run_id):
    rows = spark.sql(f"SELECT {n}L AS n, p AS source_period, DATE'2024-01-02' AS pickup_date FROM VALUES ('2024-01'), ('2024-02') AS t(p)")
    return stage_partitioned(rows, root, ["2024-01", "2024-02"], run_id, sort_within=())


@pytest.mark.parametrize("done", range(11))
def test_a_stop_between_moves_leaves_whole_months(spark, tmp_path, done):
    roots = [f"{tmp_path}/clean", f"{tmp_path}/quarantine"]
    periods, fs = ["2024-01", "2024-02"], FileSystem(spark)
    publish_periods(fs, [staged(spark, r, 1, "first") for r in roots], periods)
    second = [staged(spark, r, 2, "second") for r in roots]
    if done < 10:  # two records and eight moves
        with pytest.raises(Stopped):
            publish_periods(StoppingFileSystem(spark, done), second, periods)
    else:
        publish_periods(StoppingFileSystem(spark, done), second, periods)
    schema = spark.sql("SELECT 1L AS n, '' AS source_period, DATE'2024-01-02' AS pickup_date").schema
    # Quarantine is read first: its record leads to the moves of both.
    seen = [sorted((r.source_period, r.n) for r in scan_partitioned_parquet(spark, root, schema).collect()) for root in reversed(roots)]
    n = 2 if done >= 2 else 1
    assert seen == [[("2024-01", n), ("2024-02", n)]] * 2
    publish_periods(fs, [staged(spark, r, 3, "third") for r in roots], periods)
    assert {r.n for root in roots for r in scan_partitioned_parquet(spark, root, schema).collect()} == {3}


SCHEMA = "n LONG, source_period STRING, pickup_date DATE"


def month_rows(spark, period, n):
    return spark.sql(f"SELECT {n}L AS n, '{period}' AS source_period, DATE'2024-01-02' AS pickup_date")


def seen(spark, root):
    schema = spark.createDataFrame([], SCHEMA).schema
    return sorted((r.source_period, r.n) for r in scan_partitioned_parquet(spark, str(root), schema).collect())


def listing(root):
    return sorted(str(p) for p in Path(root).rglob("*"))


def test_months_published_side_by_side_all_arrive(spark, tmp_path):
    root, fs = str(tmp_path), FileSystem(spark)
    periods = [f"2024-0{m}" for m in range(1, 5)]
    for n in range(5):
        staged = {p: stage_partitioned(month_rows(spark, p, n), root, [p], f"run-{n}-{p}", sort_within=()) for p in periods}
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(lambda p: publish_periods(fs, [staged[p]], [p]), periods))
        assert seen(spark, root) == [(p, n) for p in periods]
    assert not [n for n in fs.list_names(f"{root}/_publishing") if n.endswith(".json") or n == "lock"]


def test_a_file_removed_just_before_it_is_opened_reads_as_absent(spark, tmp_path, monkeypatch):
    fs, path = FileSystem(spark), f"{tmp_path}/lock"
    fs.write_text(path, "held")
    storage = fs._fs(path)

    def open_too_late(file):
        storage.delete(file, False)
        return storage.open(file)

    monkeypatch.setattr(fs, "_fs", lambda _: SimpleNamespace(exists=storage.exists, open=open_too_late))
    assert fs.read_text(path) is None


def test_readers_move_nothing(spark, tmp_path):
    fs, periods = FileSystem(spark), ["2024-01", "2024-02"]
    publish_periods(fs, [staged(spark, str(tmp_path), 1, "first")], periods)
    with pytest.raises(Stopped):
        publish_periods(StoppingFileSystem(spark, 2), [staged(spark, str(tmp_path), 2, "second")], periods)
    before = listing(tmp_path)
    assert seen(spark, tmp_path) == [("2024-01", 2), ("2024-02", 2)]
    assert listing(tmp_path) == before


def test_a_finished_stop_never_hides_a_later_delivery(spark, tmp_path):
    root, fs = str(tmp_path), FileSystem(spark)
    write_periods(month_rows(spark, "2024-01", 1), root, ["2024-01"])
    nothing = stage_partitioned(month_rows(spark, "2024-01", 1).limit(0), root, ["2024-01"], "empty", sort_within=())
    with pytest.raises(Stopped):  # the record says that the month ends without rows; its move isn't made
        publish_periods(StoppingFileSystem(spark, 1), [nothing], ["2024-01"])
    assert seen(spark, root) == []
    write_periods(month_rows(spark, "2024-02", 1), root, ["2024-02"])  # another month's writer finishes the stopped run
    write_periods(month_rows(spark, "2024-01", 3), root, ["2024-01"])
    shutil.rmtree(tmp_path / "_superseded")  # the owner's own retention
    assert seen(spark, root) == [("2024-01", 3), ("2024-02", 1)]
    write_periods(month_rows(spark, "2024-02", 4), root, ["2024-02"])
    assert seen(spark, root) == [("2024-01", 3), ("2024-02", 4)]


def test_paths_are_made_without_searching_for_their_class_again(spark, tmp_path):
    fs = FileSystem(spark)
    fs._jvm = None
    fs.mkdirs(f"{tmp_path}/a")
    fs.rename(f"{tmp_path}/a", f"{tmp_path}/b/c")
    assert fs.list_names(f"{tmp_path}/b") == ["c"]
