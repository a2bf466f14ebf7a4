"""Allowance alerts across micro-batches, restarts and re-sent files."""

import datetime as dt

import pytest
from helpers import data_dir, duck, rows_of

from telcolake.schema import SCHEMAS
from telcolake.sources.tables import load_tables
from telcolake.streaming.allowance_alerts import ALLOWANCE_ALERTS_SQL, monthly_use, read_alerts, start_allowance_alerts
from telcolake.streaming.usage_totals import usage_stream


def _plans(spark):
    rows = [(1, 10, 5, 100, "S", 50, None), (2, None, 0, 2_000_000_000, "L", 90, None)]
    return spark.createDataFrame(rows, SCHEMAS["service_plan"])


def test_each_alert_is_written_once(spark, tmp_path):
    usage = lambda i, day, data, minutes, sms, line="010", plan=1: (
        i, dt.date(2024, *day), None, data, minutes, sms, line, plan)
    batches = [
        [usage(1, (3, 1), 60, 5, 10), usage(2, (3, 31), 40, None, 0, "010  "), usage(3, (4, 1), 60, 6, -9)],
        [usage(1, (3, 1), 60, 5, 10), usage(4, (3, 2), 1, -3, 0), usage(5, (4, 2), 0, 0, 11)],
        [usage(6, (3, 3), 500, 1, 1), usage(7, (3, 3), 2_000_000_000, 1, 9, "011", 2),
         usage(8, (3, 3), 999, 9, 99, None), usage(9, (3, 3), 999, 9, 99, "012", 7), usage(10, (3, 3), 999, 9, 99, "012", None)],
        [usage(11, (3, 9), 2_000_000_000, 0, 9, "011", 2)],
    ]
    want = [
        {("010", 1, "2024-04-01", "minutes", 5)},
        {("010", 1, "2024-04-01", "sms", 10), ("010", 1, "2024-03-01", "data", 100)},
        {("010", 1, "2024-03-01", "minutes", 5), ("010", 1, "2024-03-01", "sms", 10), ("011", 2, "2024-03-01", "minutes", 0)},
        {("011", 2, "2024-03-01", "data", 2_000_000_000)},
    ]
    source, out, seen = str(tmp_path / "usage"), str(tmp_path / "alerts"), []
    for rows, new in zip(batches, want, strict=True):  # each turn restarts the stream
        spark.createDataFrame(rows, SCHEMAS["plan_usage"]).repartition(2).write.mode("append").parquet(source)
        start_allowance_alerts(spark, source, _plans(spark), out, str(tmp_path / "progress")).awaitTermination()
        alerts = sorted((*r[:2], str(r.month), *r[3:]) for r in read_alerts(spark, out).collect())
        seen = sorted([*seen, *new])
        assert alerts == seen


def test_a_batch_run_again_adds_only_missing_alerts(spark, tmp_path):
    source, out, progress = str(tmp_path / "usage"), str(tmp_path / "alerts"), tmp_path / "progress"
    rows = [(i, dt.date(2024, 3, 1), None, 101, 0, 0, f"01{i}", 1) for i in range(40)]
    run = lambda: start_allowance_alerts(spark, source, _plans(spark), out, str(progress)).awaitTermination()
    spark.createDataFrame(rows, SCHEMAS["plan_usage"]).write.parquet(source)
    run()
    # As after a stop before the batch was marked as done, with a part of its files in place.
    for file in [*(progress / "commits").iterdir(), next((tmp_path / "alerts").glob("part-*"))]:
        file.unlink()
    run()
    assert sorted(r.mobile_no for r in read_alerts(spark, out).collect()) == sorted(r[6] for r in rows)


def test_totals_are_summed_without_a_call_for_each_line(spark, tmp_path, capsys):
    source = str(tmp_path / "usage")
    spark.createDataFrame([], SCHEMAS["plan_usage"]).write.parquet(source)
    monthly_use(usage_stream(spark, source)).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alerts_equal_sums_over_all_usage(spark, tmp_path, scale):
    root = data_dir(scale)
    source = str(tmp_path / "usage")
    load_tables(spark, root)["plan_usage"].repartition(3).write.parquet(source)
    start_allowance_alerts(spark, source, load_tables(spark, root)["service_plan"], str(tmp_path / "alerts"),
                           str(tmp_path / "progress"), files_per_batch=1).awaitTermination()
    got = rows_of(read_alerts(spark, str(tmp_path / "alerts")))
    assert got == duck(root, ALLOWANCE_ALERTS_SQL)[1] and got
