"""Jobs on tables with a fleet line, and the steps that they must not repeat. All numbers are made up."""

import datetime as dt
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from test_plan_shapes import plan_of

from telcolake.functions import partitions
from telcolake.operators import cascades, churn, integrity
from telcolake.plans import churn_run
from telcolake.schema import SCHEMAS
from telcolake.sources.tables import load_tables
from telcolake.sources.work import kept_in

FLEET = "01000000000"


@pytest.fixture
def no_broadcast(spark):
    """Joins as on large tables; hints still broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _tables(spark, **rows):
    return {name: spark.createDataFrame([[row.get(c) for c in schema.names] for row in rows.get(name, [])], schema)
            for name, schema in SCHEMAS.items()}


def test_renaming_a_fleet_line_is_shared_among_tasks(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(cascades, "ROWS_OF_BUSY_KEY", 100, raising=False)
    usage = [{"usage_id": i, "mobile_no": FLEET} for i in range(1000)] + [{"usage_id": 1000, "mobile_no": "b"}, {"usage_id": 1001}]
    tables = _tables(spark, customer_account=[{"mobile_no": FLEET}, {"mobile_no": "b"}], plan_usage=usage)
    tables["plan_usage"] = tables["plan_usage"].repartition(4)
    pairs = spark.createDataFrame([(FLEET, "02"), ("b", "c")], "old_mobile_no string, new_mobile_no string")
    change = cascades.rename_mobile_numbers(tables, pairs)
    after = change.tables["plan_usage"]
    assert {r.mobile_no: r["count"] for r in after.groupBy("mobile_no").count().collect()} == {"02": 1000, "c": 1, None: 1}
    assert after.where("mobile_no = '02'").select(F.spark_partition_id()).distinct().count() > 1
    assert change.changes.count() == 2 + 1001


def test_renaming_reads_a_table_again_only_for_its_fleet_lines(spark, tmp_path, monkeypatch, no_broadcast):
    monkeypatch.setattr(cascades, "ROWS_OF_BUSY_KEY", 100)
    usage = [{"usage_id": i, "mobile_no": FLEET} for i in range(101)] + [{"usage_id": i, "mobile_no": "b "} for i in (200, 201, 201)]
    payments = [{"payment_id": 1, "mobile_no": FLEET}, {"payment_id": 2, "mobile_no": "b"}, {"payment_id": 2, "mobile_no": "b"},
                {"payment_id": 3}, {"payment_id": 4, "mobile_no": "z "}]
    made = _tables(spark, customer_account=[{"mobile_no": FLEET}, {"mobile_no": "b"}], plan_usage=usage, payment=payments)
    for name, table in made.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    pairs = spark.createDataFrame([(FLEET, "02"), ("b", "c")], "old_mobile_no string, new_mobile_no string")
    change = cascades.rename_mobile_numbers(load_tables(spark, str(tmp_path)), pairs, keep=kept_in(str(tmp_path)))
    reads = lambda frame, name: plan_of(frame).count(f"/{name}.parquet]")
    assert [reads(change.tables[name], name) for name in ("plan_usage", "payment")] == [2, 1]
    assert [reads(change.changes, name) for name in ("plan_usage", "payment")] == [2, 1]
    after = sorted((r.payment_id, r.mobile_no or "") for r in change.tables["payment"].collect())
    assert after == [(1, "02"), (2, "c"), (2, "c"), (3, ""), (4, "z ")]
    found = [tuple(r) for r in change.changes.where("table_name in ('payment', 'plan_usage') and old_mobile_no = 'b'").collect()]
    assert sorted(found) == [("payment", "2", "b", "c"), ("plan_usage", "200", "b", "c"), ("plan_usage", "201", "b", "c")]
    assert change.changes.count() == 2 + 103 + 2


def test_rows_with_keys_of_their_own_are_not_dealt_out(spark, tmp_path):
    rows = [{"usage_id": i, "sms_sent": 1} for i in (1, 2, 2, 3, 3)] + [{"usage_id": 3, "sms_sent": 2}, {"sms_sent": 4}]
    usage = _tables(spark, plan_usage=rows)["plan_usage"]
    usage.write.parquet(str(tmp_path / "usage"))
    stored = spark.read.parquet(str(tmp_path / "usage"))
    kept, rejected = integrity.conform_split("plan_usage", stored, keep=kept_in(str(tmp_path)))
    assert "LeftAnti" in plan_of(kept) and "BroadcastHashJoin" in plan_of(kept)
    assert sorted(r.usage_id for r in kept.collect()) == [1, 2] and kept.columns == stored.columns
    assert sorted((r.reason, r.copies) for r in rejected.collect()) == [
        *[("conflicting_key", 1)] * 3, ("duplicate_copy", 1), ("null_key", 1)]


def test_rows_of_repeated_keys_are_compared_once(spark, tmp_path):
    rows = [{"wallet_id": 1}, {"wallet_id": 2}, {"wallet_id": 2}, {"wallet_id": 2},  # copies without a value
            {"wallet_id": 3, "mobile_no": "a"}, {"wallet_id": 3}, {"mobile_no": "b"}, {"mobile_no": "b"}]
    wallets = _tables(spark, wallet=rows)["wallet"]
    kept, rejected = integrity.conform_split("wallet", wallets, keep=kept_in(str(tmp_path)))
    assert "Aggregate" not in plan_of(kept) and "Aggregate" not in plan_of(rejected)
    assert sorted(r.wallet_id for r in kept.collect()) == [1, 2]
    assert sorted((r.reason, r.wallet_id or 0, r.mobile_no or "", r.copies) for r in rejected.collect()) == [
        ("conflicting_key", 3, "", 1), ("conflicting_key", 3, "a", 1), ("duplicate_copy", 2, "", 2),
        ("null_key", 0, "b", 1), ("null_key", 0, "b", 1)]


def test_deleted_keys_are_found_once(spark, tmp_path):
    tables = _tables(spark, customer_profile=[{"national_id": 1}, {"national_id": 2}],
                     customer_account=[{"mobile_no": FLEET, "national_id": 1}], payment=[{"payment_id": 5, "mobile_no": FLEET}],
                     process_payment=[{"payment_id": 5, "plan_id": 1}])
    ids = spark.createDataFrame([(1,)], "national_id bigint")
    change = cascades.cascade_delete_profiles(tables, ids, keep=kept_in(str(tmp_path)))
    plan = plan_of(change.tables["process_payment"])
    assert "LeftAnti" in plan and "LeftSemi" not in plan
    assert {tuple(r) for r in change.changes.collect()} == {
        ("customer_profile", "1", "deleted"), ("customer_account", FLEET, "deleted"), ("payment", "5", "deleted"),
        ("process_payment", "5", "deleted")}


def test_churn_is_learned_from_written_lines(spark, tmp_path, monkeypatch):
    learned = []
    monkeypatch.setattr(churn, "learn_churn", lambda lines: learned.append(lines) or MagicMock())
    tables = _tables(spark, customer_account=[{"mobile_no": "a"}],
                     plan_usage=[{"usage_id": 1, "mobile_no": "a", "start_date": dt.date(2024, 3, 1)}])
    churn_run.write_churn_model(churn.daily_activity(tables), tables, dt.date(2024, 7, 1), str(tmp_path / "model"))
    assert "Scan parquet" in plan_of(learned[0]) and "Aggregate" not in plan_of(learned[0])


def test_keys_are_counted_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    tables = _tables(spark, payment=[{"payment_id": i} for i in (*range(95), 7, 7)])
    found = integrity.audit_primary_keys(tables, ("payment",))
    assert [tuple(r) for r in found.collect()] == [("payment", "7", 3)]
    assert "hashpartitioning(payment_id" in plan_of(found) and ", 10), REPARTITION_BY_NUM" in plan_of(found)
