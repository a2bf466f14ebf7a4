"""Id numbering, conforming, and all-or-nothing cascades on small invented tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from helpers import frame, rows_of, small_tables
from telcolake.functions import ids
from telcolake.operators import cascades, integrity

D1 = dt.date(2024, 1, 1)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_numbering_ignores_partitioning(spark, monkeypatch, parts):
    monkeypatch.setattr(ids, "ROWS_PER_RANGE", 4)  # force several ranges
    seqs = [5, 900, 17, -3, 44, 45, 46, 1000, 2, 77, 78]
    batch = spark.createDataFrame([(s,) for s in seqs], "request_seq bigint").repartition(parts)
    table = spark.createDataFrame([(10,), (41,)], "payment_id bigint")
    got = {r["request_seq"]: r["payment_id"]
           for r in ids.number_after(batch, table, "payment_id").collect()}
    assert got == {s: 41 + k for k, s in enumerate(sorted(seqs), start=1)}


def test_numbering_splits_a_dense_cluster_evenly(spark, monkeypatch):
    monkeypatch.setattr(ids, "ROWS_PER_RANGE", 50)
    # A third of the batch packed into a narrow run of sequence numbers.
    seqs = [i * 10**9 for i in range(200)] + list(range(5, 105))
    batch = spark.createDataFrame([(s,) for s in seqs], "request_seq bigint").repartition(4)
    sizes = [r["count"] for r in ids._with_range(batch, "request_seq").groupBy("_range")
             .count().collect()]
    assert max(sizes) <= 2 * 50
    got = {r["request_seq"]: r["_k"] for r in ids.rank_in_batch(batch).collect()}
    assert got == {s: k for k, s in enumerate(sorted(seqs), start=1)}


def test_small_batches_are_numbered_in_parallel_too(spark):
    batch = spark.createDataFrame([(s,) for s in range(100)], "request_seq bigint")
    assert ids._with_range(batch, "request_seq").select("_range").distinct().count() > 1


def test_numbering_empty_table_and_batch(spark):
    empty = spark.createDataFrame([], "payment_id bigint")
    batch = spark.createDataFrame([(3,), (1,)], "request_seq bigint")
    got = {r["request_seq"]: r["payment_id"]
           for r in ids.number_after(batch, empty, "payment_id").collect()}
    assert got == {1: 1, 3: 2}
    none = spark.createDataFrame([], "request_seq bigint")
    assert ids.number_after(none, empty, "payment_id").count() == 0


def test_conform_split(spark):
    raw = frame(spark, "payment", [
        (1, D("1.0"), D1, " CASH", "Successful ", "0100 "),
        (1, D("1.0"), D1, "cash", "successful", "0100"),     # a copy once conformed
        (2, D("2.0"), D1, "cash", "pending", "0101"),
        (2, D("3.0"), D1, "cash", "pending", "0101"),        # same key, other amount
        (None, D("4.0"), D1, "cheque", "odd", "0102"),
        (3, None, None, None, None, None),
    ])
    kept, rejected = integrity.conform_split("payment", raw)
    assert rows_of(kept) == rows_of(frame(spark, "payment", [
        (1, D("1.0"), D1, "cash", "successful", "0100"), (3, None, None, None, None, None)]))
    reasons = sorted((r["reason"], r["copies"]) for r in rejected.collect())
    assert reasons == [("conflicting_key", 1), ("conflicting_key", 1), ("duplicate_copy", 1),
                       ("null_key", 1)]
    counts = integrity.conform_counts({"payment": raw}, ("payment",)).first()
    assert (counts["rows_read"], counts["rows_written"], counts["rows_rejected"]) == (6, 2, 4)


def _graph(spark, transfer_rows):
    # Made-up customers, wallets and dependent rows for the test.
    return small_tables(
        spark,
        customer_profile=[(1, "A", None, None, None, None), (2, "B", None, None, None, None)],
        customer_account=[("01000000001", "p", None, None, D1, "active", 0, 1),
                          ("01000000002", "p", None, None, D1, "active", 0, 2)],
        subscription=[("01000000001 ", 1, D1, "active")],
        plan_usage=[(5, D1, D1, 1, 1, 1, "01000000001", 1), (5, D1, D1, 1, 1, 1, "01000000001", 1)],
        payment=[(10, D("1.0"), D1, "cash", "successful", "01000000001")],
        process_payment=[(10, 1)],
        wallet=[(100, D("0"), "EGP", D1, 1, "01000000002"), (200, D("0"), "EGP", D1, 2, None)],
        transfer_money=transfer_rows,
        benefits=[(50, "b", D1, "active", "01000000001")],
        cashback=[(60, 50, 100, 1, D1), (61, 50, 200, 1, D1)],
        voucher=[(70, 1, None, 1, "01000000001", None, None)],
    )


def test_conform_casts_text_and_fills_absent_columns(spark):
    # Made-up raw usage rows arriving as text, one with a number that is no number.
    raw = spark.createDataFrame(
        [("1", "2024-01-01", "2024-01-31", "10", " 0100 "), ("2", "2024-01-01", None, "x", "0101"),
         ("3", "2024-13-01", "2024-01-31", "5", "0102"), ("4", "2024-02-01", "2024-02-28", None, None)],
        "usage_id string, start_date string, end_date string, data_consumption string, "
        "mobile_no string")
    kept, rejected = integrity.conform_split("plan_usage", raw)
    got = {r["usage_id"]: r for r in kept.collect()}
    assert sorted(got) == [1, 4]
    assert got[1]["minutes_used"] == 0 and got[1]["plan_id"] is None  # absent columns
    assert got[1]["mobile_no"] == " 0100" and got[4]["data_consumption"] is None
    assert sorted((r["usage_id"], r["reason"]) for r in rejected.collect()) == [
        (2, "uncastable"), (3, "uncastable")]
    counts = integrity.conform_counts({"plan_usage": raw}, ("plan_usage",)).first()
    assert (counts["rows_read"], counts["rows_written"], counts["rows_rejected"]) == (4, 2, 2)


def test_conform_collapses_many_copies(spark):
    raw = frame(spark, "service_plan", [(7, 1, 1, 1, "p", 1, "d")] * 50 + [(8, 1, 1, 1, "q", 2, None)])
    kept, rejected = integrity.conform_split("service_plan", raw)
    assert kept.count() == 2
    assert [(r["plan_id"], r["reason"], r["copies"]) for r in rejected.collect()] == [
        (7, "duplicate_copy", 49)]


def test_cascade_delete(spark):
    t = _graph(spark, [(200, 200, 1, D("1"), D1)])
    ids_ = spark.createDataFrame([(1,), (99,)], "national_id bigint")
    c = cascades.cascade_delete_profiles(t, ids_)
    changes = {(r["table_name"], r["row_key"], r["change"]) for r in c.changes.collect()}
    assert changes == {
        ("customer_profile", "1", "deleted"), ("customer_account", "01000000001", "deleted"),
        ("wallet", "100", "deleted"), ("subscription", "01000000001|1", "deleted"),
        ("plan_usage", "5", "deleted"), ("payment", "10", "deleted"),
        ("process_payment", "10", "deleted"), ("benefits", "50", "deleted"),
        ("cashback", "60|50", "deleted"), ("cashback", "61|50", "deleted"),
        ("voucher", "70", "deleted")}
    assert c.tables["customer_profile"].count() == 1 and c.tables["plan_usage"].count() == 0
    assert c.tables["wallet"].count() == 1


def test_cascade_delete_blocked(spark):
    t = _graph(spark, [(200, 100, 1, D("1"), D1)])
    c = cascades.cascade_delete_profiles(t, spark.createDataFrame([(1,)], "national_id bigint"))
    changes = {(r["table_name"], r["row_key"], r["change"]) for r in c.changes.collect()}
    assert changes == {("transfer_money", "200|100|1", "blocker")}
    assert c.tables == {}  # nothing changes


def test_rename_mobile_numbers(spark):
    t = _graph(spark, [])
    pairs = spark.createDataFrame([("01000000001 ", "02000000001")],
                                  "old_mobile_no string, new_mobile_no string")
    c = cascades.rename_mobile_numbers(t, pairs)
    changes = {(r["table_name"], r["row_key"]) for r in c.changes.collect()}
    assert changes == {("customer_account", "01000000001"), ("subscription", "01000000001|1"),
                       ("plan_usage", "5"), ("payment", "10"), ("benefits", "50"),
                       ("voucher", "70")}
    assert c.tables["subscription"].first()["mobile_no"] == "02000000001"
    assert c.snapshot(t)["wallet"].filter("wallet_id = 100").first()["mobile_no"] == "01000000002"

    clash = spark.createDataFrame([("01000000001", "01000000002")],
                                  "old_mobile_no string, new_mobile_no string")
    blocked = cascades.rename_mobile_numbers(t, clash)
    assert [r["table_name"] for r in blocked.changes.collect()] == ["blocked"]
    assert blocked.tables == {}

    swap = spark.createDataFrame([("01000000001", "01000000002"), ("01000000002", "01000000001")],
                                 "old_mobile_no string, new_mobile_no string")
    swapped = cascades.rename_mobile_numbers(t, swap)
    assert "blocked" not in {r["table_name"] for r in swapped.changes.collect()}


def test_rename_national_ids(spark):
    t = _graph(spark, [])
    pairs = spark.createDataFrame([(1, 7), (5, 8)], "old_national_id bigint, new_national_id bigint")
    blocked = cascades.rename_national_ids(t, pairs)
    assert {(r["table_name"], r["row_key"]) for r in blocked.changes.collect()} == {("blocked", "5")}
    ok = cascades.rename_national_ids(t, pairs.filter("old_national_id = 1"))
    assert {(r["table_name"], r["row_key"]) for r in ok.changes.collect()} == {
        ("customer_profile", "1"), ("customer_account", "01000000001"), ("wallet", "100")}
    assert sorted(r["national_id"] for r in ok.tables["wallet"].collect()) == [2, 7]


def test_cascade_delete_of_an_account(spark):
    t = _graph(spark, [(200, 100, 1, D("1"), D1)])
    keys = spark.createDataFrame([("01000000001 ",)], "mobile_no string")
    c = cascades.cascade_delete(t, "customer_account", keys)
    changes = {(r["table_name"], r["row_key"]) for r in c.changes.collect()}
    assert changes == {
        ("customer_account", "01000000001"), ("subscription", "01000000001|1"),
        ("plan_usage", "5"), ("payment", "10"), ("process_payment", "10"),
        ("benefits", "50"), ("cashback", "60|50"), ("cashback", "61|50"), ("voucher", "70")}
    after = c.snapshot(t)
    assert after["wallet"].count() == 2 and after["customer_profile"].count() == 2
    assert after["subscription"].count() == 0 and after["cashback"].count() == 0


def test_cascade_delete_of_a_plan_keeps_null_keys(spark):
    t = _graph(spark, [])
    t["service_plan"] = frame(spark, "service_plan", [(1, 1, 1, 1, "p", 1, None)])
    t["subscription"] = frame(spark, "subscription", [("01000000001", 1, D1, "active"),
                                                      ("01000000002", None, D1, "active")])
    c = cascades.cascade_delete(t, "service_plan", spark.createDataFrame([(1,)], "plan_id bigint"))
    after = c.snapshot(t)
    assert [r["mobile_no"] for r in after["subscription"].collect()] == ["01000000002"]
    assert after["process_payment"].count() == 0 and after["plan_usage"].count() == 0
    assert after["payment"].count() == 1
