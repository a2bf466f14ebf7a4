"""Postings on small invented tables: reject reasons, id numbering, and the rule that a
batch equals its accepted requests applied one at a time in request_seq order."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from helpers import frame, rows_of, small_tables
from telcolake.operators import postings

D1 = dt.date(2024, 1, 1)
AS_OF = dt.datetime(2024, 6, 15, 12, 0)


def _tables(spark):
    # Made-up accounts, payments, wallets, benefits and vouchers for the test.
    return small_tables(
        spark,
        customer_profile=[(1, "A", "B", None, None, None), (2, "C", "D", None, None, None)],
        customer_account=[
            ("01000000001", "pw1", D("10.0"), "Prepaid", D1, "active", 5, 1),
            ("01000000002", "pw2", None, "Prepaid", D1, "onhold", None, 2),
            ("01000000003", "pw3", D("0.0"), "Prepaid", D1, "active", 0, None),
        ],
        service_plan=[(1, 10, 10, 10, "Basic", 100, "x"), (2, 10, 10, 10, "basic ", 50, "y")],
        subscription=[("01000000001", 1, D1, "onhold"), ("01000000001", 2, D1, "active"),
                      ("01000000003 ", 1, D1, None)],
        plan_usage=[(7, D1, D1, 1, 1, 1, "01000000001", 1)],
        payment=[(10, D("50.0"), D1, "cash", "successful", "01000000001"),
                 (11, None, D1, "cash", "successful", "01000000001"),
                 (12, D("99.9"), D1, "credit", "pending", "01000000003 ")],
        wallet=[(100, D("1.00"), "EGP", D1, 1, None), (101, D("2.00"), "EGP", D1, 1, None)],
        benefits=[(500, "b", D1, "active", "01000000001")],
        cashback=[(900, 500, 100, 3, D1)],
        voucher=[(40, 10, dt.date(2024, 1, 1), 7, "01000000001", None, None),
                 (41, 10, None, None, "01000000003", None, None),
                 (42, 10, None, 3, "01000000001", None, D1)],
    )


def _snapshot_rows(tables, names):
    return {n: rows_of(tables[n]) for n in names}


def _sequential(fn, tables, requests, **kw):
    """Apply requests one at a time in request_seq order."""
    outcomes = []
    for row in sorted(requests.collect(), key=lambda r: r["request_seq"]):
        one = requests.filter(F.col("request_seq") == row["request_seq"])
        p = fn(tables, one, **kw)
        outcomes.extend(p.outcomes.collect())
        # Rebuild each table from its rows so the plans stay small from step to step.
        tables = {name: df.sparkSession.createDataFrame(df.collect(), df.schema)
                  for name, df in p.snapshot(tables).items()}
    return tables, outcomes


def _topups(spark):
    return spark.createDataFrame(
        [(5, "01000000001", D("5.0"), " CASH"), (3, "01000000001 ", D("1.5"), "credit"),
         (4, "01000000009", D("1.0"), "cash"), (6, "01000000002", D("2.0"), "cheque"),
         (7, None, D("1.0"), None), (8, "01000000003", None, "cash"),
         (9, "010000000011", D("1.0"), "cash")],
        "request_seq bigint, mobile_no string, amount decimal(10,1), payment_method string")


def test_topups_reasons_and_ids(spark):
    p = postings.post_balance_payments(_tables(spark), _topups(spark), as_of=AS_OF)
    got = {r["request_seq"]: (r["outcome"], r["payment_id"]) for r in p.outcomes.collect()}
    assert got == {3: ("accepted", 13), 4: ("unknown_account", None), 5: ("accepted", 14),
                   6: ("bad_payment_method", None), 7: ("accepted", 15),
                   8: ("accepted", 16), 9: ("unknown_account", None)}
    balances = {r["mobile_no"]: r["balance"] for r in p.tables["customer_account"].collect()}
    assert balances["01000000001"] == D("16.5")
    assert balances["01000000003"] is None  # a null amount makes the balance null
    new = p.tables["payment"].filter("payment_id > 12").collect()
    assert {r["payment_method"] for r in new} == {"cash", "credit", None}
    assert {r["date_of_payment"] for r in new} == {AS_OF.date()}


def test_topups_batch_equals_sequential(spark):
    t = _tables(spark)
    batch = postings.post_balance_payments(t, _topups(spark), as_of=AS_OF)
    seq_tables, seq_out = _sequential(postings.post_balance_payments, t, _topups(spark),
                                      as_of=AS_OF)
    names = ["payment", "customer_account"]
    assert _snapshot_rows(batch.snapshot(t), names) == _snapshot_rows(seq_tables, names)
    assert rows_of(batch.outcomes) == rows_of(spark.createDataFrame(seq_out,
                                                                    batch.outcomes.schema))


def _plan_requests(spark):
    return spark.createDataFrame(
        [(1, "01000000001", D("10.0"), "cash", 2), (2, "01000000003", D("1.0"), "cash", 17),
         (3, "01000000003", D("1.0"), "visa", 1), (4, "01000000003", D("1.0"), "cash", None)],
        "request_seq bigint, mobile_no string, amount decimal(10,1), payment_method string, "
        "plan_id bigint")


def test_plan_payments_renew_and_link(spark):
    t = _tables(spark)
    p = postings.post_plan_payments(t, _plan_requests(spark), as_of=AS_OF)
    got = {r["request_seq"]: (r["outcome"], r["payment_id"], r["usage_id"])
           for r in p.outcomes.collect()}
    assert got == {1: ("accepted", 13, 8), 2: ("unknown_plan", None, None),
                   3: ("bad_payment_method", None, None), 4: ("accepted", 14, 9)}
    subs = {(r["mobile_no"], r["plan_id"]): (r["status"], r["subscription_date"])
            for r in p.tables["subscription"].collect()}
    assert subs[("01000000001", 1)] == ("active", AS_OF.date())
    assert subs[("01000000003 ", 1)] == ("active", AS_OF.date())
    usage = p.tables["plan_usage"].filter("usage_id = 8").first()
    assert usage["end_date"] == dt.date(2024, 7, 15) and usage["data_consumption"] == 0
    links = rows_of(p.tables["process_payment"])
    assert links == rows_of(spark.createDataFrame([(13, 2), (14, None)],
                                                  "payment_id bigint, plan_id bigint"))

    per_plan = postings.post_plan_payments(t, _plan_requests(spark), as_of=AS_OF, per_plan=True)
    subs = {(r["mobile_no"], r["plan_id"]): r["status"]
            for r in per_plan.tables["subscription"].collect()}
    assert subs[("01000000001", 1)] == "onhold" and subs[("01000000001", 2)] == "active"


def test_plan_payments_batch_equals_sequential(spark):
    t = _tables(spark)
    batch = postings.post_plan_payments(t, _plan_requests(spark), as_of=AS_OF)
    seq_tables, _ = _sequential(postings.post_plan_payments, t, _plan_requests(spark),
                                as_of=AS_OF)
    names = ["payment", "subscription", "plan_usage", "process_payment"]
    assert _snapshot_rows(batch.snapshot(t), names) == _snapshot_rows(seq_tables, names)


def _cashback_requests(spark):
    return spark.createDataFrame(
        [(1, "01000000001", 10, 500), (2, "01000000001", 10, 500), (3, "01000000001", 11, 500),
         (4, "01000000003", 12, 500), (5, "01000000001", 10, None), (6, "01000000001", 10, 501)],
        "request_seq bigint, mobile_no string, payment_id bigint, benefit_id bigint")


def test_cashback_credit_and_strict(spark):
    t = _tables(spark)
    p = postings.post_cashback(t, _cashback_requests(spark), as_of=AS_OF)
    got = {r["request_seq"]: (r["outcome"], r["cashback_id"], r["wallet_id"], r["amount"])
           for r in p.outcomes.collect()}
    assert got[1] == ("accepted", 901, 101, 5) and got[2] == ("accepted", 902, 101, 5)
    assert got[3] == ("accepted", 903, 101, None)
    assert got[4] == ("accepted", 904, None, 9)
    assert got[5][0] == got[6][0] == "unknown_benefit"
    wallets = {r["wallet_id"]: r["current_balance"] for r in p.tables["wallet"].collect()}
    assert wallets == {100: D("1.00"), 101: None}  # the null credit of request 3

    strict = postings.post_cashback(t, _cashback_requests(spark), as_of=AS_OF, strict=True)
    got = {r["request_seq"]: r["outcome"] for r in strict.outcomes.collect()}
    assert got == {1: "accepted", 2: "accepted", 3: "bad_payment", 4: "bad_payment",
                   5: "unknown_benefit", 6: "unknown_benefit"}
    wallets = {r["wallet_id"]: r["current_balance"] for r in strict.tables["wallet"].collect()}
    assert wallets[101] == D("12.00")


def test_cashback_batch_equals_sequential(spark):
    t = _tables(spark)
    batch = postings.post_cashback(t, _cashback_requests(spark), as_of=AS_OF)
    seq_tables, _ = _sequential(postings.post_cashback, t, _cashback_requests(spark),
                                as_of=AS_OF)
    names = ["wallet", "cashback"]
    assert _snapshot_rows(batch.snapshot(t), names) == _snapshot_rows(seq_tables, names)


def _voucher_requests(spark):
    return spark.createDataFrame(
        [(1, "01000000001 ", 40), (2, "01000000001", 40), (3, "01000000003", 41),
         (4, "01000000003", 40), (5, "01000000001", 42), (6, "01000000001", 99)],
        "request_seq bigint, mobile_no string, voucher_id bigint")


def test_redeem_vouchers(spark):
    t = _tables(spark)
    p = postings.redeem_vouchers(t, _voucher_requests(spark), as_of=AS_OF)
    got = {r["request_seq"]: r["redeemed"] for r in p.outcomes.collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False}
    points = {r["mobile_no"]: r["point"] for r in p.tables["customer_account"].collect()}
    assert points["01000000001"] == 12 and points["01000000003"] is None
    stamped = {r["voucher_id"]: r["redeem_date"] for r in p.tables["voucher"].collect()}
    assert stamped[40] == AS_OF.date() and stamped[42] == D1

    unexpired = postings.redeem_vouchers(t, _voucher_requests(spark), as_of=AS_OF,
                                         check_expiry=True)
    got = {r["request_seq"]: r["redeemed"] for r in unexpired.outcomes.collect()}
    assert got[1] is False and got[3] is True


def test_redeem_batch_equals_sequential(spark):
    t = _tables(spark)
    batch = postings.redeem_vouchers(t, _voucher_requests(spark), as_of=AS_OF)
    seq_tables, _ = _sequential(postings.redeem_vouchers, t, _voucher_requests(spark),
                                as_of=AS_OF)
    names = ["customer_account", "voucher"]
    assert _snapshot_rows(batch.snapshot(t), names) == _snapshot_rows(seq_tables, names)


def test_recompute_points_and_remove_benefits(spark):
    t = dict(_tables(spark))
    t["points_group"] = frame(spark, "points_group", [(1, 500, 4, 10), (2, 500, 6, 11),
                                                      (3, 500, 1, None)])
    t["exclusive_offer"] = frame(spark, "exclusive_offer", [(70, 500, 1, 1, 1)])
    t["plan_provides_benefits"] = frame(spark, "plan_provides_benefits", [(500, 2), (500, 1)])
    reqs = spark.createDataFrame([(1, "01000000001"), (2, "01000000002")],
                                 "request_seq bigint, mobile_no string")
    p = postings.recompute_account_points(t, reqs)
    points = {r["mobile_no"]: r["point"] for r in p.tables["customer_account"].collect()}
    assert points == {"01000000001": 10, "01000000002": None, "01000000003": 0}

    removal = spark.createDataFrame([(1, "01000000001", 2)],
                                    "request_seq bigint, mobile_no string, plan_id bigint")
    r = postings.remove_plan_benefits(t, removal)
    assert r.tables["benefits"].count() == 0 and r.tables["cashback"].count() == 0
    assert r.tables["plan_provides_benefits"].count() == 0
    deleted = {(x["table_name"], x["row_key"]) for x in r.outcomes.collect()}
    assert ("cashback", "900|500") in deleted and ("points_group", "3") in deleted


def test_outcomes_join_no_stored_requests(spark, capsys):
    """Stored requests already hold what the outcomes tell, so these shuffle nothing."""
    stored = {}

    def keep(rows, name):
        stored[name] = rows.localCheckpoint()
        return stored[name]

    cashback = spark.createDataFrame(
        [(1, "01000000001", 10, 500), (2, "01000000001", 10, 501)],
        "request_seq bigint, mobile_no string, payment_id bigint, benefit_id bigint")
    plans = _topups(spark).withColumn("plan_id", F.lit(1))
    for post, requests in ((postings.post_balance_payments, _topups(spark)),
                           (postings.post_plan_payments, plans), (postings.post_cashback, cashback)):
        p = post(_tables(spark), requests, as_of=AS_OF, keep=keep)
        p.outcomes.explain()
        plan = capsys.readouterr().out
        assert "Union" in plan and "Join" not in plan and "Exchange" not in plan
        assert p.outcomes.count() == requests.count()
    assert stored["checked"].columns == ["request_seq", "benefit_id", "wallet_id", "_credit", "outcome"]
