"""Statements, plan advice and use by location: against SQL, and worked by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import data_dir, duck, rows_of
from pyspark.sql import functions as F

from telcolake.operators.plan_advice import RECOMMEND_PLANS_SQL, USAGE_BY_LOCATION_SQL, recommend_plans, usage_by_location
from telcolake.operators.statements import MONTHLY_STATEMENTS_SQL, WALLET_STATEMENTS_SQL, monthly_statements, wallet_statements
from telcolake.plans import reporting, statements_run
from telcolake.schema import FEED_SCHEMAS, SCHEMAS
from telcolake.sources.tables import read_table

JOBS = {
    "wallet_statements": (reporting.run_wallet_statements, WALLET_STATEMENTS_SQL),
    "monthly_statements": (statements_run.run_monthly_statements, MONTHLY_STATEMENTS_SQL),
    "recommend_plans": (reporting.run_recommend_plans, RECOMMEND_PLANS_SQL),
    "usage_by_location": (reporting.run_usage_by_location, USAGE_BY_LOCATION_SQL),
}


def _table(spark, name, *rows):
    schema = (SCHEMAS | FEED_SCHEMAS)[name]
    return spark.createDataFrame([[row.get(c) for c in schema.names] for row in rows], schema)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_jobs_equal_sql(spark, job, scale):
    root, (run, sql) = data_dir(scale), JOBS[job]
    places = {"usage_location": read_table(spark, root, "usage_location")} if job == "usage_by_location" else None
    result = run(spark, root)
    columns, want = duck(root, sql, places)
    assert result.columns == columns and rows_of(result) == want and want


def test_balances_run_back_from_the_present_one(spark):
    day, amount = lambda d: dt.date(2024, 1, d), Decimal
    tables = {
        "wallet": _table(spark, "wallet", {"wallet_id": 1, "current_balance": amount(100)}, {"wallet_id": 2}),
        "transfer_money": _table(
            spark, "transfer_money",
            {"transfer_id": 7, "wallet_id1": 1, "wallet_id2": 2, "amount": amount(30), "transfer_date": day(5)},
            {"transfer_id": 8, "wallet_id1": 1, "wallet_id2": 1, "amount": amount(4), "transfer_date": day(5)},
            {"transfer_id": 9, "wallet_id1": 3, "wallet_id2": 1, "amount": None}),
        "cashback": _table(
            spark, "cashback", {"cashback_id": 5, "benefit_id": 1, "wallet_id": 1, "amount": 6, "credit_date": day(5)},
            {"cashback_id": 6, "benefit_id": 1, "wallet_id": 1, "amount": 1, "credit_date": day(9)},
            {"cashback_id": 7, "benefit_id": 1, "amount": 1}),
    }
    rows = wallet_statements(tables).orderBy("wallet_id", "entry_no").collect()
    assert [(r.wallet_id, r.entry_no, r.kind, r.reference_id, r.amount, r.balance_after) for r in rows] == [
        (1, 1, "received", 9, None, 123), (1, 2, "cashback", 5, 6, 129), (1, 3, "received", 8, 4, 133),
        (1, 4, "sent", 7, -30, 103), (1, 5, "sent", 8, -4, 99), (1, 6, "cashback", 6, 1, 100),
        (2, 1, "received", 7, 30, None)]


def test_cheapest_plan_for_three_needs(spark):
    plan = lambda i, price, data, minutes, sms: {
        "plan_id": i, "price": price, "data_offered": data, "minutes_offered": minutes, "sms_offered": sms}
    use = lambda i, line, month, data, minutes, sms: {
        "usage_id": i, "mobile_no": line, "start_date": dt.date(2024, month, 3), "data_consumption": data,
        "minutes_used": minutes, "sms_sent": sms, "plan_id": 1}
    tables = {
        "service_plan": _table(spark, "service_plan", plan(1, 10, 10, 10, 10), plan(2, 10, 10, 10, 10), plan(3, 12, 9, 9, 9),
                               plan(4, 15, 9, 50, 9), plan(5, 20, 50, 50, 50), plan(6, None, 99, 99, 99), plan(7, 1, 99, None, 99)),
        "plan_usage": _table(spark, "plan_usage", use(1, "a ", 7, 10, 1, None), use(1, "a ", 7, 10, 1, None), use(2, "a", 8, 1, 10, 9),
                             use(3, "b", 12, 5, 30, 0), use(4, "b", 12, 5, 1, 0), use(5, "c", 9, 51, 0, 0), use(6, "d", 6, 1, 1, 1),
                             use(7, "e", 9, 1, 1, 1)),
        "customer_account": _table(spark, "customer_account", *({"mobile_no": line} for line in "abcd")),
        "subscription": _table(spark, "subscription", {"mobile_no": "a", "plan_id": 5, "status": " Active"},
                               {"mobile_no": "a", "plan_id": 4, "status": "active"}, {"mobile_no": "b", "plan_id": 5, "status": "onhold"},
                               {"mobile_no": "b", "plan_id": 6, "status": "active"}),
    }
    assert sorted(tuple(r) for r in recommend_plans(tables).collect()) == [
        ("a", 10, 10, 9, 1, 10, 35), ("b", 10, 31, 0, 5, 20, 0), ("c", 51, 0, 0, None, None, 0)]


def test_use_abroad_and_nowhere(spark):
    tables = {
        "plan_usage": _table(spark, "plan_usage", *({"usage_id": i, "plan_id": 1, "data_consumption": 2_000_000_000} for i in (1, 1, 2, 3, 4, 5))),
        "usage_location": _table(spark, "usage_location", {"usage_id": 1, "country": " eg", "cell_id": 4}, {"usage_id": 2, "country": "EG", "cell_id": 4},
                                 {"usage_id": 3, "country": "fr "}, {"usage_id": 4, "country": " "}, {"usage_id": 9, "country": "FR"}),
    }
    got = {(r.country, r.cell_id): (r.roaming, r.records, r.total_data, r.total_sms) for r in usage_by_location(tables).collect()}
    assert got == {("EG", 4): (False, 2, 4_000_000_000, None), ("FR", None): (True, 1, 2_000_000_000, None),
                   (None, None): (None, 2, 4_000_000_000, None)}


def test_statements_are_replaced_month_by_month(spark, tmp_path):
    root, out, march = str(tmp_path / "in"), str(tmp_path / "out"), dt.date(2024, 3, 1)
    def put(payments):
        folder = f"{root}-{len(payments)}"
        rows = [{"payment_id": i, "mobile_no": line, "date_of_payment": day, "amount": Decimal(5), "status": "successful"}
                for i, (line, day) in enumerate(payments)]
        for name, table in (("payment", rows), ("plan_usage", []), ("customer_account", [{"mobile_no": "a"}])):
            _table(spark, name, *table).write.parquet(f"{folder}/{name}.parquet")
        return folder
    read = lambda *a: {(r.mobile_no, str(r.month)): r.payments for r in statements_run.read_monthly_statements(spark, out, *a).collect()}
    first = put([("a", march), ("a", dt.date(2024, 4, 2)), ("b", march), ("a", None)])
    for _ in range(2):
        statements_run.write_monthly_statements(spark, first, out)
        assert read() == {("a", "2024-03-01"): 1, ("a", "2024-04-01"): 1}
    aside = {(r.record_id, r.reason) for r in statements_run.read_set_aside(spark, out).collect()}
    assert aside == {(2, "no account"), (3, "no date")}
    later = put([("a ", march), ("a", dt.date(2024, 3, 31)), ("a", dt.date(2024, 5, 2))])
    statements_run.write_monthly_statements(spark, later, out, [march])
    assert read() == {("a", "2024-03-01"): 2, ("a", "2024-04-01"): 1} and read(march) == {("a", "2024-03-01"): 2}
    statements_run.write_monthly_statements(spark, later, out)
    assert read() == {("a", "2024-03-01"): 2, ("a", "2024-05-01"): 1} and read(dt.date(2024, 4, 1)) == {}


def test_each_record_is_in_a_statement_or_set_aside(spark):
    tables = {name: read_table(spark, data_dir("odd"), name) for name in ("plan_usage", "payment", "customer_account")}
    found = monthly_statements(tables)
    paid = tables["payment"].where("lower(trim(status)) = 'successful'").count()
    aside = found.set_aside.where("source = 'payment'").count()
    assert found.statements.agg(F.sum("payments")).first()[0] + aside == paid
