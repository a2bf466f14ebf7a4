"""Churn scores: figures of a worked case, and independence from what happens later."""

import datetime as dt
import math

from helpers import data_dir
from pyspark.sql import functions as F

from telcolake.functions.columns import date_literal
from telcolake.operators import churn
from telcolake.params import CHURN_AS_OF
from telcolake.plans.churn_run import run_churn_risk
from telcolake.schema import SCHEMAS
from telcolake.sources.tables import load_tables


def _table(spark, name, *rows):
    names = SCHEMAS[name].names
    return spark.createDataFrame([[row.get(c) for c in names] for row in rows], SCHEMAS[name])


def test_figures_of_a_line(spark):
    use = lambda i, line, day, data=10: {"usage_id": i, "mobile_no": line, "start_date": dt.date(*day), "data_consumption": data}
    tables = {
        "customer_account": _table(spark, "customer_account", {"mobile_no": "a"}, {"mobile_no": "b"}, {"mobile_no": "c"}),
        "plan_usage": _table(
            spark, "plan_usage", use(1, "a ", (2024, 6, 21)), use(1, "a ", (2024, 6, 21)), use(2, "a", (2024, 5, 2), None),
            use(3, "b", (2024, 4, 1)), use(4, "b", (2024, 9, 30)), use(5, "c", (2024, 3, 31)), use(6, "d", (2024, 6, 1)),
            use(7, "a", (2024, 10, 1)), use(8, None, (2024, 6, 1))),
        "payment": _table(
            spark, "payment", {"payment_id": 1, "mobile_no": "a", "date_of_payment": dt.date(2024, 6, 30), "status": " Successful"},
            {"payment_id": 2, "mobile_no": "a", "date_of_payment": dt.date(2024, 7, 1), "status": "successful"},
            {"payment_id": 3, "mobile_no": "a", "date_of_payment": dt.date(2024, 6, 1), "status": "rejected"}),
    }
    lines = {r.mobile_no: r for r in churn.lines_in_use(tables, churn.daily_activity(tables), [dt.date(2024, 7, 1)]).collect()}
    assert {line: r.churned for line, r in lines.items()} == {"a": True, "b": False}
    a = lines["a"]
    counts = [round(math.expm1(a[c])) for c in ("uses_30", "uses_61", "uses_91", "payments_30", "data_91", "idle", "unpaid", "age")]
    assert counts == [1, 2, 2, 1, 10, 10, 1, 60]


def test_later_rows_change_no_score(spark, tmp_path):
    root, now = data_dir("sf0.001"), date_literal(CHURN_AS_OF)
    tables = load_tables(spark, root)
    for name, day in (("plan_usage", "start_date"), ("payment", "date_of_payment")):
        tables[name].where(F.col(day) < now).write.parquet(str(tmp_path / f"{name}.parquet"))
    tables["customer_account"].write.parquet(str(tmp_path / "customer_account.parquet"))
    scores = {r.mobile_no: (r.churn_risk, r.churned) for r in run_churn_risk(spark, root).collect()}
    without = {r.mobile_no: (r.churn_risk, r.churned) for r in run_churn_risk(spark, str(tmp_path)).collect()}
    assert scores.keys() == without.keys() and all(churned for _, churned in without.values())
    assert all(abs(scores[line][0] - without[line][0]) < 1e-6 for line in scores)
    gone = [risk for risk, churned in scores.values() if churned]
    stayed = [risk for risk, churned in scores.values() if not churned]
    assert sum((a > b) + (a == b) / 2 for a in gone for b in stayed) >= 0.7 * len(gone) * len(stayed)
