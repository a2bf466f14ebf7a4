"""Physical plans: no Python evaluation, no Cartesian products, filters and column
pruning reaching the Parquet scan."""

import contextlib
import io

import pytest

from helpers import data_dir
from telcolake.operators import reports, sketches
from telcolake.sources.tables import load_tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_filter_and_pruning_reach_the_scan(spark):
    plan = plan_of(reports.account_usage_by_plan(load_tables(spark, data_dir("sf0.001"))))
    usage_scan = [line for line in plan.splitlines() if "ReadSchema" in line
                  and "data_consumption" in line]
    assert usage_scan and "description" not in usage_scan[0] and "usage_id" not in usage_scan[0]
    assert "PushedFilters: [IsNotNull(start_date), GreaterThanOrEqual(start_date" in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_of(reports.top_successful_payments(load_tables(spark, data_dir("sf0.001"))))
    assert "WindowGroupLimit" in plan


def test_catalogue_product_is_a_keyed_join(spark):
    plan = plan_of(reports.unsubscribed_plans_per_plan(load_tables(spark, data_dir("sf0.001"))))
    assert "Generate" in plan and "BroadcastHashJoin" in plan


def test_pairs_of_accounts_and_plans_meet_no_further_join(spark):
    plan = plan_of(reports.unsubscribed_plans_per_plan(load_tables(spark, data_dir("sf0.001"))))
    assert "array_contains" in plan and "LeftAnti" not in plan


def test_sketches_aggregate_partially(spark):
    plan = plan_of(sketches.approx_plan_line_counts(load_tables(spark, data_dir("sf0.001"))))
    assert "partial_hll_sketch_agg" in plan


def test_postings_cascades_and_range_requests_plan_cleanly(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from telcolake.operators import cascades, postings

    t = load_tables(spark, data_dir("sf0.001"))
    topups = t["payment"].select(F.col("payment_id").alias("request_seq"), "mobile_no",
                                 "amount", "payment_method")
    dated = t["customer_account"].select("mobile_no", F.lit(dt.date(2023, 1, 1)).alias("from_date"))
    wallets = t["wallet"].select("wallet_id", F.lit(dt.date(2023, 1, 1)).alias("from_date"),
                                 F.lit(dt.date(2024, 1, 1)).alias("to_date"))
    posting = postings.post_balance_payments(t, topups)
    frames = [
        posting.outcomes, posting.tables["customer_account"],
        cascades.cascade_delete(t, "customer_account", t["customer_account"].select("mobile_no")
                                .filter("status IS NULL")).changes,
        reports.account_usage_by_plan(t, dated),
        reports.wallet_average_transfer(t, wallets),
        reports.plan_churn_by_month(t),
    ]
    for df in frames:
        plan = plan_of(df)
        for word in FORBIDDEN:
            assert word not in plan, word
