"""Scheduled reporting jobs: each reads a snapshot folder and returns one report.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet dataset per table,
and uses the default parameters of ``telcolake.params``. The returned DataFrame is
lazy; the caller decides where it goes (a table, a file, a dashboard extract).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from telcolake.operators import money_trail, paid_usage, plan_advice, reports, sketches, statements, views
from telcolake.schema import FEED_SCHEMAS, SCHEMAS
from telcolake.sources.tables import Tables, load_tables


def over_snapshot(report: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A report on tables as a job on a snapshot folder."""

    @wraps(report)
    def run(spark: SparkSession, root: str) -> DataFrame:
        return report(load_tables(spark, root, (*SCHEMAS, *FEED_SCHEMAS)))

    return run


run_customer_accounts = over_snapshot(views.customer_accounts)
run_service_plans = over_snapshot(views.service_plans)
run_active_benefits = over_snapshot(views.active_benefits)
run_account_payments = over_snapshot(views.account_payments)
run_customer_wallets = over_snapshot(views.customer_wallets)
run_cashback_counts = over_snapshot(views.cashback_counts)
run_payment_remaining_balance = over_snapshot(reports.payment_remaining_balance)
run_payment_extra_amount = over_snapshot(reports.payment_extra_amount)
run_account_billing_summary = over_snapshot(reports.account_billing_summary)
run_account_plans = over_snapshot(reports.account_plans)
run_plan_subscribers_on_date = over_snapshot(reports.plan_subscribers_on_date)
run_unsubscribed_plans = over_snapshot(reports.unsubscribed_plans)
run_unsubscribed_plans_per_plan = over_snapshot(reports.unsubscribed_plans_per_plan)
run_recent_subscriptions = over_snapshot(reports.recent_subscriptions)
run_account_usage_by_plan = over_snapshot(reports.account_usage_by_plan)
run_plan_consumption = over_snapshot(reports.plan_consumption)
run_monthly_plan_consumption = over_snapshot(reports.monthly_plan_consumption)
run_current_month_usage = over_snapshot(reports.current_month_usage)
run_current_month_usage_per_plan = over_snapshot(reports.current_month_usage_per_plan)
run_account_payment_points = over_snapshot(reports.account_payment_points)
run_top_successful_payments = over_snapshot(reports.top_successful_payments)
run_largest_successful_payments = over_snapshot(reports.largest_successful_payments)
run_payment_on_date = over_snapshot(reports.payment_on_date)
run_remaining_plan_amount = over_snapshot(reports.remaining_plan_amount)
run_extra_plan_amount = over_snapshot(reports.extra_plan_amount)
run_extra_plan_amount_own_payments = over_snapshot(reports.extra_plan_amount_own_payments)
run_wallet_average_transfer = over_snapshot(reports.wallet_average_transfer)
run_mobile_has_wallet = over_snapshot(reports.mobile_has_wallet)
run_customer_cashback = over_snapshot(reports.customer_cashback)
run_highest_voucher = over_snapshot(reports.highest_voucher)
run_approx_plan_line_counts = over_snapshot(sketches.approx_plan_line_counts)
run_approx_usage_quantiles = over_snapshot(sketches.approx_usage_quantiles)
run_top_data_lines = over_snapshot(sketches.top_data_lines)
run_plan_revenue_by_month = over_snapshot(reports.plan_revenue_by_month)
run_dormant_lines = over_snapshot(reports.dormant_lines)
run_wallet_transfer_summary = over_snapshot(reports.wallet_transfer_summary)
run_voucher_redemption_by_shop = over_snapshot(reports.voucher_redemption_by_shop)
run_plan_churn_by_month = over_snapshot(reports.plan_churn_by_month)
run_line_lifetime_value = over_snapshot(reports.line_lifetime_value)
run_usage_anomalies = over_snapshot(sketches.usage_anomalies)
run_wallet_statements = over_snapshot(statements.wallet_statements)
run_recommend_plans = over_snapshot(plan_advice.recommend_plans)
run_usage_by_location = over_snapshot(plan_advice.usage_by_location)
run_trace_ownerless_money = over_snapshot(money_trail.trace_ownerless_money)
run_match_usage_to_payments = over_snapshot(paid_usage.match_usage_to_payments)
