"""Results do not depend on how the input tables are split into partitions."""

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, rows_of
from telcolake.operators import integrity, postings, reports, sketches
from telcolake.sources.tables import load_tables


def _reshuffled(tables, parts):
    return {name: df.repartition(parts) for name, df in tables.items()}


@pytest.mark.parametrize("fn", [
    reports.top_successful_payments, reports.remaining_plan_amount, reports.extra_plan_amount,
    reports.highest_voucher, reports.payment_on_date, sketches.top_data_lines,
    integrity.dedupe_usage_feed, integrity.audit_primary_keys,
], ids=lambda f: f.__name__)
def test_reports_ignore_partitioning(spark, fn):
    t = load_tables(spark, data_dir("odd"))
    assert rows_of(fn(t)) == rows_of(fn(_reshuffled(t, 7)))


def test_posting_ignores_partitioning(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    reqs = t["payment"].select(F.col("payment_id").alias("request_seq"), "mobile_no", "amount",
                               "payment_method")
    a = postings.post_balance_payments(t, reqs)
    b = postings.post_balance_payments(_reshuffled(t, 5), reqs.repartition(3))
    assert rows_of(a.outcomes) == rows_of(b.outcomes)
    assert rows_of(a.tables["customer_account"]) == rows_of(b.tables["customer_account"])
