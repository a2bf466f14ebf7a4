"""The estimating sketches against exact answers computed the slow way."""

import math

from pyspark.sql import functions as F

from helpers import data_dir
from telcolake.operators import sketches
from telcolake.sources.tables import load_tables


def test_distinct_lines_per_plan(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    exact = {r["plan_id"]: r["n"] for r in t["plan_usage"].groupBy("plan_id").agg(
        F.countDistinct(F.rtrim("mobile_no")).alias("n")).collect()}
    est = {r["plan_id"]: r["lines"] for r in sketches.approx_plan_line_counts(t).collect()}
    assert set(est) == set(exact)
    close = 0
    for plan, n in exact.items():
        if n < 100:
            assert est[plan] == n, plan
        close += abs(est[plan] - n) <= 0.05 * max(n, 1)
    assert close >= 0.95 * len(exact)


def test_usage_quantiles_rank_error(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    values = {}
    for r in t["plan_usage"].filter("data_consumption IS NOT NULL").select(
            "plan_id", "data_consumption").collect():
        values.setdefault(r["plan_id"], []).append(r["data_consumption"])
    got = {r["plan_id"]: (r["p50"], r["p95"]) for r in sketches.approx_usage_quantiles(t).collect()}
    assert set(got) == set(values)
    for plan, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.95), got[plan]):
            target = math.ceil(q * n)
            lo, hi = max(1, target - math.floor(0.01 * n)), min(n, target + math.floor(0.01 * n))
            assert vals[lo - 1] <= v <= vals[hi - 1], (plan, q)
