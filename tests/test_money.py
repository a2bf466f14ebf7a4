"""Money rounding edges of the average transfer."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from helpers import frame, small_tables
from telcolake.operators import reports

D1 = dt.date(2024, 2, 1)


def _average(spark, transfers):
    t = dict(small_tables(spark, wallet=[(1, D("0"), "EGP", D1, None, None),
                                         (2, D("0"), "EGP", D1, None, None)]))
    t["transfer_money"] = transfers
    return {r["wallet_id"]: r["average_transfer"]
            for r in reports.wallet_average_transfer(t).collect()}


def test_halves_round_away_from_zero(spark):
    rows = [(1, 2, 1, D("0.01"), D1), (1, 2, 2, D("0.00"), D1), (2, 1, 3, D("-0.01"), D1),
            (2, 1, 4, D("0.00"), D1), (2, 1, 5, None, D1)]
    assert _average(spark, frame(spark, "transfer_money", rows)) == {1: D("0.01"),
                                                                     2: D("-0.01")}


def test_many_small_transfers_do_not_round_twice(spark):
    # 100.00 spread over 20,001 transfers averages 0.0049997..., which is 0.00.
    many = spark.range(20001).select(
        F.lit(1).cast("bigint").alias("wallet_id1"), F.lit(2).cast("bigint").alias("wallet_id2"),
        F.col("id").alias("transfer_id"),
        F.when(F.col("id") == 0, F.lit(D("100.00"))).otherwise(F.lit(D("0.00")))
        .cast("decimal(10,2)").alias("amount"),
        F.lit(D1).alias("transfer_date"))
    assert _average(spark, many) == {1: D("0.00"), 2: None}
