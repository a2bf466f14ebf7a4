"""How likely each line is to go quiet in the next three months.

The same figures describe a line at any date: how often, how recently and how much it was
used and paid for before that date. The model learns them at the starts of earlier quarters, whose
outcome is known at the date for which it scores, so nothing later than that date
reaches a score.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolake.functions.columns import date_literal, enum_is, mobile
from telcolake.sources.tables import Tables

#: Days before a date over which activity is counted.
SPANS = (30, 61, 91, 182, 365)
FEATURES = [*(f"uses_{n}" for n in SPANS), *(f"payments_{n}" for n in SPANS), "data_91", "idle", "idle_share", "unpaid", "age"]


def _months_later(day: Column, months: int) -> Column:
    return F.add_months(day, months)


def daily_activity(tables: Tables) -> DataFrame:
    """Usage records, their data and successful payments per line and day.

    Re-sent copies of a usage record count once. A busy line has one row per day."""
    usage = (tables["plan_usage"].where("mobile_no is not null")
             .select("usage_id", mobile("mobile_no").alias("mobile_no"), F.col("start_date").alias("day"),
                     F.greatest(F.coalesce("data_consumption", F.lit(0)), F.lit(0)).cast("double").alias("data"))
             .distinct().select("mobile_no", "day", F.lit(1).alias("uses"), "data", F.lit(0).alias("payments")))
    paid = (tables["payment"].where(enum_is("status", "successful") & F.col("mobile_no").isNotNull())
            .select(mobile("mobile_no").alias("mobile_no"), F.col("date_of_payment").alias("day"),
                    F.lit(0).alias("uses"), F.lit(0.0).alias("data"), F.lit(1).alias("payments")))
    return (usage.unionByName(paid).where("day is not null").groupBy("mobile_no", "day")
            .agg(*(F.sum(c).alias(c) for c in ("uses", "data", "payments"))))


def lines_in_use(tables: Tables, activity: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Accounts used in the three months before each date, described by what came before it.

    Returns ``mobile_no``, ``as_of``, the ``FEATURES`` and ``churned``: whether no usage starts in
    the three months from ``as_of`` on."""
    accounts = tables["customer_account"].select(mobile("mobile_no").alias("mobile_no")).distinct()
    as_of = F.explode(F.array(*map(date_literal, dates))).alias("as_of")
    ago = F.datediff("as_of", "day")
    rows = (activity.select("*", as_of).withColumn("ago", ago)
            .where((F.col("ago") <= max(SPANS)) & (F.col("day") < _months_later(F.col("as_of"), 3))))
    before, used = F.col("ago") > 0, F.col("uses") > 0
    within = lambda n: before & (F.col("ago") <= n)
    total = lambda condition, c: F.log1p(F.sum(F.when(condition, F.col(c)).otherwise(0)))
    least = lambda condition: F.coalesce(F.min(F.when(condition, F.col("ago"))), F.lit(max(SPANS)))
    recent = before & used & (F.col("day") >= _months_later(F.col("as_of"), -3))
    lines = rows.groupBy("mobile_no", "as_of").agg(
        *(total(within(n), "uses").alias(f"uses_{n}") for n in SPANS),
        *(total(within(n), "payments").alias(f"payments_{n}") for n in SPANS),
        total(within(91), "data").alias("data_91"),
        F.log1p(least(before & used)).alias("idle"),
        F.log1p(least(before & (F.col("payments") > 0))).alias("unpaid"),
        F.log1p(F.coalesce(F.max(F.when(before & used, F.col("ago"))), F.lit(0))).alias("age"),
        F.max(recent).alias("in_use"),
        (~F.max(~before & used)).alias("churned"))
    # The present pause against the usual time between records.
    usual = F.col("age") - F.col("uses_365")
    return (lines.where("in_use").drop("in_use").withColumn("idle_share", F.col("idle") - usual)
            .join(accounts, "mobile_no", "left_semi"))


def learn_churn(lines: DataFrame) -> PipelineModel:
    """Fit the chance of ``churned`` to the ``FEATURES`` of lines whose outcome is known."""
    regression = LogisticRegression(labelCol="label", regParam=0.001, maxIter=50)
    known = lines.select(*FEATURES, F.col("churned").cast("double").alias("label"))
    if known.isEmpty():
        raise ValueError("no line was in use before the dates to learn from")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(known)


def score_churn(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """``mobile_no``, ``churn_risk`` (0 to 1) and ``churned`` of each line."""
    risk = vector_to_array("probability")[1].alias("churn_risk")
    return model.transform(lines).select("mobile_no", risk, "churned")
