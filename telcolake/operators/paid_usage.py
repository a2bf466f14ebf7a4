"""Which payment covers each usage record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcolake.functions.columns import enum_is, mobile
from telcolake.sources.tables import Tables

LINE_PLAN_DAY = ["mobile_no", "plan_id", "day"]


def match_usage_to_payments(tables: Tables) -> DataFrame:
    """Every usage record with the payment that covers it, null where nobody paid.

    A successful payment for a plan covers the line's use of that plan that starts within a month from
    the payment's day on; the latest such payment counts, of one day that with the highest id.

    A later payment never ends earlier, so only the latest one before a day has to be looked at. It is
    found per line, plan and day, not per record: the busiest line has one row a day."""
    usage = tables["plan_usage"].select(
        "usage_id", mobile("mobile_no").alias("mobile_no"), "plan_id", F.col("start_date").alias("day")).distinct()
    paid = (tables["payment"].where(enum_is("status", "successful"))
            .join(tables["process_payment"], "payment_id")
            .select(mobile("mobile_no").alias("mobile_no"), "plan_id", F.col("date_of_payment").alias("day"), "payment_id"))
    used = tables["plan_usage"].select(
        mobile("mobile_no").alias("mobile_no"), "plan_id", F.col("start_date").alias("day"),
        F.lit(None).cast("bigint").alias("payment_id"))
    days = paid.unionByName(used).dropna(subset=LINE_PLAN_DAY).groupBy(*LINE_PLAN_DAY).agg(
        F.max("payment_id").alias("payment_id"))
    payment = F.when(F.col("payment_id").isNotNull(), F.struct("day", "payment_id"))
    latest = F.last(payment, ignorenulls=True).over(Window.partitionBy("mobile_no", "plan_id").orderBy("day"))
    covered = (days.select(*LINE_PLAN_DAY, latest.alias("_paid"))
               .where(F.col("day") < F.add_months("_paid.day", 1))
               .select(*LINE_PLAN_DAY, "_paid.payment_id"))
    return usage.join(covered, LINE_PLAN_DAY, "left").select("usage_id", "payment_id")


MATCH_USAGE_TO_PAYMENTS_SQL = """
WITH paid AS (
  SELECT payment_id, rtrim(mobile_no, ' ') AS line, plan_id, date_of_payment AS day
  FROM payment JOIN process_payment USING (payment_id) WHERE lower(trim(status)) = 'successful')
SELECT usage_id, arg_max(payment_id, (day, payment_id)) AS payment_id
FROM (SELECT DISTINCT * FROM plan_usage) u LEFT JOIN paid
  ON rtrim(u.mobile_no, ' ') = line AND u.plan_id = paid.plan_id
 AND start_date >= day AND start_date < CAST(day + INTERVAL 1 MONTH AS DATE)
GROUP BY usage_id
"""
