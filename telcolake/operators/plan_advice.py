"""What lines use, where they use it, and which plan would cover it for the least money."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolake.functions.columns import date_literal, enum_is, mobile
from telcolake.params import ADVICE_FROM, ADVICE_TO
from telcolake.sources.tables import Tables

NEEDS = {"need_data": "data_consumption", "need_minutes": "minutes_used", "need_sms": "sms_sent"}
_OFFERS = ("data_offered", "minutes_offered", "sms_offered")
#: A catalogue that people choose from; it travels to every task as one row.
LARGEST_CATALOGUE = 10_000


def _plans_worth_buying(plans: DataFrame) -> DataFrame:
    """One row with the array ``plans`` by price and id, without plans that a cheaper one beats."""
    priced = plans.select("price", "plan_id", *_OFFERS).dropna()
    if priced.count() > LARGEST_CATALOGUE:
        raise ValueError(f"the catalogue has more than {LARGEST_CATALOGUE} plans")
    ordered = priced.agg(F.array_sort(F.collect_list(F.struct("*"))).alias("plans"))
    beaten = lambda plan, i: F.exists(
        F.slice("plans", F.lit(1), i), lambda cheaper: _covers(cheaper, [plan[c] for c in _OFFERS]))
    return ordered.select(F.filter("plans", lambda plan, i: ~beaten(plan, i)).alias("plans"))


def _covers(plan: Column, needs: list[Column]) -> Column:
    data, minutes, sms = (plan[c] >= need for c, need in zip(_OFFERS, needs, strict=True))
    return data & minutes & sms


def recommend_plans(tables: Tables, from_date: dt.date = ADVICE_FROM, to_date: dt.date = ADVICE_TO) -> DataFrame:
    """The cheapest plan that covers each line's busiest months, and what its plans cost now.

    Needs are the highest monthly sums of data, minutes and SMS over usage that starts from
    ``from_date`` to ``to_date``; each record counts once, in the month it starts. One row per
    account with such usage: ``mobile_no``, the needs, ``plan_id`` and ``price`` (null if no plan
    suffices; of equal prices the lowest id) and ``current_price`` of its active subscriptions."""
    usage = tables["plan_usage"].where(
        F.col("start_date").between(date_literal(from_date), date_literal(to_date)) & F.col("mobile_no").isNotNull())
    records = usage.select("usage_id", mobile("mobile_no").alias("mobile_no"),
                           F.trunc("start_date", "month").alias("month"), *NEEDS.values()).distinct()
    months = records.groupBy("mobile_no", "month").agg(
        *(F.coalesce(F.sum(used), F.lit(0)).alias(need) for need, used in NEEDS.items()))
    needs = months.groupBy("mobile_no").agg(*(F.max(need).alias(need) for need in NEEDS))
    accounts = tables["customer_account"].select(mobile("mobile_no").alias("mobile_no")).distinct()
    current = (tables["subscription"].where(enum_is("status", "active"))
               .select(mobile("mobile_no").alias("mobile_no"), "plan_id")
               .join(tables["service_plan"].select("plan_id", "price"), "plan_id")
               .groupBy("mobile_no").agg(F.sum("price").alias("current_price")))
    plans = _plans_worth_buying(tables["service_plan"])
    fits = F.filter("plans", lambda plan: _covers(plan, [F.col(need) for need in NEEDS]))
    return (needs.join(accounts, "mobile_no", "left_semi").join(current, "mobile_no", "left")
            .join(F.broadcast(plans), F.lit(True), "left")
            .withColumn("best", F.get(fits, F.lit(0)))
            .select("mobile_no", *NEEDS, "best.plan_id", "best.price",
                    F.coalesce("current_price", F.lit(0)).cast("bigint").alias("current_price")))


RECOMMEND_PLANS_SQL = f"""
WITH recs AS (
  SELECT DISTINCT usage_id, rtrim(mobile_no, ' ') AS mobile_no, date_trunc('month', start_date) AS month,
         data_consumption, minutes_used, sms_sent
  FROM plan_usage WHERE start_date BETWEEN DATE '{ADVICE_FROM}' AND DATE '{ADVICE_TO}'),
months AS (
  SELECT mobile_no, coalesce(sum(data_consumption), 0) AS d, coalesce(sum(minutes_used), 0) AS m,
         coalesce(sum(sms_sent), 0) AS s
  FROM recs WHERE mobile_no IN (SELECT rtrim(mobile_no, ' ') FROM customer_account) GROUP BY mobile_no, month),
needs AS (SELECT mobile_no, max(d) AS d, max(m) AS m, max(s) AS s FROM months GROUP BY mobile_no),
best AS (
  SELECT mobile_no, min((price, plan_id)) AS best FROM needs JOIN service_plan
    ON price IS NOT NULL AND data_offered >= d AND minutes_offered >= m AND sms_offered >= s GROUP BY mobile_no),
now AS (
  SELECT rtrim(mobile_no, ' ') AS mobile_no, sum(price) AS price FROM subscription JOIN service_plan USING (plan_id)
  WHERE lower(trim(status)) = 'active' GROUP BY 1)
SELECT mobile_no, CAST(d AS BIGINT) AS need_data, CAST(m AS BIGINT) AS need_minutes, CAST(s AS BIGINT) AS need_sms,
       best[2] AS plan_id, best[1] AS price, CAST(coalesce(now.price, 0) AS BIGINT) AS current_price
FROM needs LEFT JOIN best USING (mobile_no) LEFT JOIN now USING (mobile_no)
"""


def usage_by_location(tables: Tables, home: str = "EG") -> DataFrame:
    """Use per plan, country and network cell, with use outside the country ``home`` apart.

    Each usage record counts once. A record without a location counts under nulls, so a plan's rows
    hold all of its use. Countries compare ignoring case and surrounding spaces. Dropping repeated
    records deals them out by their id, which is also what locations are joined on, so the
    feed is shuffled once."""
    records = tables["plan_usage"].select("usage_id", "plan_id", *NEEDS.values()).dropDuplicates(["usage_id"])
    country = F.nullif(F.upper(F.trim("country")), F.lit("")).alias("country")
    places = tables["usage_location"].select("usage_id", country, "cell_id")
    sums = records.join(places, "usage_id", "left").groupBy("plan_id", "country", "cell_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("data_consumption").alias("total_data"),
        F.sum("minutes_used").alias("total_minutes"), F.sum("sms_sent").alias("total_sms"))
    return sums.select("plan_id", (F.col("country") != home).alias("roaming"), "country", "cell_id",
                       "records", "total_data", "total_minutes", "total_sms")


USAGE_BY_LOCATION_SQL = """
WITH recs AS (SELECT DISTINCT usage_id, plan_id, data_consumption, minutes_used, sms_sent FROM plan_usage),
places AS (SELECT usage_id, nullif(upper(trim(country)), '') AS country, cell_id FROM usage_location)
SELECT plan_id, country <> 'EG' AS roaming, country, cell_id, count(*) AS records,
       CAST(sum(data_consumption) AS BIGINT) AS total_data, CAST(sum(minutes_used) AS BIGINT) AS total_minutes,
       CAST(sum(sms_sent) AS BIGINT) AS total_sms
FROM recs LEFT JOIN places USING (usage_id) GROUP BY ALL
"""
