"""Statements: every wallet's movements with its balance, and every account's months."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcolake.functions.columns import enum_is, mobile
from telcolake.sources.tables import Tables


def _movements(tables: Tables) -> DataFrame:
    transfers, cashback = tables["transfer_money"], tables["cashback"]

    def rows(table: DataFrame, wallet: str, day: str, kind: str, reference: str, amount: str) -> DataFrame:
        return table.select(
            F.col(wallet).alias("wallet_id"), F.col(day).alias("entry_date"), F.lit(kind).alias("kind"),
            F.col(reference).alias("reference_id"), F.expr(amount).cast("decimal(12,2)").alias("amount"))

    return (rows(transfers, "wallet_id1", "transfer_date", "sent", "transfer_id", "-amount")
            .unionByName(rows(transfers, "wallet_id2", "transfer_date", "received", "transfer_id", "amount"))
            .unionByName(rows(cashback, "wallet_id", "credit_date", "cashback", "cashback_id", "amount"))
            .where("wallet_id is not null"))


def wallet_statements(tables: Tables) -> DataFrame:
    """All movements of known wallets in order, numbered, with the balance after each.

    Movements are transfers sent (negative) and received, and cashback, by date (null first), kind
    and id. Balances are counted back from the wallet's present one; null amounts count as 0, and a
    null balance gives null balances.

    Order matters within a day only: days are summed up first, and each day's numbers and balances
    are shifted by those of the other days. So a busy wallet is dealt out by day."""
    # No date is written as one before all others, since joins don't match nulls.
    day = F.coalesce("entry_date", F.to_date(F.lit("0001-01-01"))).alias("_day")
    moves = _movements(tables).select("*", day)
    days = moves.groupBy("wallet_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("_sum"))
    by_day = Window.partitionBy("wallet_id").orderBy("_day")
    before = F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    later = F.coalesce(F.sum("_sum").over(by_day.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    days = (days.join(tables["wallet"].select("wallet_id", "current_balance"), "wallet_id")
            .select("wallet_id", "_day", before.alias("_before"), (F.col("current_balance") - later).alias("_end")))
    within = Window.partitionBy("wallet_id", "_day").orderBy("kind", "reference_id")
    later_today = F.coalesce(F.sum("amount").over(within.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    return moves.join(days, ["wallet_id", "_day"]).select(
        "wallet_id", (F.row_number().over(within) + F.col("_before")).cast("bigint").alias("entry_no"),
        "entry_date", "kind", "reference_id", "amount",
        (F.col("_end") - later_today).cast("decimal(20,2)").alias("balance_after"))


WALLET_STATEMENTS_SQL = """
WITH moves AS (
  SELECT wallet_id1 AS wallet_id, transfer_date AS entry_date, 'sent' AS kind,
         transfer_id AS reference_id, -amount AS amount FROM transfer_money
  UNION ALL SELECT wallet_id2, transfer_date, 'received', transfer_id, amount FROM transfer_money
  UNION ALL SELECT wallet_id, credit_date, 'cashback', cashback_id, amount FROM cashback)
SELECT wallet_id, row_number() OVER w AS entry_no, entry_date, kind, reference_id,
       CAST(amount AS DECIMAL(12,2)) AS amount,
       CAST(current_balance - coalesce(sum(amount) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)
            AS DECIMAL(20,2)) AS balance_after
FROM moves JOIN wallet USING (wallet_id)
WINDOW w AS (PARTITION BY wallet_id ORDER BY entry_date NULLS FIRST, kind, reference_id)
"""


class MonthlyStatements(NamedTuple):
    statements: DataFrame
    """One row per account and month."""
    set_aside: DataFrame
    """Usage and payments that are in no statement, with the reason."""


def monthly_statements(tables: Tables) -> MonthlyStatements:
    """Use and successful payments of every account per calendar month.

    A usage record counts once and in the month it starts. Records of no known account, and
    payments without a date, are set aside: ``source``, ``record_id``, ``mobile_no``, ``day`` and
    ``reason``. Lines compare without trailing spaces.

    Records are summed up per line and month before they meet the accounts, and only records of
    unknown lines are looked up one by one, so a busy line needs no task of its own."""
    usage = tables["plan_usage"].select(
        F.lit("usage").alias("source"), F.col("usage_id").alias("record_id"), mobile("mobile_no").alias("mobile_no"),
        F.col("start_date").alias("day"), "data_consumption", "minutes_used", "sms_sent").distinct()
    paid = tables["payment"].where(enum_is("status", "successful")).select(
        F.lit("payment").alias("source"), F.col("payment_id").alias("record_id"), mobile("mobile_no").alias("mobile_no"),
        F.col("date_of_payment").alias("day"), "amount")
    accounts = tables["customer_account"].select(
        mobile("mobile_no").alias("mobile_no")).distinct()
    rows = usage.unionByName(paid, allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    statements = rows.where("day is not null").groupBy(
        "mobile_no", F.trunc("day", "month").alias("month")).agg(
        total("data_consumption").alias("total_data"), total("minutes_used").alias("total_minutes"),
        total("sms_sent").alias("total_sms"), F.count_if(F.col("source") == "payment").alias("payments"),
        total("amount").cast("decimal(20,1)").alias("amount_paid")).join(accounts, "mobile_no", "left_semi")
    aside = lambda found, reason: found.select("source", "record_id", "mobile_no", "day", F.lit(reason).alias("reason"))
    strangers = rows.select("mobile_no").distinct().join(accounts, "mobile_no", "left_anti")
    set_aside = (
        aside(rows.where("mobile_no is null"), "no account")
        .unionByName(aside(rows.join(strangers, "mobile_no", "left_semi"), "no account"))
        .unionByName(aside(rows.where("day is null").join(accounts, "mobile_no", "left_semi"), "no date")))
    return MonthlyStatements(statements, set_aside)


MONTHLY_STATEMENTS_SQL = """
WITH rows AS (
  SELECT DISTINCT usage_id, rtrim(mobile_no, ' ') AS mobile_no, start_date AS day, data_consumption,
         minutes_used, sms_sent, 0 AS payments, NULL AS amount FROM plan_usage
  UNION ALL SELECT payment_id, rtrim(mobile_no, ' '), date_of_payment, NULL, NULL, NULL, 1, amount
  FROM payment WHERE lower(trim(status)) = 'successful' AND date_of_payment IS NOT NULL)
SELECT mobile_no, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(coalesce(sum(data_consumption), 0) AS BIGINT) AS total_data,
       CAST(coalesce(sum(minutes_used), 0) AS BIGINT) AS total_minutes,
       CAST(coalesce(sum(sms_sent), 0) AS BIGINT) AS total_sms, CAST(sum(payments) AS BIGINT) AS payments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,1)) AS amount_paid
FROM rows WHERE mobile_no IN (SELECT rtrim(mobile_no, ' ') FROM customer_account)
GROUP BY ALL
"""
