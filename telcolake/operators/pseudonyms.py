"""Copies of the tables in which nobody can be recognized but every join still works."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolake.functions.columns import mobile
from telcolake.sources.tables import Tables

#: Columns that identify a person, and the column of the table that issues their values.
ISSUED_BY = {"national_id": ("customer_profile", "national_id"), "mobile_no": ("customer_account", "mobile_no"),
             **dict.fromkeys(("wallet_id", "wallet_id1", "wallet_id2"), ("wallet", "wallet_id"))}
EMPTIED = {"first_name", "last_name", "email", "address", "pass"}
ROUNDS = 6


def number_stand_in(value: Column, secret: str) -> Column:
    """A 64-bit number for each 64-bit number, no two alike.

    The halves of the number are mixed in turn with a keyed hash of each other. Each step can be undone
    by whoever has the secret, so different numbers stay different."""
    low = F.lit(0xFFFFFFFF)

    def mix(halves: Column, step: Column) -> Column:
        hashed = F.sha2(F.concat_ws("|", F.lit(secret), step, halves.right), 256)
        keyed = F.conv(F.substring(hashed, 1, 8), 16, 10).cast("bigint")
        return F.struct(halves.right.alias("left"), halves.left.bitwiseXOR(keyed).alias("right"))

    start = F.struct(F.shiftrightunsigned(value, 32).alias("left"), value.bitwiseAND(low).alias("right"))
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, mix,
                        lambda halves: F.shiftleft(halves.left, 32).bitwiseOR(halves.right))
    return F.when(value.isNotNull(), mixed)


def text_stand_in(value: Column, secret: str) -> Column:
    """A keyed hash of a text."""
    return F.when(value.isNotNull(), F.sha2(F.concat_ws("|", F.lit(secret), F.sha2(F.concat_ws("|", F.lit(secret), value), 256)), 256))


def pseudonymize(table: DataFrame, secret: str) -> DataFrame:
    """The table with stand-ins for people's, lines' and wallets' numbers.

    Equal numbers get equal stand-ins in all tables that share a secret; mobile numbers compare
    without trailing spaces. Names, addresses and passwords become null, and birth dates the first
    of January. Whoever reads the copy needs the secret to try out numbers, so keep it elsewhere; it
    should have at least 32 random characters."""
    if len(secret) < 32:
        raise ValueError("the secret is too short to withstand guessing")

    def copied(name: str, kind: str) -> Column:
        if name == "mobile_no":
            return text_stand_in(mobile(name), secret)
        if name in ISSUED_BY:
            return number_stand_in(F.col(name), secret)
        if name in EMPTIED:
            return F.lit(None).cast(kind)
        return F.trunc(name, "year") if name == "date_of_birth" else F.col(name)

    return table.select(*(copied(name, kind).alias(name) for name, kind in table.dtypes))


def join_counts(tables: Tables) -> DataFrame:
    """Per table and identifying column: rows, distinct values, and rows whose value its issuing table holds.

    A faithful copy has the same counts as its original."""
    columns = [(name, c) for name in tables for c in tables[name].columns if c in ISSUED_BY]
    values = lambda name, c: F.rtrim(F.col(c)) if c == "mobile_no" else F.col(c).cast("string")
    # One empty entry for each column, so that empty tables are counted too.
    seed = tables["customer_profile"].sparkSession.createDataFrame(
        [(*c, ISSUED_BY[c[1]][1], None, 0) for c in columns],
        "table_name string, column_name string, kind string, value string, n bigint")
    found = [tables[name].select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                 F.lit(ISSUED_BY[c][1]).alias("kind"), values(name, c).alias("value"),
                                 F.lit(1).cast("bigint").alias("n")) for name, c in columns]
    issued = [tables[name].select(F.lit(c).alias("kind"), values(name, c).alias("value"), F.lit(True).alias("known"))
              for name, c in dict.fromkeys(ISSUED_BY.values())]
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    return (union([seed, *found]).groupBy("table_name", "column_name", "kind", "value").agg(F.sum("n").alias("n"))
            .join(union(issued).distinct(), ["kind", "value"], "left")
            .groupBy("table_name", "column_name")
            .agg(F.sum("n").alias("row_count"), F.count("value").alias("distinct_values"),
                 F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("matched_rows")))


JOIN_COUNTS_SQL = """
WITH held AS (
  SELECT 'customer_profile' AS table_name, 'national_id' AS column_name, 'n' AS kind, CAST(national_id AS VARCHAR) AS value FROM customer_profile
  UNION ALL SELECT 'customer_account', 'national_id', 'n', CAST(national_id AS VARCHAR) FROM customer_account
  UNION ALL SELECT 'wallet', 'national_id', 'n', CAST(national_id AS VARCHAR) FROM wallet
  UNION ALL SELECT 'customer_account', 'mobile_no', 'm', rtrim(mobile_no, ' ') FROM customer_account
  UNION ALL SELECT 'subscription', 'mobile_no', 'm', rtrim(mobile_no, ' ') FROM subscription
  UNION ALL SELECT 'plan_usage', 'mobile_no', 'm', rtrim(mobile_no, ' ') FROM plan_usage
  UNION ALL SELECT 'payment', 'mobile_no', 'm', rtrim(mobile_no, ' ') FROM payment
  UNION ALL SELECT 'wallet', 'mobile_no', 'm', rtrim(mobile_no, ' ') FROM wallet
  UNION ALL SELECT 'benefits', 'mobile_no', 'm', rtrim(mobile_no, ' ') FROM benefits
  UNION ALL SELECT 'voucher', 'mobile_no', 'm', rtrim(mobile_no, ' ') FROM voucher
  UNION ALL SELECT 'wallet', 'wallet_id', 'w', CAST(wallet_id AS VARCHAR) FROM wallet
  UNION ALL SELECT 'cashback', 'wallet_id', 'w', CAST(wallet_id AS VARCHAR) FROM cashback
  UNION ALL SELECT 'transfer_money', 'wallet_id1', 'w', CAST(wallet_id1 AS VARCHAR) FROM transfer_money
  UNION ALL SELECT 'transfer_money', 'wallet_id2', 'w', CAST(wallet_id2 AS VARCHAR) FROM transfer_money),
issued AS (
  SELECT DISTINCT kind, value FROM held WHERE (table_name, column_name) IN
    (('customer_profile', 'national_id'), ('customer_account', 'mobile_no'), ('wallet', 'wallet_id')))
SELECT table_name, column_name, count(*) AS row_count, count(DISTINCT held.value) AS distinct_values,
       count(issued.value) AS matched_rows
FROM held LEFT JOIN issued USING (kind, value) GROUP BY ALL
"""
