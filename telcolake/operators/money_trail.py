"""Where money from wallets without a known owner went.

Whether a transfer is traced depends on its sender and day alone, so the search runs over
(wallet, day) pairs instead of transfers, and each pair is visited once: at the first step that
reaches it. Circles therefore end, and paths are never listed. Every step writes the pairs that
it found; a step costs one pass over the distinct moves between wallets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake.sources.tables import Tables
from telcolake.sources.work import run_folder, written

#: Money received is followed for so many days.
FOLLOWED_DAYS = 7


def trace_ownerless_money(tables: Tables, followed_days: int = FOLLOWED_DAYS) -> DataFrame:
    """Transfers that pass on money from wallets without a known owner.

    A wallet's owner is known if the wallet exists and its ``national_id`` has a profile. Step 1
    are all transfers sent from other wallets. Transfers sent by a receiver of step n on the same
    day, or up to ``followed_days`` later, are step n+1 unless an earlier step has them. A
    transfer without a date leads no further. One row per traced transfer: ``transfer_id``,
    ``step``, the wallets, the date and the amount as stored."""
    transfers = tables["transfer_money"].select(
        "transfer_id", "wallet_id1", "wallet_id2", "transfer_date", "amount").distinct()
    owned = (tables["wallet"].join(tables["customer_profile"], "national_id", "left_semi")
             .select(F.col("wallet_id").alias("wallet_id1")).distinct())
    folder = run_folder(transfers.sparkSession, "money")
    moves = written(
        transfers.join(owned.withColumn("_owned", F.lit(True)), "wallet_id1", "left")
        .groupBy(F.col("wallet_id1").alias("wallet"), F.col("transfer_date").alias("day"),
                 F.col("wallet_id2").alias("receiver"))
        .agg(F.first("_owned").isNotNull().alias("owned")),
        f"{folder}/moves")
    senders = written(moves.where("owned and day is not null").select("wallet", "day").distinct(),
                      f"{folder}/senders")

    passed_on = moves.where("not owned and day is not null")
    reached: list[DataFrame] = []
    while True:
        days = F.sequence("day", F.date_add("day", followed_days))
        received = passed_on.select("receiver", "day").distinct()
        found = (senders.join(received.select(F.col("receiver").alias("wallet"),
                                              F.explode(days).alias("day")),
                              ["wallet", "day"], "left_semi"))
        if reached:
            found = found.join(reduce(DataFrame.unionByName, reached).select("wallet", "day"),
                               ["wallet", "day"], "left_anti")
        step = len(reached) + 2
        found = written(found.withColumn("step", F.lit(step)), f"{folder}/step-{step}")
        if found.isEmpty():
            break
        reached.append(found)
        passed_on = moves.join(found, ["wallet", "day"], "left_semi")

    first = moves.where("not owned").select(F.col("wallet").alias("wallet_id1")).distinct()
    columns = ["transfer_id", "step", "wallet_id1", "wallet_id2", "transfer_date", "amount"]
    traced = transfers.join(first, "wallet_id1", "left_semi").withColumn("step", F.lit(1)).select(columns)
    if reached:
        later = reduce(DataFrame.unionByName, reached).toDF("wallet_id1", "transfer_date", "step")
        traced = traced.unionByName(
            transfers.join(later, ["wallet_id1", "transfer_date"]).select(columns))
    return traced
