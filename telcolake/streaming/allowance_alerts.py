"""Alerts for lines that use more than a plan's monthly allowance, as a Structured Stream.

The stream keeps what was used so far per line, plan and month. Usage only adds up, so an
alert is final once raised. Each usage record counts once and whenever it arrives.

A micro-batch adds the alerts of the totals it changed, without those already written. One
that is run again after a stop therefore writes only what was missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telcolake.functions.columns import mobile
from telcolake.sources.tables import read_if_there, read_table, table_path
from telcolake.sources.work import run_folder
from telcolake.streaming.usage_totals import ROCKSDB_PROVIDER, usage_stream

KEY = ["mobile_no", "plan_id", "month"]
#: Allowances by name: the counter that uses them up and the plan's column.
ALLOWANCES = {
    "data": ("data_consumption", "data_offered"),
    "minutes": ("minutes_used", "minutes_offered"),
    "sms": ("sms_sent", "sms_offered"),
}
ALERT_SCHEMA = "mobile_no string, plan_id bigint, month date, allowance string, offered int"


def monthly_use(usage: DataFrame) -> DataFrame:
    """Data, minutes and SMS used per line, plan and calendar month.

    A usage record counts once, wholly in the month of its ``start_date``; null or negative
    counters count as 0. Lines are compared without trailing spaces. Records of no line or
    no plan are left out."""
    counted = lambda c: F.sum(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("bigint")).alias(c)
    return (usage.dropDuplicates(["usage_id"]).where("mobile_no is not null and plan_id is not null")
            .groupBy(mobile("mobile_no").alias("mobile_no"), "plan_id", F.trunc("start_date", "month").alias("month"))
            .agg(*(counted(used) for used, _ in ALLOWANCES.values())))


def exceeded_allowances(used: DataFrame, plans: DataFrame) -> DataFrame:
    """One row for each allowance of a plan that a row of ``monthly_use`` exceeds.

    An allowance that is null or just used up isn't exceeded. Returns ``mobile_no``, ``plan_id``,
    ``month`` (its first day), ``allowance`` (data, minutes or sms) and ``offered``."""
    exceeded = F.array(*(F.when(F.col(total) > F.col(offered), F.struct(F.lit(name).alias("allowance"), F.col(offered).alias("offered")))
                         for name, (total, offered) in ALLOWANCES.items()))
    offers = plans.select("plan_id", *(offered for _, offered in ALLOWANCES.values()))
    return used.join(offers, "plan_id").select(*KEY, F.inline(F.array_compact(exceeded)))


def start_allowance_alerts(spark: SparkSession, source: str, plans: DataFrame, out_dir: str,
                           checkpoint_dir: str, *, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream over the usage files of ``source``; alerts are added to ``out_dir``.

    The state (seen usage ids, and totals per line, plan and month) is kept in RocksDB."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    used = monthly_use(usage_stream(spark, source, files_per_batch=files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts = exceeded_allowances(batch, plans)
        known = read_if_there(batch.sparkSession, out_dir, ALERT_SCHEMA)
        if known is not None:
            alerts = alerts.join(known, [*KEY, "allowance"], "left_anti")
        alerts.write.mode("append").parquet(out_dir)

    writer = (used.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts written so far."""
    alerts = read_if_there(spark, out_dir, ALERT_SCHEMA)
    return spark.createDataFrame([], ALERT_SCHEMA) if alerts is None else alerts


def run_allowance_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts on a snapshot's usage feed, streamed to the end below the checkpoint folder."""
    folder, plans = run_folder(spark, "alerts"), read_table(spark, root, "service_plan")
    start_allowance_alerts(spark, table_path(root, "plan_usage"), plans, f"{folder}/alerts",
                           f"{folder}/progress").awaitTermination()
    return read_alerts(spark, f"{folder}/alerts")


ALLOWANCE_ALERTS_SQL = """
WITH recs AS (
  SELECT DISTINCT usage_id, rtrim(mobile_no, ' ') AS mobile_no, plan_id,
         CAST(date_trunc('month', start_date) AS DATE) AS month,
         data_consumption, minutes_used, sms_sent
  FROM plan_usage WHERE mobile_no IS NOT NULL),
used AS (
  SELECT mobile_no, plan_id, month, sum(greatest(coalesce(data_consumption, 0), 0)) AS data,
         sum(greatest(coalesce(minutes_used, 0), 0)) AS minutes,
         sum(greatest(coalesce(sms_sent, 0), 0)) AS sms
  FROM recs GROUP BY ALL)
SELECT mobile_no, plan_id, month, allowance, offered
FROM used JOIN service_plan USING (plan_id),
     LATERAL (VALUES ('data', data, data_offered), ('minutes', minutes, minutes_offered),
                     ('sms', sms, sms_offered)) AS a(allowance, total, offered)
WHERE total > offered
"""
