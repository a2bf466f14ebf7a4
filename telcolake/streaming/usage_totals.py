"""Running usage totals per line and plan over the usage feed, as a Structured Stream.

Each usage record counts once: the stream drops repeats of a usage_id with keyed
state, and the totals are a stateful aggregation over what remains. Late rows are
ordinary input, so they count whenever they arrive; no watermark is used because a
re-sent copy may come at any distance from its original. The state is partitioned by
key across executors (use the RocksDB state store for large feeds), and the whole
progress lives in the checkpoint, so a restarted query neither loses nor double-counts
rows.

Updated totals are appended per micro-batch with the batch id; the current totals are
the latest row per key. A micro-batch replayed after a failure writes identical rows,
which the reader collapses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telcolake.functions.columns import mobile
from telcolake.schema import SCHEMAS

KEY = ["mobile_no", "plan_id"]
TOTALS = ["records", "total_data", "total_minutes", "total_sms"]


def usage_stream(spark: SparkSession, source: str, *,
                 files_per_batch: int | None = None) -> DataFrame:
    """The usage feed as a stream with the declared schema. ``source`` is a folder of
    Parquet files, which may still grow, or a single file."""
    reader = spark.readStream.schema(SCHEMAS["plan_usage"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Streams take a single file only as a match of a pattern; this one matches `source` alone.
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def running_totals(usage: DataFrame) -> DataFrame:
    """Per trimmed mobile number and plan (nulls are groups): distinct usage records and
    the sums of their counters (nulls skipped; null when nothing is summed)."""
    return (usage.dropDuplicates(["usage_id"])
            .groupBy(mobile("mobile_no").alias("mobile_no"), "plan_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("data_consumption").alias("total_data"),
                 F.sum("minutes_used").alias("total_minutes"),
                 F.sum("sms_sent").alias("total_sms")))


ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def start_usage_totals(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                       *, files_per_batch: int | None = None,
                       available_now: bool = True, rocksdb: bool = True) -> StreamingQuery:
    """Start the stream; updated totals are appended to ``out_dir`` with ``batch_id``.

    The seen usage ids are kept for the life of the stream, so by default the state
    lives in RocksDB (on executor disk, checkpointed) rather than in executor memory.
    The state store is fixed when a checkpoint is first used; keep the same choice
    across restarts."""
    if rocksdb:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    totals = running_totals(usage_stream(spark, source, files_per_batch=files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "append").parquet(out_dir)

    writer = (totals.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_usage_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: the latest update of each key."""
    updates = spark.read.parquet(out_dir)
    latest = F.max_by(F.struct(*TOTALS), "batch_id")
    return (updates.groupBy(*KEY).agg(latest.alias("_t"))
            .select(*KEY, *[F.col(f"_t.{c}").alias(c) for c in TOTALS]))


STREAM_USAGE_TOTALS_SQL = """
WITH recs AS (SELECT DISTINCT usage_id, rtrim(mobile_no) AS mobile_no, plan_id,
                     data_consumption, minutes_used, sms_sent FROM plan_usage)
SELECT mobile_no, plan_id, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(data_consumption) AS BIGINT) AS total_data,
       CAST(sum(minutes_used) AS BIGINT) AS total_minutes,
       CAST(sum(sms_sent) AS BIGINT) AS total_sms
FROM recs GROUP BY mobile_no, plan_id
"""
