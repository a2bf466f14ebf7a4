"""Balance top-ups checked as they arrive on a request stream, each posted exactly once.

Every micro-batch is checked with the rules of ``post_balance_payments`` and appended to
a log with its outcomes. Payment ids follow ``request_seq`` over all requests, so they are
given when the log is read: the result equals one batch posting of everything that has
arrived, in whatever order and micro-batches it came. A later request with a lower number
shifts the ids after it; publish a day's payments once its requests are complete.

A micro-batch replayed after a failure appends identical rows, which the reader
collapses. The stream checkpoint records which micro-batches are done, so a restart
neither skips nor repeats requests. ``postings_run.run_streamed_topups`` publishes what the
log holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from telcolake import params
from telcolake.operators import postings
from telcolake.schema import MONEY1
from telcolake.sources.tables import Tables

REQUEST_SCHEMA = StructType([
    StructField("request_seq", LongType()), StructField("mobile_no", StringType()),
    StructField("amount", MONEY1), StructField("payment_method", StringType()),
])


LOG_SCHEMA = StructType([*REQUEST_SCHEMA, StructField("outcome", StringType())])


def log_topups(tables: Tables, requests: DataFrame, log_dir: str) -> None:
    """Check one micro-batch and append it to the log."""
    postings.check_topups(tables, requests).write.mode("append").parquet(log_dir)


def start_topup_stream(spark: SparkSession, tables: Tables, source_dir: str, log_dir: str,
                       checkpoint_dir: str, *, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start checking the request files that arrive in ``source_dir``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def log(batch: DataFrame, batch_id: int) -> None:
        log_topups(tables, batch, log_dir)

    writer = (reader.parquet(source_dir).writeStream.foreachBatch(log)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def posted_topups(spark: SparkSession, tables: Tables, log_dir: str, *,
                  as_of: dt.datetime = params.AS_OF,
                  keep: postings.Keep = postings.not_kept) -> postings.Posting:
    """The posting of all requests logged so far: changed tables and outcomes."""
    log = spark.read.schema(LOG_SCHEMA).parquet(log_dir).distinct()
    return postings.book_topups(tables, log, as_of=as_of, keep=keep)
