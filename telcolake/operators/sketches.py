"""Approximate, ranked and outlier summaries of the usage feed.

Distinct-line counts use mergeable HLL sketches (exact for small groups, a fraction of
a percent off for large ones), quantiles use Spark's mergeable quantile summary, and
the heaviest-lines ranking prunes each partition to the top rows per plan before the
shuffle. All three combine partial results map-side, so a plan or a line holding a
third of the feed is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcolake import params
from telcolake.functions.columns import mobile
from telcolake.sources.tables import Tables

# log2 of the number of HLL buckets: about 0.8% relative standard error.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_plan_line_counts(tables: Tables) -> DataFrame:
    """Per plan id (null a group), the estimated number of distinct lines using it."""
    usage = tables["plan_usage"].select("plan_id", mobile("mobile_no").alias("_m"))
    return (usage.groupBy("plan_id")
            .agg(F.hll_sketch_agg("_m", HLL_LG_K).alias("_sketch"))
            .select("plan_id", F.hll_sketch_estimate("_sketch").alias("lines")))


def approx_usage_quantiles(tables: Tables) -> DataFrame:
    """Per plan id (null a group), approximate median and 95th percentile of the data
    used per usage record, over rows with a value (re-sent copies count)."""
    usage = tables["plan_usage"].filter(F.col("data_consumption").isNotNull())
    q = F.percentile_approx("data_consumption", [0.5, 0.95], QUANTILE_ACCURACY)
    return (usage.groupBy("plan_id").agg(q.alias("_q"))
            .select("plan_id", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p95")))


def usage_records(tables: Tables) -> DataFrame:
    """The usage feed with re-sent copies collapsed: one row per usage_id."""
    return tables["plan_usage"].dropDuplicates(["usage_id"])


def top_data_lines(tables: Tables, *, limit: int = params.TOP_LINES) -> DataFrame:
    """Per plan, the ``limit`` lines with the most data over distinct usage records;
    ties by mobile number, null totals last."""
    per_line = (usage_records(tables)
                .filter(F.col("plan_id").isNotNull() & F.col("mobile_no").isNotNull())
                .groupBy("plan_id", mobile("mobile_no").alias("mobile_no"))
                .agg(F.sum("data_consumption").alias("total_data")))
    order = Window.partitionBy("plan_id").orderBy(F.col("total_data").desc_nulls_last(),
                                                  F.col("mobile_no").asc())
    return (per_line.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= limit)
            .select("plan_id", "rank", "mobile_no", "total_data"))


TOP_DATA_LINES_SQL = f"""
WITH recs AS (SELECT DISTINCT usage_id, plan_id, rtrim(mobile_no) AS mobile_no,
                     data_consumption FROM plan_usage
              WHERE plan_id IS NOT NULL AND mobile_no IS NOT NULL),
per_line AS (SELECT plan_id, mobile_no, CAST(sum(data_consumption) AS BIGINT) AS total_data
             FROM recs GROUP BY plan_id, mobile_no),
ranked AS (SELECT *, row_number() OVER (PARTITION BY plan_id
                                        ORDER BY total_data DESC NULLS LAST, mobile_no) AS rank
           FROM per_line)
SELECT plan_id, CAST(rank AS INTEGER) AS rank, mobile_no, total_data FROM ranked
WHERE rank <= {params.TOP_LINES}
"""


# Usage periods above this multiple of the line's own average on the plan are flagged.
ANOMALY_FACTOR = 5


def usage_anomalies(tables: Tables, *, factor: int = ANOMALY_FACTOR) -> DataFrame:
    """Usage records (copies counted once) whose data use exceeds ``factor`` times the
    average of the line's records on the same plan. The test data * n > factor * sum is
    done in whole numbers, so no average is rounded. Each (line, plan) is reduced to its
    record count and total first; the records then meet that one row."""
    records = (usage_records(tables)
               .filter(F.col("plan_id").isNotNull() & F.col("mobile_no").isNotNull()
                       & F.col("data_consumption").isNotNull())
               .select(mobile("mobile_no").alias("mobile_no"), "plan_id", "usage_id",
                       "start_date", "data_consumption"))
    per_line = (records.groupBy("mobile_no", "plan_id")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.sum("data_consumption").alias("total_data")))
    above = (F.col("data_consumption").cast("decimal(38,0)") * F.col("records")
             > F.lit(factor) * F.col("total_data").cast("decimal(38,0)"))
    return (records.join(per_line, ["mobile_no", "plan_id"]).filter(above)
            .select("mobile_no", "plan_id", "usage_id", "start_date", "data_consumption",
                    "records", "total_data"))


USAGE_ANOMALIES_SQL = f"""
WITH recs AS (SELECT DISTINCT usage_id, rtrim(mobile_no) AS mobile_no, plan_id, start_date,
                     data_consumption FROM plan_usage
              WHERE plan_id IS NOT NULL AND mobile_no IS NOT NULL
                AND data_consumption IS NOT NULL),
g AS (SELECT mobile_no, plan_id, count(*) AS records, sum(data_consumption) AS total_data
      FROM recs GROUP BY 1, 2)
SELECT r.mobile_no, r.plan_id, r.usage_id, r.start_date, r.data_consumption,
       CAST(g.records AS BIGINT) AS records, CAST(g.total_data AS BIGINT) AS total_data
FROM recs r JOIN g USING (mobile_no, plan_id)
WHERE CAST(r.data_consumption AS HUGEINT) * g.records > {ANOMALY_FACTOR} * g.total_data
"""
