"""Numbering new rows after the highest id ever issued, in request order.

A global ``row_number()`` would sort the whole batch in one task, and
``monotonically_increasing_id`` depends on partitioning. Instead the batch is cut into
ranges of ``request_seq`` holding about ROWS_PER_RANGE requests each: the cut points
are approximate quantiles of ``request_seq`` (one pass, a bounded summary), so the
ranges stay even however the sequence numbers cluster. Each range is numbered on its
own, in parallel, and shifted by the running total of the range sizes before it. The
range table has one row per range, so its running total is cheap at any batch size.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Target number of requests numbered by one task, and the fewest ranges of any batch.
ROWS_PER_RANGE = 1_000_000
LEAST_RANGES = 4


def _cut_points(batch: DataFrame, seq: str) -> list[float]:
    """Approximate quantiles of ``seq`` splitting the batch into ranges of about
    ROWS_PER_RANGE rows (rank error at most a quarter of a range)."""
    ranges = max(LEAST_RANGES, math.ceil(batch.count() / ROWS_PER_RANGE))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = batch.stat.approxQuantile(seq, probs, 1 / (4 * ranges))
    return sorted(set(cuts))


def _with_range(batch: DataFrame, seq: str) -> DataFrame:
    """``batch`` with ``_range``, a range index that never decreases as ``seq`` grows."""
    cuts = _cut_points(batch, seq) or [0.0]  # an empty batch has no cut points
    splits = [-math.inf, *cuts, math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_seq_value", outputCol="_range")
    return bucketizer.transform(batch.withColumn("_seq_value", F.col(seq).cast("double"))) \
        .drop("_seq_value")


def rank_in_batch(batch: DataFrame, seq: str = "request_seq", out: str = "_k") -> DataFrame:
    """``batch`` with ``out`` = 1 for the smallest ``seq``, 2 for the next, and so on.

    ``seq`` must be unique and non-null. The result does not depend on how the batch is
    split or ordered on input."""
    ranged = _with_range(batch, seq)
    # One row per range: about count / ROWS_PER_RANGE rows, so it is safe to broadcast.
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    within = Window.partitionBy("_range").orderBy(seq)
    return (ranged.withColumn("_rn", F.row_number().over(within))
            .join(F.broadcast(offsets), "_range")
            .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_range", "_rn", "_offset"))


def highest_id(table: DataFrame, column: str) -> int:
    """The largest ``column`` of ``table``, or 0 when empty (one small aggregate)."""
    return int(table.agg(F.max(column)).first()[0] or 0)


def with_next_id(ranked: DataFrame, table: DataFrame, id_column: str,
                 rank: str = "_k") -> DataFrame:
    """Add ``id_column`` = highest id of ``table`` + ``rank`` to an already ranked batch."""
    base = F.lit(highest_id(table, id_column)).cast("bigint")
    return ranked.withColumn(id_column, base + F.col(rank))


def number_after(batch: DataFrame, table: DataFrame, id_column: str,
                 seq: str = "request_seq") -> DataFrame:
    """``batch`` with ``id_column`` = highest existing id + rank of ``seq``."""
    return with_next_id(rank_in_batch(batch, seq), table, id_column).drop("_k")
