"""Partitions whose size doesn't grow with the table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from telcolake.functions.columns import ColumnOrName

#: Rows that one task sorts or groups at a time.
ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, n_rows: int, *keys: ColumnOrName) -> DataFrame:
    """``rows``, of which there are about ``n_rows``, with equal keys in one partition.

    Keys are small once compressed, so partitions made by bytes hold many millions of
    them, and a task that groups these needs gigabytes."""
    return rows.repartition(max(1, math.ceil(n_rows / ROWS_PER_TASK)), *keys)
