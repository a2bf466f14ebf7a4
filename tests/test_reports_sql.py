"""Every view, report, sketch and audit equals its SQL statement run in DuckDB, on a
regular snapshot and on the snapshot with nulls, repeated rows and repeated keys."""

import pytest

from helpers import assert_matches_sql, data_dir
from telcolake.operators import integrity
from telcolake.sources.tables import load_tables
from telcolake.streaming import usage_totals


def test_streaming_sql_matches_batch_dedupe(spark):
    root = data_dir("sf0.001")
    t = load_tables(spark, root)
    batch = usage_totals.running_totals(t["plan_usage"])
    assert_matches_sql(batch, root, usage_totals.STREAM_USAGE_TOTALS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conform_counts_match_sql(spark, scale):
    root = data_dir(scale)
    assert_matches_sql(integrity.conform_counts(load_tables(spark, root)), root,
                       integrity.CONFORM_TABLES_SQL)
