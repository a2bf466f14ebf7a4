"""Monthly statements on storage: one folder per month, replaced by later runs.

A run writes its months to a folder of its own and then publishes a manifest that names, for
each month, the folder to read. Months that a run doesn't cover stay as published before. A run
that stops half way publishes nothing, and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.operators.statements import monthly_statements
from telcolake.plans.postings_run import new_attempt, read_manifest, write_manifest
from telcolake.sources.tables import load_tables
from telcolake.sources.work import run_folder

_MANIFESTS, _SET_ASIDE = "_statements", "set_aside"
_SCHEMA = ("mobile_no string, total_data bigint, total_minutes bigint, total_sms bigint, "
           "payments bigint, amount_paid decimal(20,1)")


def write_monthly_statements(spark: SparkSession, root: str, out_root: str,
                             months: Iterable[dt.date] | None = None) -> None:
    """Write the statements of a snapshot, of all months or of some (their first days), and the
    records set aside, which a run over all months replaces."""
    found, attempt = monthly_statements(load_tables(spark, root)), new_attempt()
    folder, statements = f"{out_root.rstrip('/')}/{attempt}", found.statements
    before = read_manifest(spark, out_root, _MANIFESTS, latest=True)
    layout: dict[str, list[str]] = {}
    if months is not None:
        months = [m.isoformat() for m in months]
        statements = statements.where(F.col("month").cast("string").isin(months))
        layout = {name: paths for name, paths in (before[1] if before else {}).items() if name not in months}
    else:
        found.set_aside.write.parquet(f"{folder}/{_SET_ASIDE}")
        layout[_SET_ASIDE] = [f"{folder}/{_SET_ASIDE}"]
    statements.repartition("month", F.pmod(F.hash("mobile_no"), F.lit(16))).write.partitionBy("month").parquet(
        f"{folder}/statements")
    written = spark.read.schema(f"{_SCHEMA}, month date").parquet(f"{folder}/statements")
    for row in written.select("month").distinct().collect():
        layout[row.month.isoformat()] = [f"{folder}/statements/month={row.month}"]
    write_manifest(spark, out_root, _MANIFESTS, attempt, layout)


def _layout(spark: SparkSession, out_root: str) -> dict[str, list[str]]:
    found = read_manifest(spark, out_root, _MANIFESTS, latest=True)
    if found is None:
        raise ValueError(f"no statements are published in {out_root}")
    return found[1]


def read_monthly_statements(spark: SparkSession, out_root: str, month: dt.date | None = None) -> DataFrame:
    """The published statements of all months, or those of one, of which alone files are read."""
    layout = _layout(spark, out_root)
    wanted = [month.isoformat()] if month else sorted(set(layout) - {_SET_ASIDE})
    paths = [path for name in wanted for path in layout.get(name, [])]
    if not paths:
        return spark.createDataFrame([], f"{_SCHEMA}, month date")
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/month=([\d-]+)/", 1).cast("date")
    return spark.read.schema(_SCHEMA).parquet(*paths).withColumn("month", day)


def read_set_aside(spark: SparkSession, out_root: str) -> DataFrame:
    """Records that are in no statement, with the reason."""
    return spark.read.parquet(*_layout(spark, out_root)[_SET_ASIDE])


def run_monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Write all statements below the session's checkpoint folder and return them."""
    folder = run_folder(spark, "statements")
    write_monthly_statements(spark, root, folder)
    return read_monthly_statements(spark, folder).select(
        "mobile_no", "month", "total_data", "total_minutes", "total_sms", "payments", "amount_paid")
