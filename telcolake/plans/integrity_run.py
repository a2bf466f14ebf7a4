"""Integrity jobs over a snapshot folder: conforming raw tables, audits, and the usage
feed deduplication. ``write_*`` jobs write their tables into folders that must not exist
yet; the ``run_*`` function of such a job takes new folders below the session's
checkpoint folder. The other ``run_*`` functions return one lazy report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.operators import integrity
from telcolake.schema import CORE_TABLES
from telcolake.sources.tables import load_tables, table_path, write_table
from telcolake.sources.work import kept_in, run_folder


def run_conform_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, written and rejected per table by ``write_conformed``."""
    folder = run_folder(spark, "conformed")
    return write_conformed(spark, root, f"{folder}/tables", f"{folder}/quarantine")


def run_audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.audit_primary_keys(load_tables(spark, root))


def run_audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.audit_foreign_keys(load_tables(spark, root))


def run_audit_domains(spark: SparkSession, root: str) -> DataFrame:
    return integrity.audit_domains(load_tables(spark, root))


def run_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """The summary that ``write_integrity_report`` writes beside the detailed findings."""
    return write_integrity_report(spark, root, run_folder(spark, "integrity"))


def run_dedupe_usage_feed(spark: SparkSession, root: str) -> DataFrame:
    """The usage table that ``write_deduped_usage`` writes."""
    folder = run_folder(spark, "usage")
    return write_deduped_usage(spark, root, f"{folder}/tables", f"{folder}/quarantine")


def write_conformed(spark: SparkSession, raw_root: str, out_root: str,
                    quarantine_root: str) -> DataFrame:
    """Conform every raw table: typed tables into ``out_root``, rejected rows with their
    reason and the number of input rows each stands for into ``quarantine_root``.
    Returns the per-table counts, computed from what was written, so they always agree
    with the files."""
    raw, keep = load_tables(spark, raw_root), kept_in(run_folder(spark, "conforming"))
    for name in CORE_TABLES:
        kept, rejected = integrity.conform_split(name, raw[name], keep=keep)
        write_table(kept, out_root, name)
        write_table(rejected, quarantine_root, name)
    counts = []
    for name in CORE_TABLES:
        written = spark.read.parquet(table_path(out_root, name)).count()
        rejected = int(spark.read.parquet(table_path(quarantine_root, name))
                       .agg(F.sum("copies")).first()[0] or 0)
        counts.append((name, written + rejected, written, rejected))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint")


def write_integrity_report(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the three detailed audits and the summary computed from them."""
    tables = load_tables(spark, root)
    details = {"primary_keys": integrity.audit_primary_keys(tables),
               "foreign_keys": integrity.audit_foreign_keys(tables),
               "domains": integrity.audit_domains(tables)}
    for name, df in details.items():
        write_table(df, out_root, name)
    written = {name: spark.read.parquet(table_path(out_root, name)) for name in details}
    summary = integrity.summarize_findings(written["primary_keys"], written["foreign_keys"],
                                           written["domains"])
    write_table(summary, out_root, "summary")
    return spark.read.parquet(table_path(out_root, "summary"))


def write_deduped_usage(spark: SparkSession, root: str, out_root: str,
                        quarantine_root: str) -> DataFrame:
    """Write the deduplicated usage table and quarantine conflicting repeats."""
    kept, conflicts = integrity.dedupe_usage_split(load_tables(spark, root)["plan_usage"],
                                                   keep=kept_in(run_folder(spark, "deduping")))
    write_table(kept, out_root, "plan_usage")
    write_table(conflicts, quarantine_root, "plan_usage")
    return spark.read.parquet(table_path(out_root, "plan_usage"))
