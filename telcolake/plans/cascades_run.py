"""Cascade and rename jobs over a snapshot folder.

Each job reads the snapshot (a folder of tables or a published snapshot) and a batch
of keys. When nothing blocks, it publishes the next snapshot under ``<out>`` the same
restart-safe way as the posting jobs, rewriting only the tables the batch changed and
listing the changes as its ``changes`` table. When the batch is blocked, only the
blockers are written, for ``read_changes``, and no snapshot is published; the job can be
run again once they are gone. The input snapshot is never modified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from telcolake.operators import cascades
from telcolake.plans.postings_run import (
    new_attempt,
    publish,
    read_manifest,
    snapshot_layout,
    write_manifest,
)
from telcolake.sources.tables import read_layout, table_path, write_table
from telcolake.sources.work import kept_in

BLOCKED = "_blocked"


def _run(spark: SparkSession, snapshot_root: str, keys_path: str, out_root: str,
         operator: Callable[..., cascades.Change]) -> bool:
    """Apply ``operator`` and write its changes; publish the snapshot when not blocked.
    Returns True when a snapshot was published by this call."""
    base = snapshot_layout(spark, snapshot_root)
    tables = read_layout(spark, base)
    steps = f"{out_root.rstrip('/')}/{new_attempt()}"
    change = operator(tables, spark.read.parquet(keys_path), keep=kept_in(steps))
    if not change.tables:
        attempt = new_attempt()
        folder = f"{out_root.rstrip('/')}/{attempt}"
        write_table(change.changes, folder, "changes")
        write_manifest(spark, out_root, BLOCKED, attempt,
                       {"changes": [table_path(folder, "changes")]})
        return False

    def build(attempt_root: str) -> dict[str, list[str]]:
        layout = {name: list(paths) for name, paths in base.items()}
        for name, table in change.tables.items():
            write_table(table, attempt_root, name)
            layout[name] = [table_path(attempt_root, name)]
        write_table(change.changes, attempt_root, "changes")
        return {**layout, "changes": [table_path(attempt_root, "changes")]}

    return publish(spark, out_root, build)


def run_cascade_delete(spark: SparkSession, snapshot_root: str, table: str, keys_path: str,
                       out_root: str) -> bool:
    """Delete the rows of ``table`` whose primary keys are listed (key columns by name)
    with everything depending on them."""
    return _run(spark, snapshot_root, keys_path, out_root,
                lambda tables, keys, keep: cascades.cascade_delete(tables, table, keys, keep=keep))


def run_delete_profiles(spark: SparkSession, snapshot_root: str, keys_path: str,
                        out_root: str) -> bool:
    """Delete the profiles listed (``national_id``) with everything depending on them."""
    return _run(spark, snapshot_root, keys_path, out_root, cascades.cascade_delete_profiles)


def run_rename_mobile_numbers(spark: SparkSession, snapshot_root: str, pairs_path: str,
                              out_root: str) -> bool:
    """Rename account numbers (``old_mobile_no``, ``new_mobile_no``) everywhere but wallets."""
    return _run(spark, snapshot_root, pairs_path, out_root, cascades.rename_mobile_numbers)


def run_rename_national_ids(spark: SparkSession, snapshot_root: str, pairs_path: str,
                            out_root: str) -> bool:
    """Rename national ids (``old_national_id``, ``new_national_id``) on profiles,
    accounts and wallets."""
    return _run(spark, snapshot_root, pairs_path, out_root, cascades.rename_national_ids)


def read_changes(spark: SparkSession, out_root: str) -> DataFrame:
    """What blocked the latest blocked run (a published snapshot carries its own changes)."""
    found = read_manifest(spark, out_root, BLOCKED, latest=True)
    if found is None:
        raise FileNotFoundError(f"no blocked run under {out_root}")
    return spark.read.parquet(*found[1]["changes"])
