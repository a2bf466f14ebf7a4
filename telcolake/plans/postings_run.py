"""Posting jobs: apply request batches to a snapshot and publish the next snapshot.

Publishing is restart-safe without deleting anything: each attempt writes its tables
into its own folder ``<out>/attempt=<id>/`` and then its own manifest below
``<out>/_published/``. The first complete manifest is the snapshot. An attempt that
stopped half way, even while writing its manifest, is never read and blocks no other.
A job that finds a published snapshot does nothing, so no request is applied twice.
Of two attempts at the same time one counts; both wrote the same tables, because a
posting is a pure function of its inputs.

The manifest lists, per table, the Parquet folders whose rows make it. Tables a day
does not touch keep the folders of the previous snapshot, and a table that only gains
rows (payments, usage, payment links, cashback) gets one more folder holding just the
new rows, so a day never rewrites the usage feed; only tables whose rows change
(accounts, subscriptions, wallets, vouchers) are written whole. ``compact_snapshot``
rewrites a table spread over many folders into one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake import params
from telcolake.operators import postings
from telcolake.sources.tables import (
    Tables,
    folder_layout,
    read_if_there,
    read_layout,
    table_path,
    write_table,
)
from telcolake.sources.work import kept_in
from telcolake.streaming import topups

# How each kind of request batch is posted.
POSTINGS: dict[str, Callable[..., postings.Posting]] = {
    "topups": postings.post_balance_payments,
    "plan_payments": postings.post_plan_payments,
    "plan_payments_per_plan": partial(postings.post_plan_payments, per_plan=True),
    "cashback": postings.post_cashback,
    "cashback_strict": partial(postings.post_cashback, strict=True),
    "redemptions": postings.redeem_vouchers,
    "unexpired_redemptions": partial(postings.redeem_vouchers, check_expiry=True),
}
# The same for kinds whose result does not depend on the day.
UNDATED_POSTINGS: dict[str, Callable[..., postings.Posting]] = {
    "point_recomputations": postings.recompute_account_points,
    "benefit_removals": postings.remove_plan_benefits,
}

# Batch kinds of a posting day, in the order they are applied.
DAY_ORDER = ("topups", "plan_payments", "cashback", "redemptions")

# Outcomes that are not rejections.
ACCEPTED_OUTCOMES = (postings.ACCEPTED, "redeemed", "not_redeemed")


def _post(kind: str, tables: Tables, requests: DataFrame, as_of: dt.datetime,
          folder: str) -> postings.Posting:
    keep = kept_in(folder)
    if kind in UNDATED_POSTINGS:
        return UNDATED_POSTINGS[kind](tables, requests, keep=keep)
    return POSTINGS[kind](tables, requests, as_of=as_of, keep=keep)


def _day_outcomes(kind: str, outcomes: DataFrame) -> DataFrame:
    """Outcomes of any kind of a posting day as (batch, request_seq, outcome)."""
    outcome = F.col("outcome") if "outcome" in outcomes.columns else F.when(
        F.col("redeemed"), F.lit("redeemed")).otherwise(F.lit("not_redeemed"))
    return outcomes.select(F.lit(kind).alias("batch"), "request_seq", outcome.alias("outcome"))


def _write_posting(posting: postings.Posting, layout: Mapping[str, list[str]],
                   folder: str) -> dict[str, list[str]]:
    """Write the tables that a posting changed below ``folder``, of tables that only gained
    rows just these. Returns the layout of the next snapshot."""
    after = {name: list(paths) for name, paths in layout.items()}
    for name, table in posting.tables.items():
        write_table(posting.appended.get(name, table), folder, name)
        kept = after[name] if name in posting.appended else []
        after[name] = [*kept, table_path(folder, name)]
    return after


def _write_rejects(outcomes: DataFrame, folder: str) -> str:
    """Write the requests that were not accepted, with the reason; returns the path."""
    rejects = (outcomes.filter(~F.col("outcome").isin(*ACCEPTED_OUTCOMES))
               .withColumnRenamed("outcome", "reason"))
    write_table(rejects, folder, "rejects")
    return table_path(folder, "rejects")


# ---------------------------------------------------------------- publishing

PUBLISHED = "_published"
MANIFEST_SCHEMA = "attempt string, table_name string, position int, path string"


def new_attempt() -> str:
    return f"attempt={uuid.uuid4().hex}"


def write_manifest(spark: SparkSession, out_root: str, kind: str, attempt: str,
                   layout: Mapping[str, list[str]]) -> None:
    """Record the tables an attempt wrote, in one file that appears whole or not at all."""
    rows = [(attempt, name, i, path) for name, paths in layout.items()
            for i, path in enumerate(paths)]
    (spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
     .write.parquet(f"{out_root.rstrip('/')}/{kind}/{attempt}"))


def read_manifest(spark: SparkSession, out_root: str, kind: str, *,
                  latest: bool = False) -> tuple[str, dict[str, list[str]]] | None:
    """The attempt whose manifest was written first (or ``latest``) and its layout; None
    when no manifest is complete."""
    manifests = read_if_there(spark, f"{out_root.rstrip('/')}/{kind}", MANIFEST_SCHEMA,
                              recursiveFileLookup="true")
    if manifests is None:
        return None
    # One row per table folder and attempt.
    rows = manifests.select("*", F.col("_metadata.file_modification_time").alias("at")).collect()
    if not rows:
        return None
    attempt = (max if latest else min)((r["at"], r["attempt"]) for r in rows)[1]
    layout: dict[str, list[str]] = {}
    for row in sorted((r for r in rows if r["attempt"] == attempt), key=lambda r: r["position"]):
        layout.setdefault(row["table_name"], []).append(row["path"])
    return attempt, layout


def published_attempt(spark: SparkSession, out_root: str) -> str | None:
    """The attempt that published under ``out_root``, if any."""
    found = read_manifest(spark, out_root, PUBLISHED)
    return found[0] if found else None


def published_layout(spark: SparkSession, out_root: str) -> dict[str, list[str]] | None:
    """Table name to Parquet folders of the snapshot published under ``out_root``."""
    found = read_manifest(spark, out_root, PUBLISHED)
    return found[1] if found else None


def snapshot_layout(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The layout of a published snapshot, or of a plain folder of tables."""
    return published_layout(spark, root) or folder_layout(root)


def read_published(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    layout = published_layout(spark, out_root)
    if layout is None:
        raise FileNotFoundError(f"nothing published under {out_root}")
    return read_layout(spark, layout)


def publish(spark: SparkSession, out_root: str,
            build: Callable[[str], Mapping[str, list[str]]]) -> bool:
    """Run ``build(attempt_root)``, which writes its tables under ``attempt_root`` and
    returns the layout of the new snapshot, and publish that layout, unless a snapshot
    is already published. Returns True when this call published it."""
    if published_attempt(spark, out_root) is not None:
        return False
    attempt = new_attempt()
    layout = build(f"{out_root.rstrip('/')}/{attempt}")
    write_manifest(spark, out_root, PUBLISHED, attempt, layout)
    return published_attempt(spark, out_root) == attempt


def _publish_posting(spark: SparkSession, snapshot_root: str, out_root: str,
                     post: Callable[[Tables, str], postings.Posting]) -> bool:
    """Publish the snapshot after ``post(tables, attempt_root)``, with its outcomes and rejects."""
    base = snapshot_layout(spark, snapshot_root)
    base = {name: paths for name, paths in base.items() if name not in ("outcomes", "rejects")}

    def build(attempt_root: str) -> Mapping[str, list[str]]:
        posting = post(read_layout(spark, base), attempt_root)
        layout = _write_posting(posting, base, attempt_root)
        write_table(posting.outcomes, attempt_root, "outcomes")
        layout["outcomes"] = [table_path(attempt_root, "outcomes")]
        outcomes = spark.read.parquet(*layout["outcomes"])
        if "outcome" in outcomes.columns:
            layout["rejects"] = [_write_rejects(outcomes.select("request_seq", "outcome"), attempt_root)]
        return layout

    return publish(spark, out_root, build)


def run_posting(spark: SparkSession, kind: str, snapshot_root: str, requests_path: str,
                out_root: str, *, as_of: dt.datetime = params.AS_OF) -> bool:
    """Apply one batch of requests, of any kind in ``POSTINGS`` or ``UNDATED_POSTINGS``, to
    a snapshot (a folder of tables or a published snapshot) and publish the next snapshot
    under ``out_root``, with the posting's ``outcomes`` and, for kinds that reject
    requests, ``rejects`` (request_seq, reason). Returns True when this call published."""
    requests = spark.read.parquet(requests_path)
    return _publish_posting(spark, snapshot_root, out_root,
                            lambda tables, folder: _post(kind, tables, requests, as_of, folder))


def run_streamed_topups(spark: SparkSession, snapshot_root: str, log_dir: str, out_root: str, *,
                        as_of: dt.datetime = params.AS_OF) -> bool:
    """Publish the snapshot after all top-ups that the stream has logged in ``log_dir``: payments,
    balances, ``outcomes`` and ``rejects``, as ``run_posting`` does for one batch.

    Take the snapshot that the stream checks against, and publish once a day's requests have
    all come: requests logged later don't reach a published snapshot."""
    return _publish_posting(
        spark, snapshot_root, out_root,
        lambda tables, folder: topups.posted_topups(spark, tables, log_dir, as_of=as_of, keep=kept_in(folder)))


def run_daily_postings(spark: SparkSession, snapshot_root: str, requests_root: str,
                       out_root: str, *, as_of: dt.datetime = params.AS_OF) -> bool:
    """Apply the day's request batches found in ``requests_root`` (``<kind>.parquet``
    for each kind present) to the snapshot in ``snapshot_root`` (a folder of tables or
    a published snapshot) and publish the next snapshot, with ``outcomes`` and
    ``rejects`` (batch, request_seq, reason), under ``out_root``.

    After each batch, its new rows and its rewritten tables are written inside the
    attempt folder and read back, which cuts the lineage; see the module notes."""
    base = snapshot_layout(spark, snapshot_root)
    found = {kind: read_if_there(spark, table_path(requests_root, kind)) for kind in DAY_ORDER}
    batches = {kind: batch for kind, batch in found.items() if batch is not None}

    def build(attempt_root: str) -> Mapping[str, list[str]]:
        layout, outcomes = base, []
        for kind, batch in batches.items():
            folder = f"{attempt_root}/{kind}"
            posting = _post(kind, read_layout(spark, layout), batch, as_of, folder)
            layout = _write_posting(posting, layout, folder)
            write_table(_day_outcomes(kind, posting.outcomes), folder, "outcomes")
            outcomes.append(table_path(folder, "outcomes"))
        rejects = _write_rejects(spark.read.parquet(*outcomes), attempt_root)
        return {**layout, "outcomes": outcomes, "rejects": [rejects]}

    return publish(spark, out_root, build)


def compact_snapshot(spark: SparkSession, snapshot_root: str, out_root: str, *,
                     max_folders: int = 8) -> bool:
    """Publish under ``out_root`` the same snapshot with every table stored in more than
    ``max_folders`` folders rewritten into one; other tables keep their folders. The
    rows are unchanged. Returns True when this call published it."""
    base = snapshot_layout(spark, snapshot_root)
    tables = read_layout(spark, base)

    def build(attempt_root: str) -> Mapping[str, list[str]]:
        layout = {name: list(paths) for name, paths in base.items()}
        for name, paths in base.items():
            if len(paths) > max_folders:
                path = table_path(attempt_root, name)
                tables[name].write.parquet(path)
                layout[name] = [path]
        return layout

    return publish(spark, out_root, build)
