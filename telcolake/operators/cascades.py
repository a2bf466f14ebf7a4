"""Cascading deletes and key renames over the reference graph.

A batch is all or nothing. The blockers are found first and the decision is one
bounded action (is there any blocker?); the changed tables are then plain lazy
anti joins or left joins, or the input tables unchanged. Keys to delete or rename are
matched with semi and anti joins; the reference graph is at most three edges deep, so
one parent-first pass reaches every dependent row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolake.functions.columns import mobile
from telcolake.functions.partitions import spread
from telcolake.operators.integrity import key_of
from telcolake.schema import MOBILE_COLUMNS, PRIMARY_KEYS, REFERENCES
from telcolake.sources.tables import Tables
from telcolake.sources.work import Keep, not_kept

# Tables whose rows belong to an account through mobile_no (wallets excepted: their
# number is informational and is not a reference).
ACCOUNT_CHILDREN = ("subscription", "plan_usage", "payment", "benefits", "voucher")

#: Rows beyond which the rows of one key are not brought together in one task.
ROWS_OF_BUSY_KEY = 100_000


@dataclass(frozen=True)
class Change:
    """Tables after an all-or-nothing batch and one row per affected row."""

    tables: dict[str, DataFrame]
    changes: DataFrame

    def snapshot(self, before: Tables) -> dict[str, DataFrame]:
        out = {name: before[name] for name in before}
        out.update(self.tables)
        return out


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _any(rows: DataFrame) -> bool:
    """Whether ``rows`` has a row; stops at the first one found."""
    return bool(rows.limit(1).count())


def _rows(table: str, df: DataFrame, change: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), key_of(table).alias("row_key"),
                     F.lit(change).alias("change"))


# ---------------------------------------------------------------- delete

# Core tables, every parent before its children in the reference graph.
PARENT_FIRST = ("customer_profile", "service_plan", "customer_account", "wallet", "payment",
                "benefits", "subscription", "plan_usage", "voucher", "process_payment",
                "transfer_money", "cashback")


def _key_cols(table: str) -> list[Column]:
    return [mobile(c).alias(c) if (table, c) in MOBILE_COLUMNS else F.col(c).alias(c)
            for c in PRIMARY_KEYS[table]]


def _keys_match(table: str, keys: DataFrame) -> Column:
    """Null-safe equality of a table's key columns (mobile numbers trimmed) with the
    ``_k_``-prefixed columns of ``keys``."""
    conds = []
    for c in PRIMARY_KEYS[table]:
        col = mobile(c) if (table, c) in MOBILE_COLUMNS else F.col(c)
        conds.append(col.eqNullSafe(keys[f"_k_{c}"]))
    return reduce(lambda a, b: a & b, conds)


def _prefixed_keys(table: str, rows: DataFrame) -> DataFrame:
    return rows.select(*[c.alias(f"_k_{name}") for c, name in
                         zip(_key_cols(table), PRIMARY_KEYS[table])]).distinct()


def _ref_value(table: str, column: str) -> Column:
    return mobile(column) if (table, column) in MOBILE_COLUMNS else F.col(column)


def cascade_delete(tables: Tables, table: str, keys: DataFrame, *, keep: Keep = not_kept) -> Change:
    """Delete the rows of ``table`` whose primary key is in ``keys`` (key columns by
    name; mobile numbers compared without trailing spaces) with every row that depends
    on them through a cascading reference, parents first.

    If a surviving row points at a deleted row through a blocking reference (transfers
    and cashback to wallets), nothing changes and the changes are those blockers, one
    row each (``table_name``, ``row_key``, ``change`` = 'blocker'). Otherwise the changes
    are the deleted rows ('deleted'), exact copies once. Unknown keys change nothing."""
    pk = list(PRIMARY_KEYS[table])
    wanted = keys.select(*[_ref_value(table, c).alias(c) for c in pk]).distinct()
    asked = _prefixed_keys(table, wanted)
    doomed: dict[str, DataFrame] = {
        table: tables[table].join(asked, _keys_match(table, asked), "left_semi")}
    for name in PARENT_FIRST:
        if name not in tables:
            continue
        parts = [doomed[name]] if name in doomed else []
        for ref in REFERENCES:
            if ref.child != name or ref.blocks_delete or ref.parent not in doomed:
                continue
            gone = (doomed[ref.parent]
                    .select(_ref_value(ref.parent, ref.parent_column).alias("_v"))
                    .filter(F.col("_v").isNotNull()).distinct())
            parts.append(tables[name].withColumn("_v", _ref_value(name, ref.column))
                         .join(gone, "_v", "left_semi").drop("_v"))
        if parts:
            # Children, blockers, the report and the changed table all need these keys.
            doomed[name] = keep(_union_all([part.select(*PRIMARY_KEYS[name]) for part in parts]).distinct(),
                                f"deleted_{name}")

    blocking = []
    for ref in REFERENCES:
        if not ref.blocks_delete or ref.parent not in doomed:
            continue
        gone = (doomed[ref.parent].select(_ref_value(ref.parent, ref.parent_column).alias("_v"))
                .filter(F.col("_v").isNotNull()).distinct())
        hits = (tables[ref.child].withColumn("_v", _ref_value(ref.child, ref.column))
                .join(gone, "_v", "left_semi").drop("_v"))
        if ref.child in doomed:
            going = _prefixed_keys(ref.child, doomed[ref.child])
            hits = hits.join(going, _keys_match(ref.child, going), "left_anti")
        blocking.append(_rows(ref.child, hits, "blocker"))
    if blocking:
        blockers = _union_all(blocking).distinct()
        if _any(blockers):
            return Change({}, blockers)

    deleted = _union_all([_rows(name, df, "deleted") for name, df in doomed.items()]).distinct()
    changed = {}
    for name, gone in doomed.items():
        going = _prefixed_keys(name, gone)
        changed[name] = tables[name].join(going, _keys_match(name, going), "left_anti")
    return Change(changed, deleted)


def cascade_delete_profiles(tables: Tables, national_ids: DataFrame, *, keep: Keep = not_kept) -> Change:
    """Delete customer profiles (a ``national_id`` column) with their accounts, wallets
    and every dependent row, unless a surviving transfer or cashback row points at a
    deleted wallet; see ``cascade_delete``."""
    ids = national_ids.select("national_id").filter(F.col("national_id").isNotNull())
    return cascade_delete(tables, "customer_profile", ids, keep=keep)


# ---------------------------------------------------------------- renames

def _offending_pairs(pairs: DataFrame, keys: DataFrame, old: str, new: str) -> DataFrame:
    """Pairs that block a rename batch: the old key is unknown, an old or new key is in
    two pairs, the new key is null, or the new key exists and is not itself renamed."""
    known = keys.select(F.col("_k").alias(old), F.lit(True).alias("_old_known"))
    taken = keys.select(F.col("_k").alias(new), F.lit(True).alias("_new_taken"))
    olds = pairs.groupBy(old).agg(F.count(F.lit(1)).alias("_old_n"))
    news = pairs.filter(F.col(new).isNotNull()).groupBy(new).agg(F.count(F.lit(1)).alias("_new_n"))
    renamed = pairs.select(F.col(old).alias(new), F.lit(True).alias("_new_renamed")).distinct()
    checked = (pairs.join(known, old, "left").join(taken, new, "left")
               .join(olds, old, "left").join(news, new, "left")
               .join(renamed, new, "left"))
    bad = (F.col("_old_known").isNull() | (F.col("_old_n") > 1) | F.col(new).isNull()
           | (F.col("_new_n") > 1)
           | (F.col("_new_taken").isNotNull() & F.col("_new_renamed").isNull()))
    return checked.filter(bad).select(old, new)


def _row_counts(keys: DataFrame) -> DataFrame:
    """Rows per ``table_name`` and busy ``_key``; those of a table's other keys count together, under null.

    Busy keys have more than ROWS_OF_BUSY_KEY rows in a table, so they are few, whatever its size."""
    busy = F.when(F.col("count") > ROWS_OF_BUSY_KEY, F.col("_key")).alias("_key")
    return keys.groupBy("table_name", "_key").count().groupBy("table_name", busy).agg(F.sum("count").alias("n_rows"))


def _rename(tables: Tables, names: tuple[str, ...], column: str, key: Column, pairs: DataFrame,
            old: str, new: str, keep: Keep) -> Change:
    """Replace ``column`` of the named tables by the new value of the pair whose old value is ``key``.

    Rows of busy keys get theirs from a broadcast, so that no task takes all rows of a fleet line. Only
    tables that have such keys are read again for them."""
    mapping = pairs.select(F.col(old).alias("_key"), F.col(new).alias("_new_value"))
    keys = {name: tables[name].select(F.lit(name).alias("table_name"), key_of(name).alias("row_key"), key.alias("_key"))
            for name in names}
    counts = keep(_row_counts(_union_all([rows.select("table_name", "_key") for rows in keys.values()])), "row_counts")
    n_rows, n_busy = dict.fromkeys(names, 0), dict.fromkeys(names, 0)
    for name, rows, busy_keys in counts.groupBy("table_name").agg(F.sum("n_rows"), F.count("_key")).collect():
        n_rows[name], n_busy[name] = rows, busy_keys
    busy = F.broadcast(counts.filter(F.col("_key").isNotNull()).select("_key").distinct())
    of_busy = F.broadcast(mapping.join(busy, "_key", "right"))

    def others(name: str, rows: DataFrame) -> DataFrame:
        return rows.join(busy, "_key", "left_anti") if n_busy[name] else rows

    changed = {}
    for name in names:
        table, keyed = tables[name], tables[name].withColumn("_key", key)
        found = [spread(others(name, keyed), n_rows[name], "_key").join(mapping, "_key", "left")]
        if n_busy[name]:
            found.append(keyed.join(of_busy, "_key"))
        value = F.coalesce(F.col("_new_value").cast(table.schema[column].dataType), F.col(column))
        changed[name] = _union_all([part.withColumn(column, value).select(*table.columns) for part in found])

    all_rows = 2 * sum(n_rows.values())  # a task holds rows twice while it drops copies
    hits = [spread(_union_all([others(name, keys[name]) for name in names]), all_rows, "_key").distinct().join(mapping, "_key")]
    if any(n_busy.values()):
        of_fleets = _union_all([keys[name] for name in names if n_busy[name]]).join(of_busy, "_key")
        hits.append(spread(of_fleets, all_rows, "row_key").distinct())
    changes = _union_all(hits).filter(F.col("_new_value").isNotNull())
    return Change(changed, changes.select("table_name", "row_key", F.col("_key").alias(old), F.col("_new_value").alias(new)))


def rename_mobile_numbers(tables: Tables, pairs: DataFrame, *, keep: Keep = not_kept) -> Change:
    """Rename account numbers and carry each change to subscriptions, usage, payments,
    benefits and vouchers (wallets keep the old number).

    ``pairs`` has ``old_mobile_no`` and ``new_mobile_no``, compared without trailing
    spaces. Changes: one row per changed row (table, key before the change, old and new
    number), or, when blocked, one row per offending pair under ``blocked``."""
    p = keep(pairs.select(mobile("old_mobile_no").alias("old_mobile_no"),
                          mobile("new_mobile_no").alias("new_mobile_no")).distinct(), "pairs")
    keys = tables["customer_account"].select(mobile("mobile_no").alias("_k"))
    offending = _offending_pairs(p, keys, "old_mobile_no", "new_mobile_no")
    if _any(offending):
        return Change({}, offending.select(F.lit("blocked").alias("table_name"),
                                           F.col("old_mobile_no").alias("row_key"),
                                           "old_mobile_no", "new_mobile_no"))
    return _rename(tables, ("customer_account", *ACCOUNT_CHILDREN), "mobile_no", mobile("mobile_no"),
                   p, "old_mobile_no", "new_mobile_no", keep)


def rename_national_ids(tables: Tables, pairs: DataFrame, *, keep: Keep = not_kept) -> Change:
    """Rename national ids on profiles and carry each change to accounts and wallets.

    ``pairs`` has ``old_national_id`` and ``new_national_id``. Changes: one row per
    changed row (table, its key as text, old and new id), or, when blocked, one row per
    offending pair under ``blocked``."""
    p = keep(pairs.select("old_national_id", "new_national_id").distinct(), "pairs")
    keys = tables["customer_profile"].select(F.col("national_id").alias("_k"))
    offending = _offending_pairs(p, keys, "old_national_id", "new_national_id")
    if _any(offending):
        return Change({}, offending.select(
            F.lit("blocked").alias("table_name"),
            F.col("old_national_id").cast("string").alias("row_key"),
            "old_national_id", "new_national_id"))
    return _rename(tables, ("customer_profile", "customer_account", "wallet"), "national_id",
                   F.col("national_id"), p, "old_national_id", "new_national_id", keep)
