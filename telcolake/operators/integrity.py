"""Data-integrity jobs: conforming raw tables, auditing keys, references and domains.

The rules come from ``telcolake.schema``. Every audit scans each table once and
reduces it before any join: references are counted per distinct child value first,
so a value held by millions of rows (a fleet line) is one row by the time it meets
the parent keys. Repeated keys are found from the keys alone; of their rows, the smallest
and largest whole row per key are compared: equal means the repeats are exact copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolake.functions.columns import canonical_enum, key_text, mobile
from telcolake.functions.partitions import spread
from telcolake.schema import (
    CORE_TABLES,
    DEFAULTS,
    DOMAINS,
    MOBILE_COLUMNS,
    NOT_NULL,
    PRIMARY_KEYS,
    REFERENCES,
    SCHEMAS,
    length_limit,
    text_columns,
)
from telcolake.sources.tables import Tables
from telcolake.sources.work import Keep, not_kept


def _key_col(table: str, column: str) -> Column:
    """A key column as it compares: mobile numbers without trailing spaces."""
    if (table, column) in MOBILE_COLUMNS:
        return mobile(column)
    return F.col(column)


def key_of(table: str) -> Column:
    """The primary key of a row as text: components joined with '|', null as ''."""
    return key_text(*[_key_col(table, c) for c in PRIMARY_KEYS[table]])


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- conforming

def typed(table: str, raw: DataFrame) -> DataFrame:
    """Rows of ``table`` in their declared types, mobile numbers without trailing spaces
    and enumerations in their domain spelling (other values trimmed, nulls kept), plus
    ``_uncastable``: true when some non-null raw value has no value of the declared type
    (text that is no number or date, or a number too large). A column missing from the
    raw input takes its declared default, or null."""
    cols, failures = [], []
    for field in SCHEMAS[table].fields:
        name, dtype = field.name, field.dataType
        if name not in raw.columns:
            c = F.lit(DEFAULTS.get((table, name))).cast(dtype)
        elif raw.schema[name].dataType == dtype:
            c = F.col(name)
        else:
            c = F.col(name).try_cast(dtype)
            failures.append(F.col(name).isNotNull() & c.isNull())
        if (table, name) in MOBILE_COLUMNS:
            c = F.rtrim(c)
        elif (table, name) in DOMAINS:
            c = canonical_enum(c, DOMAINS[(table, name)])
        cols.append(c.alias(name))
    bad = reduce(lambda a, b: a | b, failures) if failures else F.lit(False)
    return raw.select(*cols, bad.alias("_uncastable"))


def conform(table: str, raw: DataFrame) -> DataFrame:
    """``typed`` rows without the cast-failure flag."""
    return typed(table, raw).drop("_uncastable")


def _split_repeats(table: str, rows: DataFrame, keep: Keep) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows with a whole primary key as (rows kept, conflicting rows, rows with extra copies).

    Repeated keys are found from the keys alone, and only their rows are compared, once for all
    three. The last frame has one row per key, with the number of rows holding it as ``_n``."""
    pk, columns = list(PRIMARY_KEYS[table]), rows.columns
    keyed = rows.filter(~_null_key(table))
    repeated = keep(keyed.groupBy(*pk).count().filter("count > 1").select(*pk), f"repeated_{table}")
    whole = F.struct(*columns)
    compared = (keyed.join(repeated, pk, "left_semi").groupBy(*pk)
                .agg(F.count(F.lit(1)).alias("_n"), F.min(whole).alias("_row"), F.max(whole).alias("_hi"))
                .withColumn("_same", F.col("_row").eqNullSafe(F.col("_hi"))).drop("_hi"))
    groups = keep(compared, f"compared_{table}")
    copies = groups.filter("_same").select("_row.*", "_n")
    kept = keyed.join(repeated, pk, "left_anti").select(*columns).unionByName(copies.drop("_n"))
    conflicting = keyed.join(groups.filter(~F.col("_same")).select(*pk), pk, "left_semi").select(*columns)
    return kept, conflicting, copies


def _null_key(table: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in PRIMARY_KEYS[table]])


def conform_split(table: str, raw: DataFrame, *, keep: Keep = not_kept) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected rows with ``reason`` and ``copies``) of one raw table.

    A value that cannot take its declared type rejects the row (``uncastable``), and so
    does a null key component (``null_key``). Rows sharing a key but differing anywhere
    are all rejected (``conflicting_key``). Exact copies are kept once and the extra
    copies are rejected as one row (``duplicate_copy``) whose ``copies`` says how many
    input rows it stands for, so a key repeated a billion times never becomes a
    billion-row group. Every other rejected row has ``copies`` = 1."""
    all_rows = typed(table, raw)
    uncastable = all_rows.filter("_uncastable").drop("_uncastable")
    rows = all_rows.filter(~F.col("_uncastable")).drop("_uncastable")
    kept, conflicts, copies = _split_repeats(table, rows, keep)
    one = F.lit(1).cast("bigint").alias("copies")
    extra_copies = copies.select(*rows.columns, F.lit("duplicate_copy").alias("reason"),
                                 (F.col("_n") - 1).cast("bigint").alias("copies"))
    conflicting = conflicts.select("*", F.lit("conflicting_key").alias("reason"), one)
    null_keys = rows.filter(_null_key(table)).select("*", F.lit("null_key").alias("reason"), one)
    failed = uncastable.select("*", F.lit("uncastable").alias("reason"), one)
    return kept, (failed.unionByName(null_keys).unionByName(conflicting)
                  .unionByName(extra_copies))


def conform_counts(tables: Tables, names: tuple[str, ...] = CORE_TABLES) -> DataFrame:
    """Per table: rows_read, rows_written and rows_rejected of conforming it. One grouped
    pass per table: rows that cannot be cast and rows with a null key form groups that
    are rejected whole; nothing is written."""
    frames = []
    for table in names:
        rows = typed(table, tables[table])
        pk = list(PRIMARY_KEYS[table])
        whole = F.struct(*[F.col(f.name) for f in SCHEMAS[table].fields])
        per_key = (rows.groupBy(*pk, "_uncastable")
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.min(whole).eqNullSafe(F.max(whole)).alias("_same"))
                   .withColumn("_keep", F.col("_same") & ~_null_key(table)
                               & ~F.col("_uncastable")))
        frames.append(per_key.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.count_if("_keep").cast("bigint").alias("rows_written"))
            .withColumn("rows_rejected", F.col("rows_read") - F.col("rows_written")))
    return _union_all(frames)


# ---------------------------------------------------------------- audits

def audit_primary_keys(tables: Tables, names: tuple[str, ...] = CORE_TABLES) -> DataFrame:
    """Per table, every key value that has a null component or is held by two or more
    rows (exact copies included), with the number of rows holding it."""
    frames = []
    for table in names:
        pk = PRIMARY_KEYS[table]
        keys = tables[table].select(*[_key_col(table, c).alias(c) for c in pk])
        counted = spread(keys, tables[table].count(), *pk).groupBy(*pk).agg(F.count(F.lit(1)).alias("row_count"))
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in pk])
        frames.append(counted.filter(any_null | (F.col("row_count") > 1)).select(
            F.lit(table).alias("table_name"), key_text(*pk).alias("key"), "row_count"))
    return _union_all(frames)


def audit_foreign_keys(tables: Tables) -> DataFrame:
    """Per reference, every non-null child value with no parent row and the number of
    child rows holding it. Child values are counted before they meet the parent keys, those
    of all references to one parent together."""
    children: dict[tuple[str, str], list[DataFrame]] = {}
    for ref in REFERENCES:
        if ref.child in tables and ref.parent in tables:
            values = tables[ref.child].select(
                F.lit(ref.child).alias("table_name"), F.lit(ref.column).alias("column_name"),
                _key_col(ref.child, ref.column).alias("_v"))
            children.setdefault((ref.parent, ref.parent_column), []).append(values)
    frames = []
    for (parent, column), values in children.items():
        counted = (_union_all(values).filter(F.col("_v").isNotNull())
                   .groupBy("table_name", "column_name", "_v")
                   .agg(F.count(F.lit(1)).alias("row_count")))
        known = tables[parent].select(_key_col(parent, column).alias("_v"))
        frames.append(counted.join(known, "_v", "left_anti").select(
            "table_name", "column_name", F.col("_v").cast("string").alias("value"), "row_count"))
    return _union_all(frames)


def _domain_rules(table: str) -> list[Column]:
    """One expression per rule of the table: the rule name when the row breaks it, else
    null. Every rule passes on null."""
    rules = []
    for (t, column), domain in DOMAINS.items():
        if t == table:
            bad = ~F.lower(F.rtrim(column)).isin([v.lower() for v in domain])
            rules.append(F.when(bad, F.lit(f"{column}_domain")))
    for t, column in NOT_NULL:
        if t == table:
            rules.append(F.when(F.col(column).isNull(), F.lit(f"{column}_not_null")))
    for column in text_columns(table):
        too_long = F.length(F.rtrim(column)) > length_limit(table, column)
        rules.append(F.when(too_long, F.lit(f"{column}_length")))
    return rules


def audit_domains(tables: Tables, names: tuple[str, ...] = CORE_TABLES) -> DataFrame:
    """One row per table, row key and broken rule (value domain, not-null or length).

    Each table is scanned once: the broken rules of a row form an array that is
    exploded, so a clean row produces nothing."""
    frames = []
    for table in names:
        rules = _domain_rules(table)
        if not rules:
            continue
        broken = F.filter(F.array(*rules), lambda r: r.isNotNull())
        frames.append(tables[table]
                      .select(key_of(table).alias("key"), F.explode(broken).alias("rule"))
                      .select(F.lit(table).alias("table_name"), "key", "rule")
                      .dropDuplicates())
    return _union_all(frames)


def summarize_findings(pk: DataFrame, fk: DataFrame, domains: DataFrame) -> DataFrame:
    """Per table and check, the number of audit rows and of table rows involved."""
    pk_sum = (pk.groupBy("table_name")
              .agg(F.count(F.lit(1)).alias("findings"), F.sum("row_count").alias("affected_rows"))
              .withColumn("check", F.lit("primary_key")))
    fk_sum = (fk.groupBy("table_name", F.concat(F.lit("foreign_key:"), "column_name").alias("check"))
              .agg(F.count(F.lit(1)).alias("findings"), F.sum("row_count").alias("affected_rows")))
    dom_sum = (domains.groupBy("table_name", F.col("rule").alias("check"))
               .agg(F.count(F.lit(1)).alias("findings"))
               .withColumn("affected_rows", F.col("findings")))
    cols = ["table_name", "check", "findings", "affected_rows"]
    return pk_sum.select(*cols).unionByName(fk_sum.select(*cols)).unionByName(dom_sum.select(*cols))


def integrity_report(tables: Tables) -> DataFrame:
    """Summary of all key, reference and domain findings per table and check."""
    return summarize_findings(audit_primary_keys(tables), audit_foreign_keys(tables),
                              audit_domains(tables))


# ---------------------------------------------------------------- usage feed

USAGE_COLUMNS = [f.name for f in SCHEMAS["plan_usage"].fields]


def dedupe_usage_split(usage: DataFrame, *, keep: Keep = not_kept) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) rows of the usage feed, as stored.

    Repeats of a usage_id that are equal in every column are kept once; repeats that
    differ are all quarantined. Position in the feed and dates play no part, so late
    rows are kept like any other and running it on its own output changes nothing."""
    return _split_repeats("plan_usage", usage.select(*USAGE_COLUMNS), keep)[:2]


def dedupe_usage_feed(tables: Tables) -> DataFrame:
    """The usage feed with one row per usage record (see ``dedupe_usage_split``)."""
    return dedupe_usage_split(tables["plan_usage"])[0]


# ---------------------------------------------------------------- SQL statements
# The same audits in plain SQL over tables named as in the snapshot, one SELECT per
# table or reference, built from the same declared rules.

def _sql_key(table: str) -> str:
    parts = []
    for c in PRIMARY_KEYS[table]:
        v = f"rtrim({c})" if (table, c) in MOBILE_COLUMNS else f"CAST({c} AS VARCHAR)"
        parts.append(f"coalesce({v}, '')")
    return " || '|' || ".join(parts)


def _pk_sql(table: str) -> str:
    pk = PRIMARY_KEYS[table]
    cols = ", ".join(f"rtrim({c}) AS {c}" if (table, c) in MOBILE_COLUMNS else c for c in pk)
    nulls = " OR ".join(f"{c} IS NULL" for c in pk)
    key = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in pk)
    return (f"SELECT '{table}' AS table_name, {key} AS key, CAST(count(*) AS BIGINT) AS row_count "
            f"FROM (SELECT {cols} FROM {table}) t GROUP BY {', '.join(pk)} "
            f"HAVING count(*) > 1 OR bool_or({nulls})")


AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_pk_sql(t) for t in CORE_TABLES)


def _fk_sql(ref) -> str:
    cv = (f"rtrim(c.{ref.column})" if (ref.child, ref.column) in MOBILE_COLUMNS
          else f"c.{ref.column}")
    pv = (f"rtrim(p.{ref.parent_column})" if (ref.parent, ref.parent_column) in MOBILE_COLUMNS
          else f"p.{ref.parent_column}")
    return (f"SELECT '{ref.child}' AS table_name, '{ref.column}' AS column_name, "
            f"CAST({cv} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS row_count "
            f"FROM {ref.child} c WHERE {cv} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {ref.parent} p WHERE {pv} = {cv}) "
            f"GROUP BY {cv}")


AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_fk_sql(r) for r in REFERENCES)


def _domain_sql(table: str) -> str | None:
    checks = []
    for (t, column), domain in DOMAINS.items():
        if t == table:
            values = ", ".join(f"'{v.lower()}'" for v in domain)
            checks.append((f"{column}_domain", f"lower(rtrim({column})) NOT IN ({values})"))
    for t, column in NOT_NULL:
        if t == table:
            checks.append((f"{column}_not_null", f"{column} IS NULL"))
    for column in text_columns(table):
        checks.append((f"{column}_length",
                       f"length(rtrim({column})) > {length_limit(table, column)}"))
    if not checks:
        return None
    return "\nUNION\n".join(
        f"SELECT '{table}' AS table_name, {_sql_key(table)} AS key, '{rule}' AS rule "
        f"FROM {table} WHERE {cond}" for rule, cond in checks)


AUDIT_DOMAINS_SQL = "\nUNION\n".join(s for s in map(_domain_sql, CORE_TABLES) if s)

INTEGRITY_REPORT_SQL = f"""
WITH pk AS ({AUDIT_PRIMARY_KEYS_SQL}),
fk AS ({AUDIT_FOREIGN_KEYS_SQL}),
dom AS ({AUDIT_DOMAINS_SQL})
SELECT table_name, 'primary_key' AS "check", CAST(count(*) AS BIGINT) AS findings,
       CAST(sum(row_count) AS BIGINT) AS affected_rows FROM pk GROUP BY table_name
UNION ALL
SELECT table_name, 'foreign_key:' || column_name, CAST(count(*) AS BIGINT),
       CAST(sum(row_count) AS BIGINT) FROM fk GROUP BY table_name, column_name
UNION ALL
SELECT table_name, rule, CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT)
FROM dom GROUP BY table_name, rule
"""

DEDUPE_USAGE_FEED_SQL = """
SELECT DISTINCT * FROM plan_usage
WHERE usage_id IN (SELECT usage_id FROM (SELECT DISTINCT * FROM plan_usage) d
                   GROUP BY usage_id HAVING count(*) = 1)
"""


def _conform_sql(table: str) -> str:
    cols = []
    for field in SCHEMAS[table].fields:
        c = field.name
        if (table, c) in MOBILE_COLUMNS:
            cols.append(f"rtrim({c}) AS {c}")
        elif (table, c) in DOMAINS:
            cases = " ".join(f"WHEN lower(trim({c})) = '{v.lower()}' THEN '{v}'"
                             for v in DOMAINS[(table, c)])
            cols.append(f"CASE {cases} ELSE trim({c}) END AS {c}")
        else:
            cols.append(c)
    pk = ", ".join(PRIMARY_KEYS[table])
    whole = ", ".join(f.name for f in SCHEMAS[table].fields)
    nulls = " OR ".join(f"{c} IS NULL" for c in PRIMARY_KEYS[table])
    return f"""SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE variants = 1 AND NOT null_key) AS BIGINT) AS rows_written,
       CAST(sum(n) - count(*) FILTER (WHERE variants = 1 AND NOT null_key) AS BIGINT)
         AS rows_rejected
FROM (SELECT count(*) AS n, count(DISTINCT row({whole})) AS variants,
             bool_or({nulls}) AS null_key
      FROM (SELECT {', '.join(cols)} FROM {table}) c GROUP BY {pk}) g"""


CONFORM_TABLES_SQL = "\nUNION ALL\n".join(_conform_sql(t) for t in CORE_TABLES)
