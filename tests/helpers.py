"""Comparison of a Spark result with an SQL statement of it run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter
from collections.abc import Mapping

import duckdb
from pyspark.sql import DataFrame

from telcolake.schema import CORE_TABLES, FEED_SCHEMAS


def data_dir(scale: str) -> str:
    """A test data folder under the root named by TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck(root: str | None, sql: str, extra: Mapping[str, DataFrame] | None = None):
    """Run ``sql`` in DuckDB with each core table of ``root`` (and each extra Spark
    DataFrame) registered as a view under its name; returns (columns, rows)."""
    con = duckdb.connect()
    if root is not None:
        for name in {*CORE_TABLES, *FEED_SCHEMAS} - set(extra or {}):
            path = os.path.join(root, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, df in (extra or {}).items():
        pdf = df.toPandas()
        con.register(f"{name}_df", pdf)
        casts = ", ".join(
            f"CAST({f.name} AS {_duck_type(f.dataType.simpleString())}) AS {f.name}"
            for f in df.schema.fields)
        con.execute(f"CREATE VIEW {name} AS SELECT {casts} FROM {name}_df")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = Counter(tuple(_norm(v) for v in r) for r in res.fetchall())
    con.close()
    return cols, rows


def _duck_type(spark_type: str) -> str:
    return {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "date": "DATE",
            "boolean": "BOOLEAN", "double": "DOUBLE", "timestamp": "TIMESTAMP",
            "timestamp_ntz": "TIMESTAMP"}.get(spark_type, spark_type.upper())


def assert_matches_sql(df: DataFrame, root: str | None, sql: str,
                       extra: Mapping[str, DataFrame] | None = None) -> None:
    cols, expected = duck(root, sql, extra)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        unexpected = list((got - expected).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(expected.values())} expected;\n"
            f"missing {missing}\nunexpected {unexpected}")


def frame(spark, table: str, rows: list[tuple]):
    """A small DataFrame of a core or satellite table from rows in column order."""
    from telcolake.sources.tables import schema_of
    return spark.createDataFrame(rows, schema_of(table))


def small_tables(spark, **rows) -> dict:
    """Every core table, empty unless rows are given for it by name."""
    from telcolake.schema import CORE_TABLES
    return {name: frame(spark, name, rows.get(name, [])) for name in CORE_TABLES}
