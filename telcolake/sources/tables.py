"""Reading and writing table folders.

A snapshot is a folder with one Parquet dataset per table, ``<root>/<table>.parquet``.
Reads always apply the declared schema, so column pruning and filter pushdown reach
the Parquet scan and a type drift fails at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from telcolake.schema import FEED_SCHEMAS, SATELLITE_SCHEMAS, SCHEMAS

Tables = Mapping[str, DataFrame]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> StructType:
    if name in SCHEMAS:
        return SCHEMAS[name]
    return (FEED_SCHEMAS | SATELLITE_SCHEMAS)[name]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a snapshot with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class TableFolder(Mapping[str, DataFrame]):
    """Lazy name-to-DataFrame view of a snapshot folder; a table is read on first use."""

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str] | None = None):
        self.spark = spark
        self.root = root
        self._names = tuple(names) if names is not None else tuple(SCHEMAS)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def load_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> Tables:
    return TableFolder(spark, root, names)


# A layout names, for each table, the Parquet folders whose rows together make it: a
# table that only gained rows is its old folders plus one folder of new rows.
Layout = Mapping[str, list[str]]


def folder_layout(root: str, names: Iterable[str] | None = None) -> dict[str, list[str]]:
    """The layout of a plain snapshot folder: one ``<table>.parquet`` per table."""
    return {name: [table_path(root, name)] for name in (names or SCHEMAS)}


def read_layout(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Every table of a layout; core and satellite tables with their declared schema."""
    out = {}
    for name, paths in layout.items():
        known = name in SCHEMAS or name in SATELLITE_SCHEMAS
        reader = spark.read.schema(schema_of(name)) if known else spark.read
        out[name] = reader.parquet(*paths)
    return out


def read_if_there(spark: SparkSession, path: str, schema: str | None = None,
                  **options: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None when there is no such path. A path that is
    there but can't be read raises an error."""
    reader = spark.read.options(**options)
    try:
        return (reader.schema(schema) if schema else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Write a table into a folder that must not exist yet (nothing is overwritten)."""
    df.write.mode("errorifexists").parquet(table_path(root, name))


def write_tables(tables: Mapping[str, DataFrame], root: str) -> None:
    for name, df in tables.items():
        write_table(df, root, name)
