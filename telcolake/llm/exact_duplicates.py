"""Exact duplicates, found without gathering all copies of a text in one place.

Copies are first combined within each map task, then within salted groups, then over the
salts. Every step groups by the whole text beside its digest, so equal digests alone
never make two texts equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake.llm.text_columns import ascii_lower

SALTS = 16


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Label every document with the copy that stays.

    `docs` needs `doc_id` (unique, not null) and `text`; other columns are ignored.
    Texts are equal when they are the same after lower-casing A-Z; null counts as empty.
    The largest `doc_id` of equal texts stays. Returns `doc_id`, `keep_id`, `group_size`,
    `kept` and `text_sha256` (of the lower-cased text), one row per document. An empty
    table gives an empty result. Two different texts of one SHA-256 digest stop the job.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        ascii_lower(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    salted = (
        rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
        .groupBy("digest", "text", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    )
    winners = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    groups = winners.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.count("*").alias("texts")
    )
    keep_id = F.when(F.col("texts") == 1, F.col("keep_id")).otherwise(
        F.raise_error(F.lit("different texts have the same SHA-256 digest"))
    )
    return (
        rows.select("doc_id", "digest")
        .join(groups, "digest")
        .select(
            "doc_id",
            keep_id.cast("long").alias("keep_id"),
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Documents without those that another copy stands for."""
    return docs.join(exact_duplicate_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi")
