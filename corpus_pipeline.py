"""From raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, folder) on all that the stage before it kept.
`run` writes every stage's result below the session's shared checkpoint folder and reads
it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm import byte_pairs, decontamination, languages, line_dedup, near_duplicates
from telcolake.llm.storage import saved, work_folder
from telcolake.llm.text_columns import free_name


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no language: null, empty, or without a letter.

    The languages are learned from the documents that name theirs; the others get the
    predicted one.
    """
    model = languages.learn_languages(docs)
    predicted = free_name(docs, "lang_pred")
    found = languages.with_languages(docs, model, predicted).where(F.col(predicted) != languages.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    cut = line_dedup.drop_repeated_lines(docs)
    left = cut.where("n_removed = 0 or text != ''")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, as little-endian 32-bit integers, and the text they decode to."""
    pairs = byte_pairs.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = byte_pairs.encode_documents(docs, pairs)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", F.col("decoded").alias("text"), n_tokens, "ids")


STAGES = [
    ("language identification", keep_languages),
    ("line deduplication", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), work_folder(spark)
    for i, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, folder), results, f"stage-{i}")
    return docs
