"""The text jobs over a folder of tables, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm import byte_pairs, decontamination, exact_duplicates, languages, line_dedup
from telcolake.llm import filter_audit, near_duplicates, ngram_model, page_text, quality, sharding, token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int) -> Column:
    """Whether a document is kept from training: one in `parts`, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has, and how many lines went."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for 40 shards of near equal bytes."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, and checksums of the ids and of the text they decode to."""
    pairs = byte_pairs.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return byte_pairs.encode_documents(_table(spark, folder, "documents"), pairs).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays for every document."""
    return exact_duplicates.exact_duplicate_groups(_table(spark, folder, "documents"))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document and its number of spans, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    model = languages.learn_languages(docs.where(~_held_out(4)))
    return languages.label_languages(docs, model).select(
        "doc_id", _held_out(4).alias("held_out"), "lang_pred", "score", F.size("spans").cast("long").alias("n_spans")
    )


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = _table(spark, folder, "documents")
    weights = quality.learn_quality(docs, _table(spark, folder, "labels").where(~_held_out(4)))
    return quality.score_quality(docs, weights).select(
        "doc_id", _held_out(4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of benchmark passages in every document."""
    hits = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return hits.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages")
    found = page_text.extract_text(pages, page_text.learn_blocks(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = _table(spark, folder, "documents")
    model = ngram_model.learn_ngrams(docs.where(~_held_out(7)))
    return ngram_model.score_texts(docs, model).select(
        "doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of application."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return filter_audit.audit_filters(docs.withColumn("part", F.coalesce("source", F.lit(""))), labels)


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, as read back from compressed files."""
    pairs = byte_pairs.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = _table(spark, folder, "documents")
    files = token_files.write_tokens(docs, token_files.LibraryPairs(pairs.vocabulary), end=2)
    return token_files.read_tokens(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
