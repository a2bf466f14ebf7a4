"""Benchmark passages in training documents.

Every benchmark item is cut into windows of ten normalised words, and each window into
seeds of five. Hash tables of both are broadcast. One scan looks up every sixth seed of
every document, of which any window holds one, and then the windows around the seeds that
are known; a hit counts only when the words themselves are equal. A benchmark too large
for one broadcast is looked up in blocks, one scan each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolake.llm.text_columns import ascii_lower, free_name

WINDOW_WORDS = 10
#: Most windows in one broadcast, some 200 bytes each.
BLOCK_WINDOWS = 500_000
#: Anything but digits, letters a-z and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """Lower-cased words of a text; an empty array for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _seed(length: int) -> tuple[int, int]:
    """Words of a seed, and the step at which seeds are looked up in documents.

    Any window of `length` words holds a whole seed that starts at a multiple of the step.
    """
    return (length + 1) // 2, length // 2 + 1


def _seeds(hashes: Column, length: int) -> Column:
    """Seeds of a document for windows of one length, as (pos from 1, length, hash)."""
    size, step = _seed(length)
    starts = F.when(F.size(hashes) >= length, F.sequence(F.lit(1), F.size(hashes) - (size - 1), F.lit(step)))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda i: F.struct(
            i.alias("pos"), F.lit(length).alias("length"), _hash_of(hashes, size)(i).alias("hash")
        ),
    )


def _hash_of(hashes: Column, size: int) -> Callable[[Column], Column]:
    return lambda i: F.xxhash64(F.slice(hashes, i, size))


def _all_seeds(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Distinct seeds (seed_length, seed) at any place of benchmark windows."""
    hashes = _word_hashes(F.col("window"))
    every = F.array().cast("array<bigint>")
    for length in lengths:
        size, step = _seed(length)
        own = F.transform(F.sequence(F.lit(1), F.lit(step)), _hash_of(hashes, size))
        every = F.when(F.size("window") == length, own).otherwise(every)
    return windows.select(F.size("window").alias("seed_length"), F.explode(every).alias("seed")).distinct()


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows (hash, window, items) of all benchmark items.

    An item of fewer than ten words is one window; an item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    windows = items.where(F.size("words") > 0).select(
        "item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window")
    )
    return windows.groupBy(F.xxhash64(_word_hashes(F.col("window"))).alias("hash"), "window").agg(F.collect_set("item_id").alias("items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages per document.

    `docs` needs `doc_id` (unique, not null) and `text`, `benchmark` `item_id` and `text`;
    other columns are ignored. Returns `doc_id`, `n_words`, `hit_words` (positions from 1 of
    words inside any occurrence of a benchmark window) and `items` (sorted ids, as
    strings, of the items that the windows come from; items without an id are not
    listed). Documents without words or hits have empty arrays, as all have when the
    benchmark is empty.
    """
    docs = docs.select(F.col("doc_id"), normal_words(F.col("text")).alias("words"))
    windows = benchmark_windows(benchmark)
    sizes = windows.groupBy(F.size("window").alias("length")).count().collect()  # ten rows at most
    blocks = -(-sum(r["count"] for r in sizes) // BLOCK_WINDOWS)
    n_words = docs.select("doc_id", F.size("words").alias("n_words"))
    empty = F.array().cast("array<int>"), F.array().cast("array<string>")
    if not sizes:
        return n_words.select("*", empty[0].alias("hit_words"), empty[1].alias("items"))

    lengths = [r["length"] for r in sizes]
    hashed = docs.withColumn("hashes", _word_hashes(F.col("words")))
    seeds = F.concat(*[_seeds(F.col("hashes"), length) for length in lengths])
    seeded = hashed.select("doc_id", "words", "hashes", F.explode(seeds).alias("at"))
    length = F.col("at.length")
    first = F.greatest(F.lit(1), F.col("at.pos") - F.floor(length / 2).cast("int"))
    last = F.least(F.col("at.pos"), F.size("words") - length + 1)

    def found(block: DataFrame) -> DataFrame:
        """Windows around the seeds that documents share with a block of the benchmark."""
        known = F.broadcast(_all_seeds(block, lengths))
        near = seeded.join(known, (F.col("at.hash") == F.col("seed")) & (length == F.col("seed_length")))
        near = near.select("doc_id", "words", "hashes", length.alias("length"), F.explode(F.sequence(first, last)).alias("pos"))
        same = (F.xxhash64(F.slice("hashes", F.col("pos"), F.col("length"))) == F.col("hash")) & (
            F.slice("words", F.col("pos"), F.col("length")) == F.col("window")
        )
        return near.join(F.broadcast(block), same).select("doc_id", "pos", "length", "items")

    hits = reduce(
        DataFrame.unionByName, [found(windows.where(F.pmod("hash", F.lit(blocks)) == k)) for k in range(blocks)]
    )
    per_doc = hits.groupBy("doc_id").agg(
        F.collect_list(F.sequence("pos", F.col("pos") + F.col("length") - 1)).alias("runs"),
        F.collect_set("items").alias("items"),
    )
    per_doc = per_doc.select(
        "doc_id",
        F.array_distinct(F.flatten("runs")).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    )
    found = n_words.join(per_doc, "doc_id", "left")
    return found.select(
        "doc_id", "n_words",
        F.coalesce("hit_words", empty[0]).alias("hit_words"), F.coalesce("items", empty[1]).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without those that hold a benchmark passage."""
    hits = benchmark_hits(docs, benchmark).where(F.size("hit_words") > 0)
    return docs.join(hits.select("doc_id"), "doc_id", "left_anti")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the words of benchmark passages cut out of their texts.

    What separates a cut word from the next goes with it; all else stays as it was.
    """
    hit = free_name(docs, "hit_words")
    hits = benchmark_hits(docs, benchmark).where(F.size("hit_words") > 0).select("doc_id", F.col("hit_words").alias(hit))
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    apart = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pieces = F.regexp_extract_all("text", F.lit(f"{word}{apart}*"), F.lit(0))
    others = F.array_except(F.sequence(F.lit(1), F.size(pieces)), hit)
    start = F.regexp_extract("text", f"^{apart}*", 0)
    cut = F.concat(start, F.array_join(F.transform(others, lambda i: pieces[i - 1]), ""))
    text = F.when(F.col(hit).isNull(), F.col("text")).otherwise(cut)
    marked = docs.join(hits, "doc_id", "left")
    return marked.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])
