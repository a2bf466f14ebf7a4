"""Near-duplicate documents by b-bit MinHash.

Each distinct shingle set gets 240 minima. Groups of five minima form 48 band keys, and
the two low bits of every minimum are packed into a signature. Sets that share a band
key are candidates; the share of equal low bits, corrected for chance agreement, decides
which candidates are compared on their full sets. Small sets are always compared in full.

Groups of candidates are never paired within themselves. First every set is compared
with two centres, the smallest and the largest id of band groups. After the confirmed links are joined
into components, only sets outside the smallest one's component meet the rest of the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolake.llm.components import components
from telcolake.llm.storage import saved, work_folder
from telcolake.llm.text_arrays import mixed, span_hashes, split_words, text_slices

SHINGLE_WORDS = 5
BANDS, ROWS = 48, 5
HASHES = BANDS * ROWS
#: Estimates this far below the threshold are five standard errors off.
MARGIN = 0.17
#: Sets with fewer shingles have too few different minima for the estimate's error to hold.
SMALL_SET = 50
PAIRS_AT_ONCE = 256
_rng = np.random.default_rng(7)
_MULTIPLY = _rng.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_ADD = _rng.integers(0, 1 << 32, HASHES, np.uint32)
_WORD = _rng.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_ROW = _rng.integers(0, 1 << 63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = _rng.integers(0, 1 << 63, BANDS, np.uint64)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A shingle is five consecutive words. A text of one to four words is one shingle; a
    text without words has none.
    """
    words = split_words(texts)
    hashes = span_hashes(words.data, words.starts, words.ends)
    n = len(hashes)
    counts = words.per_text
    last = np.repeat(words.first[1:], counts)
    padded = np.concatenate((hashes, np.zeros(SHINGLE_WORDS, np.uint64)))
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for j in range(SHINGLE_WORDS):
        total += np.where(at + j < last, padded[j : n + j], np.uint64(0)) * _WORD[j]
    total = mixed(total)
    return [
        np.unique(total[a : max(a + 1, b - SHINGLE_WORDS + 1)]) if b > a else total[:0]
        for a, b in zip(words.first[:-1], words.first[1:], strict=True)
    ]


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(low, (short[i : i + 1024, None] * _MULTIPLY + _ADD).min(axis=0), out=low)
    return low


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of 240 bits as four 64-bit integers."""
    padded = np.pad(bits, ((0, 0), (0, 256 - HASHES)))
    return np.packbits(padded, axis=1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, texts in text_slices(batch.column(1)):
            sets = shingle_sets(texts)
            low = np.array([_minima(s) for s in sets], np.uint32).reshape(-1, HASHES)
            grouped = low.reshape(-1, BANDS, ROWS).astype(np.uint64)
            bands = mixed((grouped * _ROW).sum(axis=2, dtype=np.uint64) + _BAND).view(np.int64)
            bits = np.hstack((_packed(low & 1), _packed((low >> np.uint32(1)) & 1)))
            sums = [(s.sum(dtype=np.uint64), mixed(s + np.uint64(1)).sum(dtype=np.uint64)) for s in sets]
            keys = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            sizes = np.array([len(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(begin, len(texts)),
                    pa.array(sizes),
                    pa.array(np.ascontiguousarray(keys[:, 0])),
                    pa.array(np.ascontiguousarray(keys[:, 1])),
                    _lists(bands),
                    _lists(bits),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"],
            )


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).reshape(-1)))


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two packed signatures, corrected for chance agreement."""
    differ = sum(
        F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[i + 4].bitwiseXOR(b[i + 4]))) for i in range(4)
    )
    return 1 - differ / F.lit(HASHES * 0.75)


def _may_link(a: Column, b: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether sets of `n_a` and `n_b` shingles with signatures `a` and `b` need the full comparison."""
    smaller = F.least(n_a, n_b)
    likely = (smaller < SMALL_SET) | (estimated_similarity(a, b) >= percent / 100 - MARGIN)
    return (100 * smaller >= percent * F.greatest(n_a, n_b)) & likely


def _short_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct upper halves of each text's shingle hashes, which take half the room."""
    for batch in batches:
        for begin, texts in text_slices(batch.column(1)):
            sets = [np.unique((s >> np.uint64(32)).astype(np.uint32)) for s in shingle_sets(texts)]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), lists], ["id", "shingles"])


def _compare(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, PAIRS_AT_ONCE):
                part = batch.slice(i, PAIRS_AT_ONCE)
                a, b = (
                    [s for _, texts in text_slices(part.column(k)) for s in shingle_sets(texts)]
                    for k in (2, 3)
                )
                shared = [len(np.intersect1d(*ab, assume_unique=True)) for ab in zip(a, b, strict=True)]
                keep = [
                    n > 0 and 100 * n >= percent * (len(x) + len(y) - n)
                    for n, x, y in zip(shared, a, b, strict=True)
                ]
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return links


def confirmed_links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_compare(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by similar texts.

    `docs` needs `doc_id` (unique, not null) and `text`; other columns are ignored. Two
    documents are linked when the sets of their five-word shingles share at least
    `percent` of their union. Letters A-Z compare ignoring case. Returns `doc_id`,
    `n_shingles`, `component_id` (the smallest id reachable over links) and `kept`
    (whether the document is that one). A null, empty or blank text is linked to nothing
    and kept. An empty table gives an empty result.
    """
    folder = work_folder(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>"
    sketches = saved(docs.mapInArrow(_sketch, schema), folder, "sketches")

    with_words = sketches.where("n_shingles > 0")
    sets = saved(
        with_words.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id")), folder, "sets"
    )
    first = sketches.join(sets.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    keyed = first.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    centres = keyed.groupBy("band").agg(
        F.min("id").alias("centre"), F.max("id").alias("last"), F.count("*").alias("n")
    )
    groups = saved(
        keyed.join(centres.where("n > 1").drop("n"), "band"), folder, "groups"
    )
    bits = saved(
        first.select(F.col("doc_id").alias("id"), "bits", "n_shingles").join(groups.select("id").distinct(), "id"),
        folder,
        "bits",
    )
    texts = saved(
        docs.join(bits.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), folder, "texts"
    )

    nearest = [_nearest(groups.select("id", F.col(c).alias("centre"))) for c in ("centre", "last")]
    likely = _likely(nearest[0].unionByName(nearest[1]).distinct(), bits, percent)
    links = saved(confirmed_links(likely, texts, percent), folder, "links")
    member = components(links, f"{folder}/first")

    apart = saved(_links_apart(_distinct_groups(groups), member, bits, texts, percent), folder, "apart")
    more = saved(confirmed_links(apart, texts, percent), folder, "more")
    member = components(links.unionByName(more), f"{folder}/second")

    own = sketches.join(sets, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", "id")
    found = own.join(member.toDF("id", "component"), "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def _distinct_groups(groups: DataFrame) -> DataFrame:
    """One band of those whose groups have the same members.

    Similar sets share many bands, often with nobody else, and need to meet in one of them only.
    """
    members = groups.groupBy("band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")
    )
    bands = members.groupBy("n", "x", "y").agg(F.min("band").alias("band")).select("band")
    return groups.join(bands, "band", "left_semi")


def _links_apart(groups: DataFrame, member: DataFrame, bits: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within band groups between sets that are in different components.

    One of the two is in another component than the group's smallest. Short hashes of all shingles
    are compared within the join, so that only links leave it, and the rare pair that shares
    short hashes of different shingles.
    """
    label = groups.join(member.toDF("id", "own"), "id", "left").join(
        member.toDF("centre", "of_centre"), "centre", "left"
    )
    own, of_centre = F.coalesce("own", "id"), F.coalesce("of_centre", "centre")
    label = label.select("band", "id", own.alias("own"), (own != of_centre).alias("apart"))
    apart = label.where("apart").drop("apart")
    others = label.drop("apart").join(apart.select("band").distinct(), "band", "left_semi")
    sets = texts.mapInArrow(_short_shingles, "id long, shingles array<int>")
    left, right = (
        rows.join(bits, "id").join(sets, "id").select("band", "id", "own", "bits", "n_shingles", "shingles").alias(side)
        for rows, side in ((apart, "a"), (others, "b"))
    )
    # Shingles of one set with equal short hashes may all be shared.
    merged = F.col("a.n_shingles") - F.size("a.shingles")
    shared = F.size(F.array_intersect("a.shingles", "b.shingles")) + merged
    union = F.col("a.n_shingles") + F.col("b.n_shingles") - shared
    pairs = left.join(
        right,
        (F.col("a.band") == F.col("b.band"))
        & (F.col("a.own") != F.col("b.own"))
        & _may_link(*(F.col(f"{side}.{c}") for c in ("bits", "n_shingles") for side in "ab"), percent)
        & (100 * shared >= percent * union),
    )
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _nearest(centres: DataFrame) -> DataFrame:
    """The centre (b) with which each set (a) shares most bands."""
    shared = centres.where("id != centre").groupBy("id", "centre").agg(F.count("*").alias("n"))
    best = F.max_by("centre", F.struct("n", -F.col("centre")))
    return shared.groupBy(F.col("id").alias("a")).agg(best.alias("b"))


def _likely(pairs: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    both = pairs.join(bits.toDF("a", "bits_a", "n_a"), "a").join(bits.toDF("b", "bits_b", "n_b"), "b")
    return both.where(_may_link(*map(F.col, ("bits_a", "bits_b", "n_a", "n_b")), percent)).select("a", "b")


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Documents without those that a similar document of a smaller id stands for."""
    kept = near_duplicate_groups(docs, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
