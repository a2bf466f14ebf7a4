"""Shards of near equal size whose documents have similar metadata.

The documents are points in a space of metadata: their size and the given columns. The
space is split at weighted medians, each time along the dimension in which a part is
widest, until every part is one shard. A median is found by histograms over all rows,
each within one bin of the last, so rows never meet in one place. Rows of equal metadata
are ordered by a hash of `doc_id`, so that a part can be split even if all are equal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcolake.llm.storage import saved, work_folder

BINS = 4096
#: Bytes that every document takes besides its text.
OVERHEAD = 16
#: Largest share of a shard's bytes by which a cut may miss the median.
TOLERANCE = 1e-4
ROWS_IN_ORDER = 250_000


@dataclass
class Part:
    """Shards `first` to `first + shards - 1`; once cut, the parts on either side."""

    first: int
    shards: int
    dimension: str = ""
    low: int = 0
    high: int = 0
    before: int = 0
    goal: float = 0
    cut: int | None = None
    sides: tuple[Part, Part] | None = None

    def leaves(self) -> list[Part]:
        return [x for side in self.sides for x in side.leaves()] if self.sides else [self]

    def number(self) -> Column:
        """First shard of the part that a row lies in."""
        if not self.sides:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) <= self.cut, self.sides[0].number()).otherwise(self.sides[1].number())


def _cut(points: DataFrame, root: Part, dimensions: list[str], spread: dict[str, int]) -> None:
    """Cut every part of more than one shard in two."""
    parts = {p.first: p for p in root.leaves() if p.shards > 1}
    ends = [f(d).alias(f"{d}_{n}") for d in dimensions for f, n in ((F.min, "low"), (F.max, "high"))]
    rows = points.groupBy(root.number().alias("part")).agg(F.sum("size").alias("size"), *ends).collect()
    totals = {r["part"]: r for r in rows}
    for p in parts.values():
        r = totals.get(p.first)
        if r is None:  # fewer documents than shards
            p.dimension, p.cut = dimensions[0], 0
            continue
        p.dimension = max(dimensions, key=lambda d: (r[f"{d}_high"] - r[f"{d}_low"]) / max(spread[d], 1))
        p.low, p.high, p.before = r[f"{p.dimension}_low"], r[f"{p.dimension}_high"], 0
        p.goal = r["size"] * (p.shards // 2) / p.shards
    while searched := [p for p in parts.values() if p.cut is None]:
        # Bins are powers of two wide, so that a bin's number is a shift.
        shift = {p.first: max(0, (p.high - p.low).bit_length() - BINS.bit_length() + 1) for p in searched}
        place = F.lit(None).cast("long")
        for p in searched:
            inside = (F.col("part") == p.first) & F.col(p.dimension).between(p.low, p.high)
            place = F.when(inside, F.shiftright(F.col(p.dimension) - p.low, shift[p.first])).otherwise(place)
        bins = points.withColumn("part", root.number()).groupBy("part", place.alias("bin"))
        found = bins.agg(F.sum("size").alias("size"), F.count("*").alias("n")).where("bin is not null").collect()
        for p in searched:
            below = p.before
            for r in sorted((r for r in found if r["part"] == p.first), key=lambda r: r["bin"]):
                if below + r["size"] >= p.goal:
                    break
                below += r["size"]
            start = p.low + (r["bin"] << shift[p.first])
            end = min(p.high, start + (1 << shift[p.first]) - 1)
            if r["n"] == 1 or start == end or r["size"] <= TOLERANCE * p.goal / p.shards:
                p.cut = end if below + r["size"] - p.goal < p.goal - below else start - 1
            p.low, p.high, p.before = start, end, below
    for p in parts.values():
        left = p.shards // 2
        p.sides = Part(p.first, left), Part(p.first + left, p.shards - left)


def shard_documents(docs: DataFrame, shards: int = 40, metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Put every document into one of `shards` shards of near equal bytes.

    `docs` needs `doc_id` (unique, not null), `text` and the `metadata` columns, of any
    type; other columns are ignored. A document's size is its text in UTF-8 plus 16 bytes; a null
    text has none. Returns `doc_id`, `size`, `text_crc32`, `shard` and `slot`, its number
    within the shard from 0. Nulls in metadata count as one value. With fewer documents
    than shards some shards are empty; an empty table gives an empty result.
    """
    tie = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = (F.octet_length(text) + OVERHEAD).cast("long")
    values = {"by_size": size} | {f"by_{i}": F.crc32(F.coalesce(F.col(c).cast("string"), F.lit(""))) for i, c in enumerate(metadata)}
    points = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        *[(F.shiftleft(v, 30) + tie).alias(d) for d, v in values.items()],
    )
    points = saved(points, work_folder(docs.sparkSession), "points")
    dimensions = list(values)
    all_rows = points.agg(F.count("*").alias("n"), *[(F.max(d) - F.min(d)).alias(d) for d in dimensions]).first()
    root = Part(0, shards)
    while all_rows["n"] and any(p.shards > 1 for p in root.leaves()):
        _cut(points, root, dimensions, all_rows.asDict())

    # Number the rows of each shard in groups, then add the rows of the groups before.
    groups = all_rows["n"] // ROWS_IN_ORDER + 1
    placed = points.select(
        "doc_id", "size", "text_crc32", root.number().alias("shard"),
        F.pmod(F.hash("doc_id"), F.lit(groups)).alias("group"),
    )
    counts = placed.groupBy("shard", "group").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("group")
    offsets = counts.select("shard", "group", (F.sum("n").over(earlier) - F.col("n")).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "group").orderBy("doc_id"))
    return placed.withColumn("number", number).join(offsets, ["shard", "group"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot")
    )
