"""Removal of passages that an earlier document already has.

Winnowing over word hashes, so passages are found wherever in a line they stand. A gram is GRAM
consecutive words, and one begins at every word. Of every WINDOW grams in a row the least one is a
fingerprint, so copies of any LEAST_WORDS words share a fingerprint, whatever surrounds them, and
fingerprints of a copy leave no word between them out. Each fingerprint is matched with its
first occurrence only. Matches close to each other, with the same first document and distance,
make one stretch, whose ends are extended word by word.

Only fingerprints are dealt out by their value, and words only where a match ends. A line break
counts as a word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcolake.llm.storage import saved, work_folder
from telcolake.llm.text_columns import free_name

#: Shorter repeats stay.
LEAST_WORDS = 50
GRAM = 26
WINDOW = LEAST_WORDS - GRAM + 1
#: Words beyond each end of a match that are compared.
REACH = 30
#: Stands for a removed word; no character has this number.
_GONE = "\uffff"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, though `body` uses it for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    """Words of a text between blanks, with line breaks as words of their own."""
    return F.split(F.replace(text, F.lit("\n"), F.lit(" \n ")), " ")


def _in_a_row(values: Column, width: int, of: Callable[[Column, Column], Column], have: int = 1) -> Column:
    """Combine every `width` values in a row; the last `width` - 1 results have fewer."""
    if have == width:
        return values
    step = min(have, width - have)
    wider = lambda own: F.zip_with(own, F.slice(own, step + 1, F.size(own)), lambda a, b: of(a, b))
    return _let(values, lambda own: _in_a_row(wider(own), width, of, have + step))


def fingerprints(text: Column) -> Column:
    """Fingerprints of a text: each gram's hash (`gram`) and the number of its first word (`pos`)."""

    def rank(gram: Column, pos: Column) -> Column:
        # Of equal grams any may be taken, or one word over and over would make a fingerprint everywhere.
        ties = F.shiftleft(F.hash(pos).bitwiseAND(F.lit(0xFF)).cast("long"), 31)
        return F.shiftleft(gram.bitwiseAND(F.lit(0xFFFFFF)), 39).bitwiseOR(ties).bitwiseOR(pos.cast("long"))

    def chosen(grams: Column) -> Column:
        ranks = F.transform(F.slice(grams, 1, F.size(grams) - GRAM + 1), rank)
        least = F.slice(_in_a_row(ranks, WINDOW, F.least), 1, F.size(grams) - LEAST_WORDS + 1)
        places = F.transform(F.array_distinct(least), lambda x: x.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
        found = F.transform(places, lambda pos: F.struct(F.get(grams, pos).alias("gram"), pos.alias("pos")))
        return F.when(F.size(grams) >= LEAST_WORDS, found)

    words = F.transform(_words(text), lambda word: F.xxhash64(word))
    return _let(_in_a_row(words, GRAM, F.xxhash64), chosen)


def _chains(found: DataFrame, folder: str) -> DataFrame:
    """Stretches (`begin` to `end`) of documents that an earlier place has, `shift` words before.

    That place is in the document `source`.
    """
    first = found.groupBy("gram").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n"))
    first = saved(first.where("n > 1").drop("n"), folder, "first")
    known = found.join(first, "gram").where(F.struct("doc_id", "pos") > F.col("first")).select(
        "doc_id", "pos", F.col("first.doc_id").alias("source"), (F.col("pos") - F.col("first.pos")).alias("shift")
    )
    in_order = Window.partitionBy("doc_id", "source", "shift").orderBy("pos")
    follows = F.col("pos") - F.lag("pos").over(in_order) <= GRAM
    chained = known.withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("chain", F.sum("new").over(in_order))
    return chained.groupBy("doc_id", "source", "shift", "chain").agg(
        F.min("pos").alias("begin"), (F.max("pos") + GRAM).alias("end")
    )


def _extended(chains: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The same stretches up to the first words that differ, as (doc_id, begin, end)."""
    # One row for each end of a stretch; `side` is -1 where words before it are compared.
    side = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("side"))
    ends = saved(chains.select("*", F.inline(F.array(side("begin", -1), side("end", 1)))), folder, "ends")
    wanted = ends.select("doc_id", "at", "side").unionByName(
        ends.select(F.col("source").alias("doc_id"), (F.col("at") - F.col("shift")).alias("at"), "side")
    )
    wanted = wanted.groupBy("doc_id").agg(F.collect_set(F.struct("at", "side")).alias("wanted"))
    place = lambda x, i: F.when(x.side > 0, x.at + i).otherwise(x.at - 1 - i)
    beside = lambda hashes, x: F.transform(
        F.sequence(F.lit(0), F.lit(REACH - 1)), lambda i: F.when(place(x, i) >= 0, F.get(hashes, place(x, i)))
    )
    around = lambda hashes: F.transform(
        "wanted", lambda x: F.struct(x.at.alias("at"), x.side.alias("side"), beside(hashes, x).alias("words"))
    )
    # Short hashes are enough for a few words beside a match, and half as much to deal out.
    short = F.transform(_words(F.col("text")), lambda word: (F.hash(word) % 32768).cast("short")).alias("short")
    words = docs.select("doc_id", short).join(wanted, "doc_id").select("doc_id", F.inline(_let(F.transform("short", lambda x: x), around)))
    words = saved(words, folder, "words")
    of_source = words.select(F.col("doc_id").alias("source"), F.col("at").alias("source_at"), "side", F.col("words").alias("others"))
    both = ends.withColumn("source_at", F.col("at") - F.col("shift")).join(words, ["doc_id", "at", "side"]).join(
        of_source, ["source", "source_at", "side"]
    )
    same = F.zip_with("words", "others", lambda a, b: F.coalesce(a == b, F.lit(False)))
    n_same = F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.lit(REACH)).cast("int")
    reached = F.col("at") + F.col("side") * n_same
    return both.groupBy("doc_id", "source", "shift", "chain").agg(F.min(reached).alias("begin"), F.max(reached).alias("end"))


def repeated_words(docs: DataFrame) -> DataFrame:
    """Ranges of each document's words that repeat an earlier passage.

    Earlier means a smaller `doc_id`, or an earlier place in the same document. Returns `doc_id`,
    `repeated` (`begin` and `end`, in order and apart) for documents that have such ranges.
    """
    folder = work_folder(docs.sparkSession)
    found = saved(docs.select("doc_id", F.inline(fingerprints(F.col("text")))), folder, "fingerprints")
    chains = _chains(found, folder)
    ranges = _extended(chains, docs, folder).where(F.col("end") - F.col("begin") >= LEAST_WORDS)

    in_order = Window.partitionBy("doc_id").orderBy("begin", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.select("doc_id", "begin", "end").withColumn("new", F.coalesce((F.col("begin") > reached).cast("int"), F.lit(1)))
    apart = apart.withColumn("passage", F.sum("new").over(in_order)).groupBy("doc_id", "passage")
    passages = apart.agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    return passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("repeated"))


def _marked(repeated: Column) -> Column:
    """`text` with a mark in place of the repeated words of each line."""

    def cut(words: Column) -> Column:
        part = lambda begin, end: F.slice(words, begin + 1, end - begin)
        last_end = lambda i: F.when(i == 0, 0).otherwise(F.get(repeated, i - 1)["end"])
        # Of removed words, the first of each line leaves a mark.
        first = lambda own: F.filter(own, lambda word, i: (i == 0) | (word == "\n") | (F.get(own, i - 1) == "\n"))
        gone = lambda r: F.transform(_let(part(r.begin, r.end), first), lambda word: F.when(word == "\n", word).otherwise(_GONE))
        parts = F.flatten(F.transform(repeated, lambda r, i: F.concat(part(last_end(i), r.begin), gone(r))))
        return F.concat(parts, part(F.element_at(repeated, -1)["end"], F.size(words)))

    return F.replace(F.array_join(_let(_words(F.col("text")), cut), " "), F.lit(" \n "), F.lit("\n"))


def _without_marks(marked: Column) -> Column:
    """Take out the marks, and lines of which nothing else is left."""
    g = _GONE
    at_end = F.regexp_replace(marked, rf"[ \n]?{g}(?:[{g}\n]*{g})?\z", "")
    lines = F.regexp_replace(at_end, rf"(^|\n){g}[{g}\n]* ?", "$1")
    return F.regexp_replace(F.regexp_replace(lines, rf" {g}\n[{g}\n]* ?", "\n"), f" {g}", "")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of the texts.

    `docs` needs `doc_id` (unique, not null) and `text`; all columns stay, and `n_lines`
    and `n_removed` (lines cut in whole or in part) are added, and replace columns of these
    names. Later copies of passages of 50 words or more go, line breaks counted as words. The
    first copy in order of `doc_id` always stays, and so do shorter repeats. A null or empty text
    stays as it is and has no or one line. An empty table
    gives an empty result.
    """
    repeated, marked = free_name(docs, "repeated"), free_name(docs, "marked")
    found = repeated_words(docs.select("doc_id", "text").where("text is not null"))
    kept = docs.drop("n_lines", "n_removed").join(found.toDF("doc_id", repeated), "doc_id", "left")
    kept = kept.withColumn(marked, F.when(F.col(repeated).isNotNull(), _marked(F.col(repeated))))
    n_cut = F.size(F.filter(F.split(marked, "\n"), lambda line: F.contains(line, F.lit(_GONE))))
    text = F.when(F.col(marked).isNull(), F.col("text")).otherwise(_without_marks(F.col(marked))).alias("text")
    return kept.select(
        *[text if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"),
        F.when(F.col(marked).isNull(), 0).otherwise(n_cut).alias("n_removed"),
    )
