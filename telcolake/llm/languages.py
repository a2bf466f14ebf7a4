"""Language of texts, with spans of mixed languages.

Every word gets a score for each language from its letter trigrams. Languages that don't
use the word's script are left out. The Viterbi path through a text, with a penalty for
each change of language, labels its words; the language with most letters is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from telcolake.llm.text_arrays import NO_LETTER, split_words, text_slices

UNKNOWN = "und"
BUCKETS = 1 << 15
#: Log probability that a change of language costs.
SWITCH = 12.0
#: Share of a language's words from which on a script is one of its own.
SCRIPT_SHARE = 0.01
#: First bytes in UTF-8 from which on a letter belongs to the next script: Latin, Greek,
#: Cyrillic, Armenian and Hebrew, Arabic and its kin, Indic and others, kana and Chinese,
#: Korean, and what lies beyond.
SCRIPT_STARTS = [0x00, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE3, 0xEA, 0xEE]
_SCRIPT = np.searchsorted(SCRIPT_STARTS, np.arange(256), side="right").astype(np.uint8) - 1
_SCRIPT[0x80:0xC0] = 0  # bytes within a character
#: Words whose scores a task holds at a time; each takes some hundred bytes.
WORDS_AT_ONCE = 1_000_000


def _features(texts: list[bytes]) -> tuple:
    """Words, the trigram bucket of every byte, and the script of every word."""
    words = split_words(texts, NO_LETTER)
    letters = np.where(NO_LETTER[words.data], 0, words.data).astype(np.uint32)
    around = np.concatenate(([0], letters, [0])).astype(np.uint32)
    grams = around[:-2] * np.uint32(0x9E3779B1) + around[1:-1] * np.uint32(0x85EBCA77) + around[2:] * np.uint32(0xC2B2AE3D)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(17)
    scripts = _spans(np.maximum, _SCRIPT[words.data], words.starts, words.ends)
    return words, grams, scripts


def _spans(of: np.ufunc, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Combine the values of each span; spans are not empty and don't touch."""
    if not len(starts):
        return values[:0]
    cuts = np.column_stack((starts, ends)).reshape(-1)
    return of.reduceat(values, cuts, axis=0)[::2]


@dataclass
class LanguageModel:
    names: list[str]
    grams: np.ndarray
    """Log probability of each trigram bucket by language."""
    scripts: np.ndarray
    """0 where a language uses a script, and a large penalty elsewhere."""

    def word_scores(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Scores of all words, words per text, and each word's bytes and place in characters."""
        words, grams, scripts = _features(texts)
        scores = _spans(np.add, self.grams[grams], words.starts, words.ends)
        characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        before = np.repeat(characters[np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])], words.per_text)
        places = np.column_stack((characters[words.starts] - before, characters[words.ends] - before)).astype(np.int32)
        return scores + self.scripts[scripts], words.per_text, words.ends - words.starts, places


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count letter trigrams and scripts per language over all rows with `text` and `lang`."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for begin, texts in text_slices(batch.column(0)):
                own = names[begin : begin + len(texts)]
                for name in set(own):
                    words, grams, scripts = _features([t for t, n in zip(texts, own, strict=True) if n == name])
                    letters = ~NO_LETTER[words.data]
                    counts = np.concatenate(
                        (np.bincount(grams[letters], minlength=BUCKETS), np.bincount(scripts, minlength=len(SCRIPT_STARTS)))
                    )
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "at", "n"]
            )

    rows = docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    counts = rows.mapInArrow(counted, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n"))
    found = counts.toArrow()  # a fixed number of rows for each language
    names = sorted(set(found["lang"].to_pylist()))
    table = np.zeros((BUCKETS + len(SCRIPT_STARTS), len(names)))
    columns = np.searchsorted(names, found["lang"].to_pylist()) if names else []
    table[found["at"].to_numpy(), columns] = found["n"].to_numpy()
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    used[~used.any(axis=1)] = True
    return LanguageModel(names, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.where(used, 0, -1e4).astype(np.float32))


def best_path(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Best label for each word; text i has the next counts[i] rows of `scores`.

    All texts advance together, word by word, the longest first.
    """
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    active = len(counts) - np.searchsorted(np.sort(counts), np.arange(counts.max(initial=0)), side="right")
    came = np.zeros(scores.shape, np.uint8)
    total = np.zeros((len(counts), scores.shape[1]), np.float32)
    stay = np.arange(scores.shape[1], dtype=np.uint8)
    for step, n in enumerate(active):
        at, now = starts[:n] + step, total[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - np.float32(SWITCH)
        moved = switched > now
        came[at] = np.where(moved, best[:, None], stay)
        now[:] = np.where(moved, switched, now) + scores[at]
    labels = np.zeros(len(scores), np.uint8)
    current = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        at, n = starts[: active[step]] + step, active[step]
        labels[at] = current[:n]
        current[:n] = came[at, current[:n]]
    return labels


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every text.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns `doc_id`,
    `lang_pred`, `score`: the share of the text's letters, by bytes, in words labelled
    with that language, and `spans`: the stretches of the text in one language, in order, from
    character `begin` to before `end`, counted from 0. A null text, one without letters, and every text
    when the model knows no language, is `und` with score 0 and no spans. An empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, labels in _labels(batch.column(1), shared.value):
                columns = [batch.column(0).slice(begin, end - begin), *labels]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        labelled, "doc_id long, lang_pred string, score double, spans array<struct<begin: int, end: int, lang: string>>"
    )


def with_languages(docs: DataFrame, model: LanguageModel, column: str) -> DataFrame:
    """`docs` with the predicted language of every `text` in a new column.

    The languages are those of `label_languages`. Rows stay where they are, so no text is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, StructField(column, StringType())])
    names = schema.names

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, (found, _, _) in _labels(batch.column(text), shared.value):
                yield pa.RecordBatch.from_arrays([*batch.slice(begin, end - begin).columns, found], names)

    return docs.mapInArrow(labelled, schema)


def _labels(column: pa.Array, model: LanguageModel) -> Iterator[tuple[int, int, list[pa.Array]]]:
    """Language, score and spans of the texts from row `begin` to before `end`, some rows at a time."""
    names = np.array([*model.names, UNKNOWN], object)
    begin, waiting = 0, []
    for start, texts in text_slices(column):
        spoken = [t.islower() or any(map(str.isalpha, t.decode())) for t in texts]
        waiting.append((*model.word_scores(texts), np.array(spoken)))
        done = start + len(texts)
        if sum(len(w[0]) for w in waiting) >= WORDS_AT_ONCE or done == len(column):
            words = [np.concatenate(part) for part in zip(*waiting, strict=True)]
            waiting = []
            best, share, (first, places, labels) = _languages(*words)
            parts = [pa.array(places[:, 0]), pa.array(places[:, 1]), pa.array(names[labels], pa.string())]
            spans = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(parts, ["begin", "end", "lang"]))
            yield begin, done, [pa.array(names[best], pa.string()), pa.array(share), spans]
            begin = done


def _languages(scores: np.ndarray, counts: np.ndarray, letters: np.ndarray, places: np.ndarray, spoken: np.ndarray) -> tuple:
    """Language with most letters, its share, and the spans of each text.

    Text i has spans first[i] to first[i + 1], each with its place and label.
    """
    n = scores.shape[1]
    if not n:
        return np.full(len(counts), -1), np.zeros(len(counts)), (np.zeros(len(counts) + 1, int), places[:0], np.zeros(0, int))
    text, labels = np.repeat(np.arange(len(counts)), counts), best_path(scores, counts)
    totals = np.bincount(text * n + labels, letters, len(counts) * n).reshape(-1, n)
    share = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1)

    changes = np.flatnonzero((np.diff(text) != 0) | (np.diff(labels) != 0)) + 1
    begins = np.concatenate(([0], changes))[: len(text)]
    ends = np.concatenate((changes, [len(text)]))[: len(text)] - 1
    own = spoken[text[begins]]  # signs beyond ASCII may be no letters
    begins, ends = begins[own], ends[own]
    spans = np.column_stack((places[begins, 0], places[ends, 1]))
    first = np.searchsorted(text[begins], np.arange(len(counts) + 1))
    return np.where(spoken, totals.argmax(axis=1), -1), np.where(spoken, share, 0.0), (first, spans, labels[begins])
