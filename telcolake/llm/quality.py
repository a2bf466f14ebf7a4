"""Text quality by logistic regression on hashed word n-grams.

N-grams are of the words themselves and of their shapes (letters by case, digits, signs,
and whether the word repeats the one before), so that words never seen still tell how a
text is written. Weights are learned by follow-the-regularised-leader updates, one text
at a time; a text's score is the sparse dot product of its n-gram shares and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake.llm.text_arrays import mixed, span_hashes, split_words, text_slices

BUCKETS = 1 << 18
#: Labelled rows to learn from; with more, those of the least hashes of `doc_id` count.
TRAINING_ROWS = 15_000
RATE, SMOOTH, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
#: Weight of one share; a whole text of one n-gram has this value.
SCALE = 4.0
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("A") : ord("Z") + 1], _KIND[ord("a") : ord("z") + 1], _KIND[0x80:], _KIND[ord("0") : ord("9") + 1] = b"Aaa0"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def word_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """N-gram buckets, one row of five for each word, and the number of words per text.

    The rows hold word, word pair, shape, shape pair and shape triple up to that word.
    """
    words = split_words(texts)
    if not len(words.starts):
        return np.zeros((0, 5), np.int64), words.per_text
    own = span_hashes(_LOWER[words.data], words.starts, words.ends)
    kind = _KIND[words.data]
    kept = np.concatenate(([True], kind[1:] != kind[:-1]))
    at = np.concatenate(([0], np.cumsum(kept)))
    # A word's first byte always differs from the white space before it.
    shape = span_hashes(kind[kept], at[words.starts], at[words.ends])
    first = np.zeros(len(own), bool)
    first[words.first[:-1][words.per_text > 0]] = True

    def before(x: np.ndarray) -> np.ndarray:
        return np.where(first, np.uint64(0), np.roll(x, 1))

    shape = mixed(shape + (own == before(own)))
    pair = mixed(before(shape) * np.uint64(3) + shape)
    rows = [own, mixed(before(own) * np.uint64(5) + own), shape, pair, mixed(before(pair) * np.uint64(7) + shape)]
    return (np.column_stack(rows) >> np.uint64(46)).astype(np.int64), words.per_text


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights after one pass; the last is the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((SMOOTH + np.sqrt(n[at])) / RATE + L2)

    for batch in batches:
        labels = batch.column(1).to_pylist()
        for begin, texts in text_slices(batch.column(0), lower=False):
            grams, counts = word_grams(texts)
            ends = np.cumsum(counts)
            for i, (end, count) in enumerate(zip(ends, counts, strict=True)):
                at, times = np.unique(grams[end - count : end], return_counts=True)
                at, x = np.append(at, BUCKETS), np.append(times * (SCALE / max(count, 1)), 1.0)
                w = weights(at)
                slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[begin + i]) * x
                grown = n[at] + slope * slope
                z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / RATE * w
                n[at] = grown
    yield pa.RecordBatch.from_arrays([pa.array([weights(slice(None)).astype("<f4").tobytes()], pa.binary())], ["weights"])


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, quality 0 or 1).

    At most `rows` labelled rows are used. Without any, every score is 0.5.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(order, "doc_id").limit(rows)  # bounded, so it may be broadcast
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    ordered = texts.repartition(1).sortWithinPartitions(order, "doc_id").select("text", "quality")
    learned = ordered.mapInArrow(_learn, "weights binary").first()
    return np.frombuffer(learned[0], "<f4") if learned else np.zeros(BUCKETS + 1, "<f4")


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Probability that each text is of good quality.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns `doc_id`,
    `score`. Null, empty and blank texts get the score of a text without words. An empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(1), lower=False):
                grams, counts = word_grams(texts)
                text = np.repeat(np.arange(len(counts)), counts)
                sums = np.bincount(text, shared.value[grams].sum(axis=1, dtype=float), len(counts))
                dot = shared.value[BUCKETS] + SCALE * sums / np.maximum(counts, 1)
                columns = [batch.column(0).slice(begin, len(texts)), pa.array(1 / (1 + np.exp(-dot)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        scored, "doc_id long, score double"
    )
