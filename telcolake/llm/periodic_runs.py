"""Stretches of a text in which the same words come round again and again.

Every such run is made of copies of a Lyndon word: one that is smaller than all its own
endings, for words ordered one way or the other. The first phase of Baier's suffix sorter
groups the places of a text by the longest Lyndon word that begins there. Equal groups one
such length apart are copies side by side, and comparing the words around them extends the
copies to the whole run.

Any three words in a row within a run occur in the text at least three times. Only stretches of
such triples are sorted, which leaves little of ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake.llm.text_arrays import mixed, span_hashes, split_words, text_slices

#: A run repeats its period so often, and has at least so many words.
LEAST_COPIES = 4
LEAST_WORDS = 6
_TRIPLE = 3


def lyndon_groups(values: list[int]) -> tuple[list[int], list[int]]:
    """For each place a group, and the length of the longest Lyndon word that begins there.

    Places are in one group if these words are equal. Groups are taken from the highest
    down. Each member appends its word to that of the nearest place before it whose
    group is lower; places that get the same number of copies move to a new group just above
    their old one.
    """
    kinds = {v: g for g, v in enumerate(sorted(set(values)))}
    group = [kinds[v] for v in values]
    members: list[list[int]] = [[] for _ in kinds]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * len(kinds)
    below, above = list(range(-1, len(kinds) - 1)), [*range(1, len(kinds)), -1]
    # A way to the nearest place to the left, or here, whose group isn't taken yet; -1 is the start.
    left = [*range(len(values)), -1]
    at = len(kinds) - 1
    while at >= 0:
        own = [i for i in members[at] if group[i] == at]
        for i in own:
            left[i] = i - 1
        copies: dict[int, int] = {}
        for j in own:
            while left[j] != j:
                left[j] = left[left[j]]
                j = left[j]
            if j >= 0:
                copies[j] = copies.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, n in copies.items():
            moved.setdefault((n, group[j]), []).append(j)
        # Most copies first, so that fewer copies come to stand below them.
        for n, old in sorted(moved, reverse=True):
            new, upper = len(length), above[old]
            length.append(length[old] + n * length[at])
            members.append(moved[n, old])
            for j in members[new]:
                group[j] = new
            below.append(old)
            above.append(upper)
            above[old] = new
            below[upper] = new
        at = below[at]
    return group, [length[g] for g in group]


def periodic_runs(values: list[int]) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of a sequence, by start and then period."""
    found, n = set(), len(values)
    for ordered in (values, [-v for v in values]):
        group, length = lyndon_groups(ordered)
        for i, p in enumerate(length):
            if i + p >= n or group[i + p] != group[i] or (i >= p and group[i - p] == group[i]):
                continue  # no copies side by side, or not the first of them
            start, end = i, i + 2 * p
            while end < n and group[end] == group[i]:
                end += p
            if end - start < (LEAST_COPIES - 1) * p:
                continue
            while start and values[start - 1] == values[start - 1 + p]:
                start -= 1
            while end < n and values[end] == values[end - p]:
                end += 1
            if end - start >= max(LEAST_WORDS, LEAST_COPIES * p):
                found.add((start, end - start, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeating_stretches(texts: list[bytes]) -> list[list[tuple[int, int]]]:
    """For each text the stretches of words (begin, end) that can hold runs."""
    words = split_words(texts)
    hashes = span_hashes(words.data, words.starts, words.ends)
    stretches: list[list[tuple[int, int]]] = [[] for _ in texts]
    n = len(hashes) - _TRIPLE + 1
    if n < 1:
        return stretches
    text_of = np.repeat(np.arange(len(texts), dtype=np.uint64), words.per_text)
    key = text_of[:n] * np.uint64(3)
    for j in range(_TRIPLE):
        key = mixed(key + hashes[j : n + j])
    # Triples that share a slot count together, which can only lengthen a stretch.
    slot = (key & np.uint64((1 << max(10, (2 * n).bit_length())) - 1)).astype(np.int64)
    often = (np.bincount(slot)[slot] >= LEAST_COPIES - 1) & (text_of[:n] == text_of[_TRIPLE - 1 :])
    edge = np.flatnonzero(np.diff(np.concatenate(([False], often, [False])).astype(np.int8)))
    begins, ends = edge[::2], edge[1::2] + _TRIPLE - 1
    # Stretches of two texts can touch, but no triple spans both.
    enough = ends - begins >= LEAST_WORDS
    for begin, end in zip(begins[enough].tolist(), ends[enough].tolist(), strict=True):
        i = int(text_of[begin])
        stretches[i].append((begin - int(words.first[i]), end - int(words.first[i])))
    return stretches


def _runs_of(words: list[bytes], stretches: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    found = []
    for begin, end in stretches:
        numbers: dict[bytes, int] = {}
        values = [numbers.setdefault(word, len(numbers)) for word in words[begin:end]]
        found += [(begin + start, length, period) for start, length, period in periodic_runs(values)]
    return found


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats."""
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of all texts, and the texts with one period of each.

    `docs` needs `doc_id` and `text`; other columns are ignored. Words stand between ASCII white
    space and are numbered from 0. A run is a stretch of words in which each equals the
    one a period before; the period is the smallest for which that holds. It has at least four
    periods and six words, and no word beside it continues it. Returns `doc_id`, `n_words`, `runs`
    (`start`, `length`, `period`, by start and then period) and `collapsed`: the words outside
    all runs and the first period of each run, unless another run repeats them, joined by single
    blanks. A null text counts as empty and has no runs. An empty table gives an empty result.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
        for batch in batches:
            for begin, texts in text_slices(batch.column(1), lower=False):
                counts, runs, collapsed = [], [], []
                for text, stretches in zip(texts, _repeating_stretches(texts), strict=True):
                    words = text.split()
                    own = _runs_of(words, stretches) if stretches else []
                    counts.append(len(words))
                    runs.append([{"start": a, "length": n, "period": p} for a, n, p in own])
                    collapsed.append(_collapsed(words, own) if own else b" ".join(words))
                columns = [
                    batch.column(0).slice(begin, len(texts)),
                    pa.array(counts, pa.int64()),
                    pa.array(runs, kind),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(found, schema)
