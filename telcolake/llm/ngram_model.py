"""Scores of texts under a trigram model held in a compact trie.

A level of the trie keeps n-grams sorted by (parent, child). Children lie bit-packed one
after the other, and a monotone sequence of pointers, coded by Elias and Fano, says where
each parent's children begin. A child is found by a successor search among its parent's
children only. The place at which an n-gram is found is its number, and the parent of its
own children in the next level. Words are the first level: the high bits of a word's hash
are its parent, the low bits the child.

Levels are cut into pieces, one file each in the shared folder, which executors map into
memory. Pairs and triples of every count are held. What a history leaves to words not seen
after it goes to the shorter history, as in Witten and Bell's smoothing. Probabilities are
kept as one of 256 values.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake.llm.storage import mapped, saved, work_folder, write_arrays
from telcolake.llm.text_arrays import span_hashes, split_words, text_slices

#: N-grams in one file, about.
PIECE = 2_000_000
CODES = 256
#: Powers of ten that the codes 0 to 255 stand for, from the least likely to certain.
POWERS = np.linspace(-9, 0, CODES)
END = np.uint64(0x5851F42D4C957F2D)
_ALL = ~np.uint64(0)


def _u(x: int | np.ndarray) -> np.uint64 | np.ndarray:
    return x.astype(np.uint64) if isinstance(x, np.ndarray) else np.uint64(x)


def packed(values: np.ndarray, width: int) -> np.ndarray:
    """Values of `width` bits each, one after the other in 64-bit words."""
    out = np.zeros(len(values) * width // 64 + 2, np.uint64)
    for i in range(0, len(values), 1 << 20):
        part = _u(values[i : i + (1 << 20)])
        at = np.arange(i, i + len(part), dtype=np.int64) * width
        word, bit = at >> 6, _u(at & 63)
        # Values don't overlap, so sums of those in one word are the same as their union.
        np.add.at(out, word, part << bit)
        spills = (at & 63) + width > 64
        np.add.at(out, word[spills] + 1, part[spills] >> (np.uint64(64) - bit[spills]))
    return out


def unpacked(words: np.ndarray, width: int, at: np.ndarray) -> np.ndarray:
    """The values number `at` of what `packed` made."""
    bits = at.astype(np.int64) * width
    word, bit = bits >> 6, _u(bits & 63)
    high = words[word + 1] << np.uint64(1) << (np.uint64(63) - bit)
    return (words[word] >> bit | high) & (_ALL >> np.uint64(64 - width) if width else np.uint64(0))


class Monotone:
    """A non-decreasing sequence: low bits packed, high bits as gaps in unary."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str) -> None:
        self.low, self.high, self.rank = (arrays[f"{name}_{part}"] for part in ("low", "high", "rank"))
        self.width = int(arrays[f"{name}_width"][0])

    @staticmethod
    def arrays(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        top = int(values[-1]) if len(values) else 0
        width = max(0, (top // max(len(values), 1)).bit_length() - 1)
        ones = (values >> width) + np.arange(len(values))
        high = np.zeros((int(ones[-1]) if len(ones) else 0) // 64 + 1, np.uint64)
        np.bitwise_or.at(high, ones >> 6, np.uint64(1) << _u(ones & 63))
        rank = np.concatenate(([0], np.cumsum(np.bitwise_count(high), dtype=np.int64)))
        low = packed(values & ((1 << width) - 1), width)
        return {f"{name}_low": low, f"{name}_high": high, f"{name}_rank": rank, f"{name}_width": np.array([width])}

    def get(self, at: np.ndarray) -> np.ndarray:
        """Values by number: find the one bit of that rank in the high part."""
        word = np.searchsorted(self.rank, at, side="right") - 1
        bits, left = self.high[word], at - self.rank[word]
        place = np.zeros(len(at), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
            beyond = left >= ones
            left -= np.where(beyond, ones, 0)
            place += np.where(beyond, half, 0)
            bits = np.where(beyond, bits >> np.uint64(half), bits)
        return ((word * 64 + place - at) << self.width) | unpacked(self.low, self.width, at).astype(np.int64)


def _code(share: np.ndarray) -> np.ndarray:
    """The code of the nearest power of ten."""
    return np.clip(np.rint((np.log10(share) - POWERS[0]) / (POWERS[1] - POWERS[0])), 0, CODES - 1).astype(np.uint8)


@dataclass
class Level:
    """One level of the trie: its pieces' first parents, first numbers and files."""

    child_bits: int
    parents: np.ndarray
    numbers: np.ndarray
    files: list[str]
    size: int
    _open: dict[int, tuple] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def _piece(self, i: int) -> tuple:
        if i not in self._open:
            arrays = mapped(self.files[i])
            self._open[i] = arrays, Monotone(arrays, "pointers")
        return self._open[i]

    def find(self, parent: np.ndarray, child: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number (-1 if absent), value of each (parent, child), and the parent's rest.

        Keys must be sorted by parent.
        """
        number, value, rest = np.full(len(parent), -1), np.zeros(len(parent), np.int64), np.full(len(parent), CODES - 1)
        cuts = np.searchsorted(parent, self.parents[1:]) if len(self.parents) else []
        for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(parent)], strict=True)):
            if a == b or i >= len(self.files):
                continue
            arrays, pointers = self._piece(i)
            within = parent[a:b] - self.parents[i]
            known = np.flatnonzero((within >= 0) & (within < len(arrays["rest"])))
            own, wanted = within[known], child[a:b][known]
            low, end = pointers.get(own), pointers.get(own + 1)
            high = end.copy()
            active = np.flatnonzero(low < high)
            while len(active):
                middle = (low[active] + high[active]) >> 1
                less = unpacked(arrays["children"], self.child_bits, middle).astype(np.int64) < wanted[active]
                low[active] = np.where(less, middle + 1, low[active])
                high[active] = np.where(less, high[active], middle)
                active = active[low[active] < high[active]]
            at = np.flatnonzero(low < end)
            at = at[unpacked(arrays["children"], self.child_bits, low[at]).astype(np.int64) == wanted[at]]
            number[a + known[at]] = low[at] + self.numbers[i]
            value[a + known[at]] = arrays["values"][low[at]]
            rest[a + known] = arrays["rest"][own]
        return number, value, rest


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of some counts in order, and their sums."""
    key, n = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(key)
    key, n = key[order], n[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first], np.add.reduceat(n, first) if len(key) else n


def summed(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """`_merged` of any number of counts, in memory for about twice their distinct keys."""
    held, waiting, size = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0
    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size > max(PIECE, len(held[0])):
            held, waiting, size = _merged([held, *waiting]), [], 0
    return _merged([held, *waiting])


def _write_pieces(child_bits: int, folder: str, shares: bool):
    """Add up the counts (key, n) of each partition and write them as one file.

    A key is the parent, then the child in `child_bits` bits. All children of a parent are
    in the same partition.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, values = summed((batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches)
        if not len(key):
            return
        parent, child = key >> child_bits, key & ((1 << child_bits) - 1)
        own = parent - parent[0]
        held = np.bincount(own + 1)
        rest = np.full(own[-1] + 1, CODES - 1, np.uint8)
        if shares:
            begin = np.flatnonzero(np.diff(own, prepend=-1))
            kinds = held[own[begin] + 1]
            total = np.add.reduceat(values, begin) + kinds
            rest[own[begin]] = _code(kinds / total)
            values = _code(values / np.repeat(total, kinds))
        arrays = {"children": packed(child, child_bits), "values": values, "rest": rest}
        arrays |= Monotone.arrays(np.cumsum(held), "pointers")
        file = f"{folder}/{uuid.uuid4().hex}.npz"  # a repeated task writes a file of its own
        write_arrays(file, arrays)
        columns = [pa.array([int(parent[0])]), pa.array([len(child)]), pa.array([file])]
        yield pa.RecordBatch.from_arrays(columns, ["parent", "n", "file"])

    return write


def _level(counts: DataFrame, parents: int, pieces: int, child_bits: int, folder: str, shares: bool) -> Level:
    """Deal counts out by their parent, of which there are `parents`, and write each part's file.

    Parents are numbered in order of word hashes, so equal ranges of them hold about equally much.
    """
    parent = F.shiftright("key", child_bits).cast("double")
    parts = counts.repartitionById(pieces, F.floor(parent * (pieces / max(1, parents))).cast("int"))
    write = _write_pieces(child_bits, folder, shares)
    # One row for each file.
    rows = sorted(parts.mapInArrow(write, "parent long, n long, file string").collect())
    numbers = np.array([r.n for r in rows], np.int64)
    return Level(child_bits, np.array([r.parent for r in rows], np.int64), np.cumsum(numbers) - numbers, [r.file for r in rows], int(numbers.sum()))


@dataclass
class Tokens:
    """Tokens of some texts: each word, then one end."""

    hashes: np.ndarray
    position: np.ndarray
    """Number of each token within its text."""
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Tokens:
        words = split_words(texts)
        ends = words.first[1:]
        hashes = np.insert(span_hashes(words.data, words.starts, words.ends), ends, END) >> np.uint64(1)
        counts = words.per_text + 1
        position = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
        return cls(hashes.astype(np.int64), position, counts)


@dataclass
class NgramModel:
    tokens: int
    """Tokens in the training texts."""
    kinds: int
    """Distinct ones."""
    hash_bits: int
    levels: list[Level]

    @cached_property
    def kind_bits(self) -> int:
        return self.kinds.bit_length()

    def words(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unknown) and count of each token."""
        kinds, back = np.unique(tokens.hashes, return_inverse=True)
        number, count, _ = self.levels[0].find(kinds >> self.hash_bits, kinds & ((1 << self.hash_bits) - 1))
        return number[back], count[back]

    def longer(self, level: int, parent: np.ndarray, child: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number, value and rest of n-grams, of which parts may be -1 (unknown)."""
        number, value, rest = np.full(len(parent), -1), np.zeros(len(parent), np.int64), np.full(len(parent), CODES - 1)
        known = np.flatnonzero(parent >= 0)
        keys, back = np.unique((parent[known] << self.kind_bits) + child[known] + 1, return_inverse=True)
        found = self.levels[level].find(keys >> self.kind_bits, (keys & ((1 << self.kind_bits) - 1)) - 1)
        for out, part in zip((number, value, rest), found, strict=True):
            out[known] = part[back]
        return number, value, rest


def _shifted(values: np.ndarray, tokens: Tokens, back: int) -> np.ndarray:
    """Values of the token `back` places before each, -1 before the text's start."""
    return np.where(tokens.position >= back, np.roll(values, back), -1)


def _count(docs: DataFrame, keys: Callable[[Tokens], np.ndarray]) -> DataFrame:
    """Counts (key, n) of what `keys` yields for all tokens; a key has a row for each few million tokens."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                waiting.append(keys(Tokens.of(texts)))
                size += len(waiting[-1])
                if size >= PIECE:
                    yield flush()
                    waiting, size = [], 0
        if size:
            yield flush()

    return docs.mapInArrow(counted, "key long, n long")


def learn_ngrams(docs: DataFrame) -> NgramModel:
    """Count words, pairs and triples of all texts, and write the trie.

    `docs` needs `text`; a null text counts as empty. Of an empty table the model knows
    nothing, and every token has the same probability.
    """
    folder = work_folder(docs.sparkSession)
    docs = docs.select(F.col("text").cast("string").alias("text"))
    words = _count(docs, lambda t: t.hashes).groupBy("key").agg(F.sum("n").alias("n"))
    words = saved(words, folder, "words")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # About four words share the high bits of their hash.
    hash_bits = 63 - max(1, kinds.bit_length() - 2)
    first = _level(words, 1 << 63 - hash_bits, kinds // PIECE + 1, hash_bits, f"{folder}/words-level", False)
    model = NgramModel(tokens, kinds, hash_bits, [first])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bits = model.kind_bits

    def pairs(t: Tokens) -> np.ndarray:
        number, _ = shared.value.words(t)
        follows = t.position >= 1
        return (_shifted(number, t, 1)[follows] << bits) + number[follows]

    def triples(t: Tokens) -> np.ndarray:
        number, _ = with_pairs.value.words(t)
        pair, _, _ = with_pairs.value.longer(1, _shifted(number, t, 1), number)
        follows = t.position >= 2
        return (_shifted(pair, t, 1)[follows] << bits) + number[follows]

    for name, keys in (("pairs", pairs), ("triples", triples)):
        if name == "triples":
            with_pairs = docs.sparkSession.sparkContext.broadcast(model)
        parents = kinds if name == "pairs" else model.levels[1].size
        level = _level(_count(docs, keys), parents, tokens // PIECE + 1, bits, f"{folder}/{name}-level", True)
        model = NgramModel(tokens, kinds, hash_bits, [*model.levels, level])
    return model


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Log probability (base 10) of every text, its end included.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns `doc_id`,
    `n_tokens`, `n_known` (tokens that the model has seen), `base_score` (from counts of
    single words, each one higher) and `score`. A null text counts as empty: it has the
    probability of the end alone. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, powers = shared.value, 10**POWERS
        for batch in batches:
            for begin, texts in text_slices(batch.column(1)):
                t = Tokens.of(texts)
                number, count = model.words(t)
                single = (count + 1) / (model.tokens + model.kinds + 1)
                pair, pair_code, pair_rest = model.longer(1, _shifted(number, t, 1), number)
                share = np.where(pair >= 0, powers[pair_code], 0) + powers[pair_rest] * single
                triple, code, rest = model.longer(2, _shifted(pair, t, 1), number)
                share = np.where(triple >= 0, powers[code], 0) + powers[rest] * share
                first = np.cumsum(t.counts) - t.counts
                sums = [np.add.reduceat(x, first) for x in ((count > 0).astype(np.int64), np.log10(single), np.log10(share))]
                columns = [batch.column(0).slice(begin, len(texts)), pa.array(t.counts), *map(pa.array, sums)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        scored, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
