"""Byte-pair encoding of whole texts, and decoding.

A piece of text is encoded without running its merges: the longest token at each place is
taken, found by an Aho-Corasick automaton's trie, if it may follow the token before it;
otherwise shorter tokens are tried, and then the token before is given up. Two tokens may
follow each other when merging their joined bytes yields just these two, which is looked
up in a table that fills as pairs appear. Decoding copies each token's bytes from one
blob by an offset table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from telcolake.llm.text_arrays import text_slices

#: How byte-level vocabularies split text before they merge bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words, and pairs of tokens, that one process remembers.
REMEMBERED = 800_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Results of a function by its argument, forgotten when they become many."""

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key: str | bytes) -> bytes:
        value = self.function(key)
        if len(key) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class BytePairs:
    """Encoder and decoder for a byte-level vocabulary in the `tokenizers` JSON format."""

    def __init__(self, vocabulary: str) -> None:
        self.vocabulary = vocabulary

    def __reduce__(self) -> tuple:
        return BytePairs, (self.vocabulary,)

    @cached_property
    def _model(self) -> dict:
        return json.loads(self.vocabulary)

    @cached_property
    def tokens(self) -> list[bytes]:
        """Bytes of every token by id."""
        letters = byte_letters()
        found = {i: bytes(letters[c] for c in t) for t, i in self._model["model"]["vocab"].items()}
        found |= {t["id"]: t["content"].encode() for t in self._model["added_tokens"]}
        return [found.get(i, b"") for i in range(max(found) + 1)]

    @cached_property
    def _special(self) -> dict[bytes, int]:
        return {t["content"].encode(): t["id"] for t in self._model["added_tokens"]}

    @cached_property
    def _ids(self) -> dict[bytes, int]:
        return {t: i for i, t in enumerate(self.tokens) if t and t not in self._special}

    @cached_property
    def _id_bytes(self) -> dict[bytes, bytes]:
        return {t: i.to_bytes(4, "little") for t, i in self._ids.items()}

    @cached_property
    def _ranks(self) -> dict[tuple[bytes, bytes], int]:
        letters = byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in self._model["model"]["merges"]]
        return {tuple(bytes(letters[c] for c in part) for part in m): i for i, m in enumerate(merges)}

    @cached_property
    def _trie(self) -> ahocorasick.Automaton:
        trie = ahocorasick.Automaton()
        for token in self._ids:
            trie.add_word(token.decode("latin-1"), len(token))
        return trie

    @cached_property
    def _split(self) -> regex.Pattern:
        return regex.compile(PIECES)

    @cached_property
    def _special_split(self) -> regex.Pattern | None:
        words = sorted((t.decode() for t in self._special), key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, words)) + ")") if words else None

    @cached_property
    def _pairs(self) -> dict[tuple[bytes, bytes], bool]:
        return {}

    @cached_property
    def _first(self) -> Remembered:
        return Remembered(self._encode_part)

    @cached_property
    def _later(self) -> Remembered:
        return Remembered(lambda word: self._encode_part(" " + word))

    def merged(self, piece: bytes) -> list[bytes]:
        """Tokens of a short piece by its merges, one by one."""
        parts = [bytes([b]) for b in piece]
        while len(parts) > 1:
            ranked = [(self._ranks.get(p, len(self._ranks)), i) for i, p in enumerate(zip(parts, parts[1:], strict=False))]
            rank, i = min(ranked)
            if rank == len(self._ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            known = self._pairs[left, right] = self.merged(left + right) == [left, right]
        return known

    @cached_property
    def _shorter(self) -> Remembered:
        """The longest token that begins some bytes, these bytes apart; empty if none does."""

        def begin(part: bytes) -> bytes:
            n = len(part) - 1
            while n > 0 and part[:n] not in self._ids:
                n -= 1
            return part[:n]

        return Remembered(begin)

    def piece_tokens(self, piece: bytes) -> list[bytes]:
        """Tokens of one piece, found from the longest matches."""
        if piece in self._ids:
            return [piece]
        ids, pairs, shorter, longest = self._ids, self._pairs, self._shorter, self._trie.longest_prefix
        letters = piece.decode("latin-1")
        found: list[bytes] = []
        dead: set[int] = set()  # places from which the rest can't be encoded
        last, at = b"", 0
        token = piece[: longest(letters)]
        while True:
            if token not in ids:  # the trie's match may end within a token
                token = shorter[token]
            end = at + len(token)
            if end not in dead and (not last or pairs.get((last, token)) or self._may_follow(last, token)):
                found.append(token)
                if end == len(piece):
                    return found
                last, at = token, end
                token = piece[end : end + longest(letters[end : end + 256])]
                continue
            token = shorter[token]
            while not token:
                dead.add(at)
                given_up = found.pop()
                at -= len(given_up)
                last = found[-1] if found else b""
                token = shorter[given_up]

    def _encode_part(self, text: str) -> bytes:
        pieces = [text] if text.removeprefix(" ").isalpha() else self._split.findall(text)
        return b"".join([self._id_bytes[t] for p in pieces for t in self.piece_tokens(p.encode())])

    def _encode_lines(self, text: str) -> Iterator[bytes]:
        """Encode text in which single blanks or line ends stand between words.

        The blank before a word belongs to the word's first piece, so words can be looked
        up one by one; whatever has other white space is split by the pattern.
        """
        lines = text.split("\n")
        split = [line.split(" ") for line in lines]
        if not all(words == line.split() for words, line in zip(split, lines, strict=True)):
            yield self._encode_part(text)
            return
        for i, words in enumerate(split):
            if i:
                yield self._first["\n"]
            yield self._first[words[0]]
            yield from map(self._later.__getitem__, words[1:])

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        parts = self._special_split.split(text) if self._special_split else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self._special[part.encode()].to_bytes(4, "little"))
            elif part:
                out += self._encode_lines(part)
        return b"".join(out)

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each of some UTF-8 texts."""
        return [self.encode(text.decode()) for text in texts]

    @cached_property
    def _offsets(self) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum([0, *map(len, self.tokens)])
        return np.frombuffer(b"".join(self.tokens), np.uint8), ends

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of token ids; bytes that are no UTF-8 become replacement characters."""
        blob, offsets = self._offsets
        ids = np.frombuffer(ids, "<u4")
        lengths = offsets[ids + 1] - offsets[ids]
        shift = np.repeat(offsets[ids] - np.cumsum(lengths) + lengths, lengths)
        return blob[np.arange(len(shift)) + shift].tobytes().decode("utf-8", "replace").encode()


def read_vocabulary(spark: SparkSession, path: str) -> BytePairs:
    """Load a vocabulary file of a few megabytes, from any storage or the driver's disk."""
    if "://" in path:
        return BytePairs(spark.read.text(path, wholetext=True).first()[0])
    with open(path, encoding="utf-8") as file:
        return BytePairs(file.read())


def encode_documents(docs: DataFrame, pairs: BytePairs) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns `doc_id`,
    `ids` (little-endian unsigned 32-bit integers, one after the other) and `decoded`.
    Null counts as empty and has no ids. Names of special tokens in a text become these
    tokens. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(1), lower=False):
                ids = [shared.value.encode(t.decode()) for t in texts]
                decoded = pa.array([shared.value.decode(i) for i in ids], pa.binary()).cast(pa.string())
                columns = [batch.column(0).slice(begin, len(texts)), pa.array(ids, pa.binary()), decoded]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        encoded, "doc_id long, ids binary, decoded string"
    )
