"""Files of token ids that stay compressed while they are read.

Documents are put in order of their ids and cut into shards of a few million tokens. Each
shard is one file: a wavelet matrix of all its tokens, and where each document begins. A
file is mapped into memory and answers which token stands at a place, how often a token
occurs and where, without being unpacked.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telcolake.llm.byte_pairs import REMEMBERED, BytePairs
from telcolake.llm.storage import mapped, saved, work_folder, write_arrays
from telcolake.llm.text_arrays import text_slices
from telcolake.llm.wavelet import WaveletMatrix

#: A shard ends with the document that brings it to so many tokens.
SHARD_TOKENS = 4_000_000
#: Bytes of text that are encoded at once.
TEXT_BYTES = 4 << 20
#: Pieces that the library gets as one text.
PIECES_AT_ONCE = 10_000
#: What a byte of a text is: white space, an ASCII letter, part of a wider character, or anything else.
_OTHER, _BLANK, _LETTER, _WIDE = range(4)
_BLANKS = b" \t\n\v\f\r"
_KINDS = np.array(
    [_WIDE if i > 127 else _BLANK if i in _BLANKS else _LETTER if chr(i).isalpha() else _OTHER for i in range(256)], np.uint8
)
#: UTF-8 of white space beyond ASCII, as numbers.
_WIDE_BLANKS = [int.from_bytes(chr(i).encode()) for i in range(128, 0x3001) if chr(i).isspace()]


class LibraryPairs(BytePairs):
    """Byte-pair encoding by the tokenizers library, which is asked once for each different piece.

    Texts are cut where the vocabulary's pattern always begins a new piece: at white space after
    anything else, and after a letter. Only pieces not met before go to the library, many at once.
    """

    def __reduce__(self) -> tuple:
        return LibraryPairs, (self.vocabulary,)

    @cached_property
    def _library(self) -> Tokenizer:
        library = Tokenizer.from_str(self.vocabulary)
        library.no_truncation()
        library.no_padding()
        return library

    @cached_property
    def _lengths(self) -> np.ndarray:
        """Bytes of every token."""
        return np.array([len(token) for token in self.tokens])

    @cached_property
    def _known(self) -> list[pa.Array]:
        """Pieces and their ids, those used last first."""
        return [pa.array([], pa.binary()), pa.array([], pa.binary())]

    def _library_ids(self, text: bytes) -> np.ndarray:
        return np.array(self._library.encode(text.decode(), add_special_tokens=False).ids, "<u4")

    def _pieces(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Pieces of all texts, and the number of pieces before the end of each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([0, *map(len, texts)])
        kind = _KINDS[data]
        before, after = kind[:-1], kind[1:]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ((after == _BLANK) & (before != _BLANK)) | ((before == _LETTER) & (after != _LETTER) & (after != _WIDE))
        wide = np.flatnonzero(cut[1:-1] & (before == _WIDE)) + 1
        last = [data[np.maximum(wide - i, 0)].astype(np.uint32) for i in (1, 2, 3)]
        two = last[0] | last[1] << 8
        cut[wide[np.isin(two, _WIDE_BLANKS) | np.isin(two | last[2] << 16, _WIDE_BLANKS)]] = False
        for i, text in enumerate(texts):
            if any(name in text for name in self._special):
                cut[ends[i] : ends[i + 1]] = False
        cut[ends] = True
        places = np.flatnonzero(cut).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
        return pieces, np.searchsorted(places, ends)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Ids of pieces; those that begin with white space are encoded as one text."""
        values = pieces.to_pylist()
        apart = np.array([v[0] not in _BLANKS or v[-1] <= 32 or v[-1] > 127 and v.decode()[-1].isspace() for v in values], bool)
        for name in self._special:
            apart |= pc.match_substring(pieces, name).to_numpy(zero_copy_only=False)
        found = np.empty(len(values), object)
        found[apart] = [self._library_ids(values[i]).tobytes() for i in np.flatnonzero(apart)]
        together = np.flatnonzero(~apart)
        for begin in range(0, len(together), PIECES_AT_ONCE):
            part = together[begin : begin + PIECES_AT_ONCE]
            own = [values[i] for i in part]
            ids = self._library_ids(b"".join(own))
            ends = 4 * (np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum([*map(len, own)])) + 1)
            data = ids.tobytes()
            found[part] = [data[a:b] for a, b in pairwise([0, *ends.tolist()])]
        return pa.array(found, pa.binary())

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Ids of different pieces."""
        known, known_ids = self._known
        place = pc.index_in(pieces, known)
        new = place.is_null()
        ids = pc.replace_with_mask(known_ids.take(place), new, self._encode_pieces(pieces.filter(new)))
        unused = np.ones(len(known), bool)
        unused[place.drop_null()] = False
        short = pc.less_equal(pc.binary_length(pieces), 64)
        self._known[:] = (
            pa.concat_arrays([now.filter(short), before.filter(pa.array(unused))])[:REMEMBERED]
            for now, before in ((pieces, known), (ids, known_ids))
        )
        return ids

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of UTF-8 texts, as little-endian unsigned 32-bit integers."""
        pieces, ends = self._pieces(texts)
        if not len(pieces):
            return [b""] * len(texts)
        coded = pieces.dictionary_encode()
        ids = self._ids_of(coded.dictionary).cast(pa.large_binary()).take(coded.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64)[ends].tolist()
        data = memoryview(ids.buffers()[2])
        return [bytes(data[a:b]) for a, b in pairwise(places)]

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        return self.encode_all([text.encode()])[0]


class TokenFile(WaveletMatrix):
    """One shard: its tokens, and the documents that they belong to."""

    def __init__(self, file: str) -> None:
        arrays = mapped(file)
        super().__init__(arrays)
        self.doc_ids, self.ends = arrays["doc_ids"], arrays["ends"]
        self.nameless = int(arrays["nameless"][0])
        """Documents with no id, which come first."""

    def document(self, i: int) -> np.ndarray:
        """Tokens of the document number `i` of the file."""
        return self.get(np.arange(self.ends[i - 1] if i else 0, self.ends[i]))


def _write_shard(folder: str, doc_ids: list[int | None], ids: list[bytes]) -> tuple[str, int]:
    tokens = np.frombuffer(b"".join(ids), "<u4")
    arrays = WaveletMatrix.arrays(tokens) | {
        "doc_ids": np.array([i or 0 for i in doc_ids], np.int64),
        "ends": np.cumsum([len(i) // 4 for i in ids], dtype=np.int64),
        "nameless": np.array([doc_ids.count(None)]),
    }
    file = f"{folder}/{uuid.uuid4().hex}.tokens"  # a repeated task writes files of its own
    write_arrays(file, arrays)
    return file, len(tokens)


def write_tokens(docs: DataFrame, pairs: BytePairs, end: int, folder: str | None = None) -> DataFrame:
    """Encode all texts, each followed by the token `end`, and write them as shards.

    `docs` needs `doc_id` and `text`; other columns are ignored. Null counts as empty: the
    document has the end alone. Documents with a null id come first, and those that share an id
    follow each other in order of their texts. Returns one row per file: `file`, `n_tokens` and
    `start`, the tokens of all files before it. Files go to a new folder below the session's
    checkpoint folder unless `folder` is given. An empty table gives no files.
    """
    spark = docs.sparkSession
    scratch = work_folder(spark)
    folder = folder or f"{scratch}/shards"
    shared = spark.sparkContext.broadcast(pairs)
    last = end.to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, written = TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def flush() -> pa.RecordBatch:
            file, n = _write_shard(folder, doc_ids, ids)
            return pa.RecordBatch.from_pylist([{"task": task, "number": written, "file": file, "n_tokens": n}])

        for batch in batches:
            for begin, texts in text_slices(batch.column(1), lower=False, size=TEXT_BYTES):
                encoded = shared.value.encode_all(texts)
                for doc_id, own in zip(batch.column(0).slice(begin, len(texts)).to_pylist(), encoded, strict=True):
                    doc_ids.append(doc_id)
                    ids.append(own + last)
                    size += len(ids[-1]) // 4
                    if size >= SHARD_TOKENS:
                        yield flush()
                        written += 1
                        doc_ids, ids, size = [], [], 0
        if ids:
            yield flush()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(shards, "task long, number long, file string, n_tokens long")
    files = saved(files, scratch, "files")
    # One small row per file.
    before = F.sum("n_tokens").over(Window.orderBy("task", "number")) - F.col("n_tokens")
    return files.select("file", "n_tokens", before.alias("start"))


def read_tokens(files: DataFrame) -> DataFrame:
    """All documents of the shards that `write_tokens` returned.

    Returns `doc_id`, `start` (tokens of all documents before it) and `ids` (little-endian
    unsigned 32-bit integers, the end included).
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenFile(row["file"])
                ids, ends = memoryview(shard.all().astype("<u4", copy=False)).cast("B"), shard.ends
                begins = np.concatenate(([0], ends[:-1]))
                named = pa.array(shard.doc_ids, mask=np.arange(len(ends)) < shard.nameless)
                for i in range(0, len(ends), 1000):
                    part = slice(i, i + 1000)
                    own = [ids[4 * a : 4 * b] for a, b in zip(begins[part], ends[part], strict=True)]
                    columns = [named[part], pa.array(begins[part] + row["start"]), pa.array(own, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    # A number keeps these few rows in tasks of their own.
    apart = files.select("file", "start").repartition(max(1, files.count()))
    return apart.mapInArrow(documents, "doc_id long, start long, ids binary")
