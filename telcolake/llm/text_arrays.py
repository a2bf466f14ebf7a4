"""Words of many texts at once, as numpy arrays.

Texts are taken as UTF-8 bytes with A-Z lower-cased; words are separated by ASCII white
space. Work goes in slices of a few megabytes, so memory does not depend on how many
texts an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 3  # odd, so that powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes of letters once A-Z are lower-cased: a-z and characters beyond ASCII.
NO_LETTER = np.ones(256, bool)
NO_LETTER[0x61:0x7B] = NO_LETTER[0x80:] = False
_powers = np.ones((2, 1), np.uint64)


@dataclass
class Words:
    """Words of `len(first) - 1` texts: text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(texts: pa.Array, lower: bool = True, size: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about `size` bytes, each with the row number of its first text."""
    values = pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()
    begin = length = 0
    for i, value in enumerate(values):
        length += len(value)
        if length >= size or i == len(values) - 1:
            part = values[begin : i + 1]
            yield begin, [v.lower() for v in part] if lower else part
            begin, length = i + 1, 0


def split_words(texts: list[bytes], between: np.ndarray = _SPACE) -> Words:
    """Find the words of all texts; `between` tells which bytes separate words."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = between[data]
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(~before & space)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    first = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    return Words(data, starts, ends, first)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        factors = np.empty((2, n), np.uint64)
        factors[0], factors[1] = np.uint64(_BASE), np.uint64(_INVERSE)
        factors[:, 0] = 1
        _powers = np.multiply.accumulate(factors, axis=1)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans that depend on their content alone."""
    powers = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[0, : len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers[1, starts])
