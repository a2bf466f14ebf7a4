"""A sequence of numbers as a wavelet matrix: one plane of bits for each place of their codes.

Numbers get prefix codes, short ones for frequent numbers, so the planes together hold about
as many bits as the sequence's entropy. Plane i has bit i of the codes that are longer than i.
The order in a plane follows from the plane before: codes with a 0 there, then those with a
1. Codes are dealt out so that those ending at a plane stand last in the next one's order, where
they are cut off. Counts of ones before every block of 512 bits answer how many ones lie before
a place; all lookups are built from that.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

BLOCK = 512
#: Numbers that are sorted at once; a multiple of BLOCK.
PART = 1 << 17
_WORDS = np.arange(BLOCK // 64)
_ALL = ~np.uint64(0)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Lengths of the best prefix codes for values of these counts; a single value gets one bit."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weight, parent = counts[order].tolist(), [0] * (2 * n - 1)
    leaf, joined = 0, n
    for node in range(n, 2 * n - 1):
        total = 0
        for _ in range(2):
            if joined >= node or (leaf < n and weight[leaf] <= weight[joined]):
                least, leaf = leaf, leaf + 1
            else:
                least, joined = joined, joined + 1
            total += weight[least]
            parent[least] = node
        weight.append(total)
    depth = [0] * (2 * n - 1)
    for node in range(2 * n - 3, -1, -1):
        depth[node] = depth[parent[node]] + 1
    lengths = np.empty(n, np.int64)
    lengths[order] = depth[:n]
    return lengths


def _codes(lengths: np.ndarray) -> np.ndarray:
    """Codes, first bit lowest, for ascending lengths."""
    codes, free, taken = np.empty(len(lengths), np.int64), np.zeros(1, np.int64), 0
    for level, ending in enumerate(np.bincount(lengths)[1:].tolist()):
        free = np.concatenate((free, free | 1 << level))
        codes[taken : taken + ending] = free[len(free) - ending :]
        free, taken = free[: len(free) - ending], taken + ending
    return codes


class WaveletMatrix:
    """Lookups in the arrays that `arrays` made."""

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self.bits, self.ones, self.symbols, self.counts = (arrays[k] for k in ("bits", "ones", "symbols", "counts"))
        self.lengths = arrays["lengths"].astype(np.int64)

    @staticmethod
    def arrays(values: np.ndarray) -> dict[str, np.ndarray]:
        """Planes and codes of a sequence of numbers from 0 to a few millions, such as token ids."""
        counts = np.bincount(values)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        lengths = code_lengths(counts)
        order = np.argsort(lengths, kind="stable")
        symbols, counts, lengths = symbols[order], counts[order], lengths[order]
        depth = int(lengths[-1]) if len(lengths) else 0
        code_of = np.zeros(int(symbols.max(initial=0)) + 1, np.uint32 if depth <= 32 else np.uint64)
        code_of[symbols] = _codes(lengths)
        code, longer, planes = code_of[values], len(values), []
        other, own = np.empty_like(code), code_of[symbols]
        for level, ending in enumerate(np.bincount(lengths, counts, depth + 1)[1:].astype(np.int64).tolist()):
            places = [0, int(counts[(lengths > level) & (own >> level & 1 == 0)].sum())]
            # Short parts reuse the same memory, where whole planes would ask for new memory each time.
            for begin in range(0, longer, PART):
                part = code[begin : min(begin + PART, longer)]
                bit = (part & 1).view(np.uint8)[:: part.itemsize].view(bool)
                planes.append(np.packbits(np.pad(bit, (0, -len(bit) % BLOCK)), bitorder="little"))
                part >>= 1
                for side, chosen in enumerate((part[~bit], part[bit])):
                    other[places[side] : places[side] + len(chosen)] = chosen
                    places[side] += len(chosen)
            longer -= ending
            code, other = other, code
        bits = np.concatenate([*planes, np.zeros(BLOCK // 8, np.uint8)]).view(np.uint64)
        ones = np.cumsum(np.bitwise_count(bits).reshape(-1, len(_WORDS)).sum(axis=1), dtype=np.int64)
        return {
            "bits": bits,
            "ones": np.concatenate(([0], ones[:-1])).astype(np.uint32),
            "symbols": symbols.astype(np.uint32),
            "counts": counts.astype(np.uint32),
            "lengths": lengths.astype(np.uint8),
        }

    @cached_property
    def _codes(self) -> np.ndarray:
        return _codes(self.lengths)

    @cached_property
    def _leaves(self) -> np.ndarray:
        """The first symbol of each code length, and the number of symbols."""
        return np.searchsorted(self.lengths, np.arange(self.depth + 2))

    @cached_property
    def depth(self) -> int:
        return int(self.lengths[-1]) if len(self.lengths) else 0

    @cached_property
    def sizes(self) -> np.ndarray:
        """Bits of each plane, and a 0 at the end."""
        ending = np.bincount(self.lengths, self.counts, self.depth + 1).astype(np.int64)
        return ending[::-1].cumsum()[::-1][1:].tolist() + [0]

    @cached_property
    def _begins(self) -> np.ndarray:
        """Place of each plane's first bit."""
        return np.cumsum([0] + [size + -size % BLOCK for size in self.sizes])

    @cached_property
    def _zeros(self) -> list[int]:
        return [n - int(self._rank(level, np.array([n]))[0]) for level, n in enumerate(self.sizes[:-1])]

    def __len__(self) -> int:
        return self.sizes[0]

    def _ones_before(self, place: np.ndarray) -> np.ndarray:
        block = place // BLOCK
        inside = np.clip((place % BLOCK)[:, None] - 64 * _WORDS, 0, 64).astype(np.uint64)
        mask = np.where(inside == 64, _ALL, (np.uint64(1) << (inside & np.uint64(63))) - np.uint64(1))
        words = self.bits[block[:, None] * len(_WORDS) + _WORDS]
        return self.ones[block].astype(np.int64) + np.bitwise_count(words & mask).sum(axis=1, dtype=np.int64)

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each of its places."""
        begin = self._begins[level]
        return self._ones_before(at + begin) - self._ones_before(np.array([begin]))

    def _select(self, level: int, bit: int, number: np.ndarray) -> np.ndarray:
        """Place of the bit that has `number` equal bits before it."""
        low, high = np.zeros(len(number), np.int64), np.full(len(number), self.sizes[level])
        while (low < high).any():
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            enough = (ones if bit else middle + 1 - ones) > number
            low, high = np.where(enough | (low >= high), low, middle + 1), np.where(enough, middle, high)
        return low

    def get(self, at: np.ndarray) -> np.ndarray:
        """The numbers at some places."""
        at, out = at.astype(np.int64), np.zeros(len(at), np.uint32)
        left = np.arange(len(at))
        for level in range(self.depth):
            ones = self._rank(level, at)
            bit = self._rank(level, at + 1) > ones
            at = np.where(bit, self._zeros[level] + ones, at - ones)
            ends = at >= self.sizes[level + 1]
            first, last = self._leaves[level + 1 : level + 3]
            tail = self.sizes[level + 1] + np.cumsum(self.counts[first:last], dtype=np.int64)
            out[left[ends]] = self.symbols[first + np.searchsorted(tail, at[ends], side="right")]
            at, left = at[~ends], left[~ends]
        return out

    def _place(self, value: int) -> int | None:
        """Number of a value's code; None if the sequence lacks the value."""
        found = np.flatnonzero(self.symbols == value)
        return int(found[0]) if len(found) else None

    def count(self, value: int, begin: int, end: int) -> int:
        """How often a value stands from place `begin` to before `end`."""
        i = self._place(value)
        if i is None:
            return 0
        span = np.array([begin, end])
        for level in range(self.lengths[i]):
            ones = self._rank(level, span)
            span = self._zeros[level] + ones if self._codes[i] >> level & 1 else span - ones
        return int(span[1] - span[0])

    def places(self, value: int) -> np.ndarray:
        """All places of a value, ascending."""
        i = self._place(value)
        if i is None:
            return np.zeros(0, np.int64)
        length = int(self.lengths[i])
        begin = self.sizes[length] + int(self.counts[self._leaves[length] : i].sum())
        at = begin + np.arange(self.counts[i])
        for level in range(length - 1, -1, -1):
            bit = int(self._codes[i] >> level & 1)
            at = self._select(level, bit, at - bit * self._zeros[level])
        return at

    def all(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane to the first."""
        values, other = (np.empty(len(self) if self.depth else 0, np.uint32) for _ in range(2))
        for level in range(self.depth - 1, -1, -1):
            first, last = self._leaves[level + 1 : level + 3]
            size, below, begin = self.sizes[level], self.sizes[level + 1], self._begins[level]
            values[below:size] = np.repeat(self.symbols[first:last], self.counts[first:last])
            plane = self.bits[begin // 64 : (begin + size) // 64 + 1].view(np.uint8)
            places = [0, self._zeros[level]]
            for at in range(0, size, PART):
                part = other[at : min(at + PART, size)]
                bit = np.unpackbits(plane[at // 8 : (at + PART) // 8], count=len(part), bitorder="little").view(bool)
                for side, chosen in enumerate((~bit, bit)):
                    n = np.count_nonzero(chosen)
                    part[chosen] = values[places[side] : places[side] + n]
                    places[side] += n
            values, other = other, values
        return values
