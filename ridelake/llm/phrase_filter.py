"""Exact counters of word n-grams that take a few bytes each.

An n-gram of word numbers is packed into one integer, whose bits are then
scrambled reversibly.  The upper bits of the result, its quotient, are evenly
spread, so sorted entries need not store them: the number of entries per
quotient says it all.  What is stored is the whole remainder and the count; no
two n-grams are ever taken for each other.  Sorted filters of different blocks
of text merge like sorted lists.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ridelake.llm.text import mixed

_U64 = np.uint64
# Odd, so that multiplying by them can be undone.
_FACTORS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def to_planes(values: np.ndarray) -> bytes:
    """Non-negative integers as bytes, all lowest bytes first; that needs no more bytes than the largest, and compresses."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return bytes([width]) + np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def from_planes(data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers of :func:`to_planes`."""
    values = np.zeros((count, 8), np.uint8)
    values[:, :data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], count).T
    return values.view("<u8").ravel()


def _scrambled(values: np.ndarray, width: int) -> np.ndarray:
    """A permutation of the integers of ``width`` bits."""
    mask, half = _U64((1 << width) - 1), _U64((width + 1) // 2)
    for factor in _FACTORS:
        values = (values * _U64(factor)) & mask
        values = values ^ (values >> half)
    return values


def _unscrambled(values: np.ndarray, width: int) -> np.ndarray:
    mask, half = _U64((1 << width) - 1), _U64((width + 1) // 2)
    for factor in reversed(_FACTORS):
        values = values ^ (values >> half)
        values = (values * _U64(pow(factor, -1, 1 << 64))) & mask
    return values


def as_one(limbs: list[np.ndarray]) -> np.ndarray:
    """One value per n-gram, to compare n-grams with each other."""
    if len(limbs) == 1:
        return limbs[0]
    return np.stack(limbs, axis=1).view([(str(at), _U64) for at in range(len(limbs))]).ravel()


@dataclass(frozen=True)
class Packing:
    """How n-grams of ``length`` words, each a number of ``word_bits`` bits, lie in 64-bit limbs."""

    length: int
    word_bits: int

    @property
    def words(self) -> list[range]:
        """The words in each limb."""
        each = 64 // self.word_bits
        return [range(at, min(at + each, self.length)) for at in range(0, self.length, each)]

    @property
    def width(self) -> int:
        """The bits of the first limb."""
        return self.word_bits * len(self.words[0])

    def _blur(self, limbs: list[np.ndarray]) -> np.ndarray:
        """Bits of all limbs but the first, to be mixed into it."""
        blur = np.zeros(len(limbs[0]), _U64)
        for limb in limbs[1:]:
            blur = mixed(blur + limb + _U64(1))
        return blur & _U64((1 << self.width) - 1)

    def pack(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        """Scrambled limbs from one column of word numbers per word of the n-gram."""
        limbs = []
        for words in self.words:
            limb = np.zeros(len(columns[0]), _U64)
            for word in words:
                limb = (limb << _U64(self.word_bits % 64)) | columns[word].astype(_U64)
            limbs.append(limb)
        return [_scrambled(limbs[0] ^ self._blur(limbs), self.width), *limbs[1:]]

    def unpack(self, limbs: list[np.ndarray]) -> list[np.ndarray]:
        """The columns that :func:`pack` was given."""
        limbs = [_unscrambled(limbs[0], self.width) ^ self._blur(limbs), *limbs[1:]]
        mask = _U64((1 << self.word_bits) - 1)
        return [(limb >> _U64(self.word_bits * (words[-1] - word))) & mask
                for limb, words in zip(limbs, self.words) for word in words]


@dataclass(frozen=True)
class PhraseFilter:
    """Distinct n-grams in the order of their scrambled limbs, and how often each occurs."""

    packing: Packing
    limbs: list[np.ndarray]
    counts: np.ndarray

    @classmethod
    def of(cls, packing: Packing, limbs: list[np.ndarray], counts: np.ndarray | None = None) -> PhraseFilter:
        """Count n-grams, or add up earlier counts of them."""
        if counts is None and len(limbs) == 1:
            limbs = [np.sort(limbs[0])]
        else:
            # Lists that were merged from sorted ones are sorted in little more than one pass.
            order = np.lexsort(limbs[::-1]) if len(limbs) > 1 else np.argsort(limbs[0], kind="stable")
            limbs = [limb[order] for limb in limbs]
            counts = counts[order] if counts is not None else None
        new = np.ones(len(limbs[0]), bool)
        new[1:] = np.logical_or.reduce([limb[1:] != limb[:-1] for limb in limbs])
        starts = np.flatnonzero(new)
        if counts is None:
            counts = np.diff(starts, append=len(new))
        elif len(starts):
            counts = np.add.reduceat(counts, starts)
        return cls(packing, [limb[starts] for limb in limbs], counts.astype(np.int64))

    @classmethod
    def merged(cls, filters: list[PhraseFilter]) -> PhraseFilter:
        """One filter with the counts of all; there must be one at least."""
        limbs = [np.concatenate(parts) for parts in zip(*(f.limbs for f in filters))]
        return cls.of(filters[0].packing, limbs, np.concatenate([f.counts for f in filters]))

    def common(self, minimum: int) -> PhraseFilter:
        """Only the n-grams that occur at least ``minimum`` times."""
        kept = self.counts >= minimum
        return PhraseFilter(self.packing, [limb[kept] for limb in self.limbs], self.counts[kept])

    def segments(self, bits: int) -> list[tuple[int, PhraseFilter]]:
        """The filter cut by the upper ``bits`` of the first limb, without empty parts."""
        segment = self.limbs[0] >> _U64(self.packing.width - bits) if bits else np.zeros(len(self.counts), _U64)
        starts = np.flatnonzero(np.diff(segment, prepend=segment[:1] + _U64(1)))
        return [(int(segment[a]), PhraseFilter(self.packing, [limb[a:b] for limb in self.limbs], self.counts[a:b]))
                for a, b in zip(starts, [*starts[1:], len(segment)])]

    def _quotient_bits(self, bits: int) -> int:
        return min(self.packing.width - bits, len(self.counts).bit_length())

    def to_bytes(self, bits: int) -> list[bytes]:
        """A segment's entries per quotient, remainders, further limbs and counts; see :func:`segments`."""
        quotient_bits = self._quotient_bits(bits)
        rest = self.packing.width - bits - quotient_bits
        quotients = (self.limbs[0] >> _U64(rest)) & _U64((1 << quotient_bits) - 1) if rest < 64 else self.limbs[0] * _U64(0)
        runs = np.bincount(quotients.astype(np.int64), minlength=1 << quotient_bits)
        remainders = self.limbs[0] & _U64((1 << rest) - 1)
        return [to_planes(column) for column in (runs, remainders, *self.limbs[1:], self.counts)]

    @classmethod
    def from_bytes(cls, packing: Packing, bits: int, segment: int, entries: int, data: list[bytes]) -> PhraseFilter:
        """The segment that :func:`to_bytes` wrote."""
        empty = cls(packing, [], np.zeros(entries, np.int64))
        quotient_bits = empty._quotient_bits(bits)
        rest = packing.width - bits - quotient_bits
        runs = from_planes(data[0], 1 << quotient_bits)
        remainders, *others, counts = (from_planes(column, entries) for column in data[1:])
        quotients = np.repeat(np.arange(1 << quotient_bits, dtype=_U64), runs.astype(np.int64))
        upper = (segment << quotient_bits) | quotients if rest < 64 else quotients
        first = (np.asarray(upper, _U64) << _U64(rest % 64)) | remainders
        return cls(packing, [first, *others], counts.astype(np.int64))
