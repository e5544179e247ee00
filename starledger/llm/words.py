"""Splitting the texts of an Arrow batch into words with whole-array steps,
and 64-bit hashes of any of their byte ranges."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def byte_class(outside: bytes) -> np.ndarray:
    """Which of the 256 bytes belong to words, given those that do not."""
    table = np.ones(256, bool)
    table[list(outside)] = False
    return table


SPACES = b" \t\n\x0b\x0c\r"
BETWEEN_SPACES = byte_class(SPACES)
# Digits, small letters and every byte of a character beyond ASCII.
LOWER_WORDS = byte_class(bytes(b for b in range(128) if not (48 <= b < 58 or 97 <= b < 123)))
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts one after the other and the position at which
    each text begins, with the end last. A null counts as empty."""
    array = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = array.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(array) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Byte ranges of all words; ``first[i]`` is the number of words before text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def values(self) -> pa.LargeBinaryArray:
        """The words themselves."""
        lengths = self.ends - self.starts
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.starts] += 1
        np.subtract.at(inside, self.ends, 1)
        kept = self.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])

    def hashes(self) -> np.ndarray:
        return RangeHash(self.data).of(self.starts, self.ends)


def split_words(texts: pa.Array, inside: np.ndarray, lower: bool = False) -> Words:
    """Words are the longest runs of bytes of the class ``inside``; none
    crosses from one text into the next."""
    data, offsets = flat(texts)
    if lower:
        data = LOWER_ASCII[data]
    mask = inside[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    start = mask.copy()
    start[1:] &= ~mask[:-1] | begins[1:-1]
    end = mask
    end[:-1] &= ~mask[1:] | begins[1:-1]
    starts = np.flatnonzero(start)
    return Words(data, starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order says nothing."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the hash base and of its inverse."""
    if len(_POWERS[0]) < count:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(count, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0][:count], _POWERS[1][:count]


class RangeHash:
    """Polynomial hashes of ranges of a sequence: equal ranges have equal
    hashes wherever they stand, in any task."""

    def __init__(self, sequence: np.ndarray):
        up, self.down = powers(len(sequence) + 1)
        self.sums = np.zeros(len(sequence) + 1, np.uint64)
        if sequence.dtype == np.uint8:
            table = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
            np.cumsum(table[sequence] * up[:-1], out=self.sums[1:])
        else:
            np.cumsum((sequence | np.uint64(1)) * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def each(self, length: int) -> np.ndarray:
        """Hashes of all ranges of one length."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length] + np.uint64(length))
