"""Words of many texts at once, as numpy arrays.

A block of texts is one byte array in which every text is followed by a line
feed, so no word crosses from one text into the next.  Words are byte ranges
of it, and a run of words is hashed from prefix sums, which makes the cost of
all windows of a text linear in its length whatever the window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A block holds this many bytes of text, or one longer text.
BLOCK_BYTES = 4 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes that are part of a word: all but white space, or (for matching passages)
# digits, letters and everything outside ASCII.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit integers one to one, differently for each ``salt``."""
    x = x + np.uint64((salt * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for step in (_STEP, _STEP_INVERSE):
        powers = np.full(size, step, dtype=np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


@dataclass
class Words:
    """Words of a block of texts: word ``i`` is ``data[starts[i]:ends[i]]`` and
    text ``t`` has the words ``first[t]`` up to ``first[t + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, from eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
        length = self.ends - self.starts
        out = mix(eight[self.starts] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64)
        more, at = np.flatnonzero(length > 8), 8
        while len(more):
            left = np.minimum(length[more] - at, 8)
            out[more] = mix(out[more] ^ (eight[self.starts[more] + at] & _KEEP[left]))
            at += 8
            more = more[length[more] > at]
        return mix(out)


@dataclass
class Runs:
    """Hashes of any run of consecutive words."""

    sums: np.ndarray
    back: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Runs:
        size = 1 << max(16, int(len(hashes) + 1).bit_length())
        powers, back = _powers(size)
        sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
        return cls(sums, back)

    def __call__(self, begin: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
        """The hash of words ``begin`` up to ``end``, elementwise."""
        return mix((self.sums[end] - self.sums[begin]) * self.back[begin], salt)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches where their texts reach ``limit`` bytes."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(size), 0
        while begin < len(size):
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts``, each followed by a line feed, and where each
    begins; a null text counts as an empty one."""
    joined = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()),
                                         pa.scalar("\n", pa.large_string()),
                                         pa.scalar("", pa.large_string()))
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[joined.offset:][: len(joined) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[bounds[0]: bounds[-1]] if len(joined) else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def split(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = NOT_SPACE) -> Words:
    """The words of a block: longest runs of bytes that ``in_word`` allows."""
    inside = in_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def windows(first: np.ndarray, size: int) -> np.ndarray:
    """The first word of every run of ``size`` words within one text."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.flatnonzero(np.arange(size, len(ends) + size) <= ends)
