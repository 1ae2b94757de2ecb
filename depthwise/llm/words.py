"""Words of many texts as 64-bit hashes, computed for a whole Arrow column at once.

A text column in Arrow is one buffer of UTF-8 bytes and a list of offsets. Finding words and hashing them
with array operations over that buffer costs a few nanoseconds a byte, where a loop over Python strings
costs more than a hundred.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 16

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 & ~0x7 | 0x5)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: every input bit reaches every output bit, and no two inputs meet."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        steps = np.full(size, _MULTIPLIER, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _INVERSE
        _inverse_powers = np.multiply.accumulate(steps)
    return _powers, _inverse_powers


@dataclass(frozen=True)
class WordClass:
    """Which bytes belong to words, with A-Z read as a-z. Bytes of non-ASCII characters always do."""

    member: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ascii_members: bytes) -> WordClass:
        member = np.zeros(256, dtype=bool)
        member[list(ascii_members)] = True
        member[128:] = True
        values = _BYTE_VALUES.copy()
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        return cls(member, values)


#: Everything between white space (space, tab, line feed, vertical tab, form feed, carriage return).
SPACED = WordClass.of(bytes(b for b in range(128) if b != 0x20 and not 0x09 <= b <= 0x0D))
#: Runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = WordClass.of(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its values; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each stretch of equal neighbours."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin = np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)
    return begin, np.append(begin[1:], len(values))


def slices(offsets: np.ndarray, most: int = SLICE_BYTES, texts: int = SLICE_TEXTS) -> Iterator[tuple[int, int]]:
    """Ranges of at most `texts` values of about `most` bytes together; one value is never divided."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), first + texts, len(offsets) - 1)
        yield first, last
        first = last


class Words:
    """The words of several texts: first and last byte of each, and hashes of any stretch of bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, words: WordClass):
        low = int(offsets[0])
        data, offsets = data[low : int(offsets[-1])], offsets - low
        n = len(data)
        member = np.zeros(n + 2, dtype=bool)
        member[1:-1] = words.member[data]
        starts = member[1:] & ~member[:-1]
        ends = member[:-1] & ~member[1:]
        borders = offsets[1:-1]
        joined = borders[member[borders] & member[borders + 1]]
        starts[joined] = True
        ends[joined] = True
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends)
        #: For each text the position of its first word, and the number of all words.
        self.first = np.searchsorted(self.starts, offsets)
        powers, self._inverses = _powers_up_to(n + 1)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(words.values[data] * powers[:n], out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = (ends - starts).astype(np.uint64)
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts] + length * _MULTIPLIER)


def hashed_words(data: np.ndarray, offsets: np.ndarray, words: WordClass) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and for each text the position of its first word (n + 1 positions)."""
    found = Words(data, offsets, words)
    return found.hash(found.starts, found.ends), found.first


def runs_of_words(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive words, by the position of its first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total = total * _MULTIPLIER + hashes[k : k + count]
    return mix(total + np.uint64(length))
