"""Split many texts into the pieces that a byte-level tokenizer encodes one by one.

The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found with array operations over the UTF-8 bytes of a whole Arrow column. A text's ids are the ids of its
pieces in order, so each distinct piece has to be encoded only once: `PieceEncoder` remembers them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from .words import _INVERSE, _MULTIPLIER, _powers_up_to, mix, slices, text_buffers

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]

_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _INVERSE)


@cache
def _kinds() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for each code point."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for point in range(0x110000):
        category = unicodedata.category(chr(point))[0]
        if category == "L":
            kinds[point] = LETTER
        elif category == "N":
            kinds[point] = NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and code point of each character."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.int32)
    wide = np.flatnonzero(points >= 0xC0)
    if len(wide):
        lead, padded = points[wide], np.append(data, np.zeros(3, np.uint8)).astype(np.int32)
        following = np.where(lead >= 0xF0, 3, np.where(lead >= 0xE0, 2, 1))
        value = lead & (0x3F >> following)
        for k in range(1, 4):
            value = np.where(k <= following, value << 6 | padded[at[wide] + k] & 0x3F, value)
        points[wide] = np.minimum(value, 0x10FFFF)
    return at, points


def piece_starts(data: np.ndarray, borders: np.ndarray, whole: np.ndarray | None = None) -> np.ndarray:
    """Byte positions at which pieces begin.

    No piece crosses a border (sorted byte positions, the first 0). `whole` marks the borders after which
    everything up to the next one is a single piece.
    """
    at, points = _code_points(data)
    n = len(at)
    if not n:
        return np.zeros(0, np.int64)
    kind = _kinds()[points]
    edge = np.zeros(n + 4, dtype=bool)
    edge[np.searchsorted(at, borders[borders < len(data)])] = True
    edge[n:] = True
    new = edge.copy()
    new[1:n] |= kind[1:] != kind[:-1]
    # The last of several white-space characters before a word stands alone or, if it's a space, joins the word.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:n])
    new[last] = True
    new[last[points[last] == 0x20] + 1] = False
    quotes = np.flatnonzero((points == ord("'")) & new[:n])
    if len(quotes):
        padded = np.append(points, np.zeros(3, points.dtype))
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~edge[quotes + 1]
        long = np.isin(one * 128 + two, [ord(a) * 128 + ord(b) for a, b in ("re", "ve", "ll")]) & (one < 128) \
            & (two < 128) & ~edge[quotes + 1] & ~edge[quotes + 2]
        new[quotes[short | long] + 1] = False
        new[quotes[short] + 2] = True
        new[quotes[long] + 3] = True
    if whole is not None and whole.any():
        inside = np.searchsorted(borders, at, side="right") - 1
        new[:n] &= edge[:n] | ~whole[inside]
    return at[new[:n]]


class PieceEncoder:
    """Ids of texts, from a function that gives the ids of single pieces.

    `encode` gets UTF-8 bytes, and start and end of some pieces in them, and returns the ids of all pieces
    one after the other and how many each has. `special` has texts that are ids of their own wherever they
    occur. At most `remember` pieces are kept in memory; then the memory starts afresh. `split` finds where
    pieces begin.
    """

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
                 special: dict[str, int], remember: int = 1_000_000, split: Callable[..., np.ndarray] = piece_starts):
        self._encode, self._remember, self._split = encode, remember, split
        self._special = {text.encode(): i for text, i in special.items()}
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._entry = np.zeros(0, np.int64)
        self._first, self._count, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _borders(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offsets of the texts, and of special texts in them with a mark."""
        found, raw = [], data.tobytes()
        for text in self._special:
            at = raw.find(text)
            while at >= 0:
                if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, at + len(text)):
                    found.append((at, at + len(text)))
                at = raw.find(text, at + len(text))
        if not found:
            return offsets, np.zeros(len(offsets), dtype=bool)
        starts = np.array([a for a, _ in found])
        borders = np.unique(np.concatenate([offsets, starts, [b for _, b in found]]))
        return borders, np.isin(borders, starts)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self._known) > self._remember:
            self._forget()
        ids, counts = self._encode(data, starts, ends)
        for text, i in self._special.items():
            for k in np.flatnonzero(ends - starts == len(text)):
                if data[starts[k] : ends[k]].tobytes() == text:
                    first = int(counts[:k].sum())
                    ids = np.concatenate([ids[:first], [i], ids[first + int(counts[k]) :]])
                    counts[k] = 1
        entry = np.arange(len(hashes)) + len(self._first)
        self._first = np.append(self._first, np.cumsum(counts) - counts + len(self._ids))
        self._count = np.append(self._count, counts)
        self._ids = np.append(self._ids, ids.astype(np.int32))
        at = np.searchsorted(self._known, hashes)
        self._known, self._entry = np.insert(self._known, at, hashes), np.insert(self._entry, at, entry)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the n + 1 offsets of each text's ids."""
        data, offsets = text_buffers(texts)
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for a, b in slices(offsets):
            part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            borders, whole = self._borders(part, own)
            starts = self._split(part, borders, whole)
            ends = np.append(starts[1:], len(part)) if len(starts) else starts
            powers, inverses = _powers_up_to(len(part) + 1)
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(_BYTES[part] * powers[: len(part)], out=sums[1:])
            hashes = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64) * _MULTIPLIER)
            distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
            place = np.minimum(np.searchsorted(self._known, distinct), max(0, len(self._known) - 1))
            new = self._known[place] != distinct if len(self._known) else np.ones(len(distinct), dtype=bool)
            if new.any():
                if len(self._known) > self._remember:
                    self._forget()
                    new[:] = True
                self._learn(distinct[new], part, starts[sample[new]], ends[sample[new]])
                place = np.searchsorted(self._known, distinct)
            entry = self._entry[place][which] if len(distinct) else np.zeros(0, np.int64)
            count = self._count[entry]
            before = np.append(0, np.cumsum(count))
            ids.append(self._ids[np.arange(before[-1]) + np.repeat(self._first[entry] - before[:-1], count)])
            sizes.append(np.diff(before[np.searchsorted(starts, own)]))
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))
