"""Words and word windows of Arrow text columns as 64-bit hashes, computed with numpy inside tasks.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Hashing works on the UTF-8 buffer of the column, a
piece of bounded size at a time, so no Python string is made per word and the
memory in use does not grow with a partition. A single text larger than a
piece is handled alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    """A hash for each byte; white space counts nothing, and A-Z as a-z if asked for."""
    codes = np.arange(256)
    if lower:
        codes[65:91] += 32
    values = mix((codes.astype(np.uint64) + np.uint64(1)) * _STEP)
    values[_SPACES] = 0
    return values


def _bare_bytes() -> np.ndarray:
    """A-Z as a-z, and white space for every other ASCII sign that is no letter or digit."""
    codes = np.full(256, 32, np.uint8)
    for first, last in ((48, 58), (97, 123), (128, 256)):
        codes[first:last] = np.arange(first, last)
    codes[65:91] = codes[97:123]
    return codes


_BARE = _bare_bytes()


def _bared(data: np.ndarray) -> np.ndarray:
    """UTF-8 text without punctuation, its length unchanged."""
    data = _BARE[data]
    # Signs such as « and ¿ begin with C2, typographic quotes and dashes with E2 80.
    two, three = np.flatnonzero(data == 0xC2), np.flatnonzero(data == 0xE2)
    three = three[data[three + 1] == 0x80]
    for at in (two, two + 1, three, three + 1, three + 2):
        data[at] = 32
    return data


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses; those for more than a piece are not kept."""

    def __init__(self) -> None:
        self.kept = self._tables(1)

    @staticmethod
    def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
        base = 0xD6E8FEB86659FD93
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        return tables[0], tables[1]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        tables = self.kept
        if len(tables[0]) < n:
            tables = self._tables(max(n, PIECE_BYTES + 1))
            if n <= PIECE_BYTES + 1:
                self.kept = tables
        return tables[0][:n], tables[1]


POWERS = _Powers()


@dataclass
class Piece:
    """Some consecutive texts: their bytes, where each begins, and their words."""

    first: int  # index of the first text in the column
    data: np.ndarray  # UTF-8 bytes of all texts
    bounds: np.ndarray  # where each text begins, and the end of the last
    starts: np.ndarray  # first byte of each word
    text_of: np.ndarray  # text of each word
    words: np.ndarray  # hash of each word
    word_bounds: np.ndarray  # first word of each text, and the end

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of these bytes are set in each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def windows(self, width: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text of every run of ``width`` words; a shorter text is one window if ``short``."""
        n = len(self.words)
        if not n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        hashes = np.zeros(n, np.uint64)
        left = self.word_bounds[self.text_of + 1] - np.arange(n)  # words from here to the text's end
        for k in range(min(width, n)):
            part = self.words[k:] * np.uint64(2 * k + 3) + np.uint64(k)
            hashes[: n - k] += np.where(left[: n - k] > k, mix(part), np.uint64(0))
        keep = left >= width
        if short:
            keep |= (self.n_words[self.text_of] < width) & (np.arange(n) == self.word_bounds[self.text_of])
        return mix(hashes[keep]), self.text_of[keep]


def _piece(first: int, data: np.ndarray, bounds: np.ndarray, lower: bool) -> Piece:
    n = len(data)
    black = ~_SPACES[data]
    begins = black.copy()
    begins[1:] &= ~black[:-1]
    inner = bounds[:-1][bounds[:-1] < n]
    begins[inner] = black[inner]  # a text's first word begins with the text
    starts = np.flatnonzero(begins)
    if len(starts):
        up, down = POWERS.upto(n)
        words = mix(np.add.reduceat(_VALUES[lower][data] * up, starts) * down[starts])
    else:
        words = np.empty(0, np.uint64)
    word_bounds = np.searchsorted(starts, bounds)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(word_bounds))
    return Piece(first, data, bounds, starts, text_of, words, word_bounds)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), offsets


def pieces(column: pa.Array, lower: bool = False, bare: bool = False) -> Iterator[Piece]:
    """The column's texts in pieces of about ``PIECE_BYTES``, whole texts each.

    ``bare`` words are runs of letters and digits in lower case, without punctuation.
    """
    if not len(column):
        return
    data, offsets = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        last = min(last, len(column))
        part = data[offsets[first] : offsets[last]]
        yield _piece(first, _bared(part) if bare else part, offsets[first : last + 1] - offsets[first], lower)
        first = last
