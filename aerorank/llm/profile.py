"""Counts that describe a text, made in one pass over all texts of a table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerorank.llm.batches import add_columns
from aerorank.llm.words import POWERS, Piece, mix, pieces

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_letters",
    "n_digits",
    "n_marks",
    "n_same_next",
    "n_odd_words",
)
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTERS = _UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 0xC3)
_DIGITS = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?|", np.uint8))
# Signs that belong in prose; a word with any other is odd.
_PROSE = _LETTERS | _DIGITS | (np.arange(256) >= 128) | np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r.,;:?'\"()-", np.uint8))
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80
REPEAT_WINDOW = 8


def _seen_before(keys: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: is it equal to an earlier one of its text, and does it occur there more than once."""
    keys = mix(keys + mix(text_of.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    twice = same.copy()
    twice[:-1] |= same[1:]
    earlier, more = np.empty_like(same), np.empty_like(same)
    earlier[order], more[order] = same, twice
    return earlier, more


def _lines(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each line that has a word. White space counts, so lines must be equal byte for byte."""
    ends = np.flatnonzero(piece.data == 10)
    begins = np.unique(np.concatenate([piece.bounds[:-1], ends + 1]))
    begins = begins[begins < len(piece.data)]
    if not len(begins) or not len(piece.words):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    up, down = POWERS.upto(len(piece.data))
    codes = np.where(piece.data == 10, 0, piece.data.astype(np.uint64) + np.uint64(1))
    hashes = mix(np.add.reduceat(mix(codes) * up, begins) * down[begins])
    stops = np.append(begins[1:], len(piece.data))
    has_word = np.searchsorted(piece.starts, stops) > np.searchsorted(piece.starts, begins)
    text_of = np.searchsorted(piece.bounds, begins, "right") - 1
    return hashes[has_word], text_of[has_word]


def counts(piece: Piece) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text of a piece."""
    n, data, text_of = piece.n_texts, piece.data, piece.text_of
    tally = lambda of, flags: np.bincount(of[flags], minlength=n)
    lines, line_text = _lines(piece)
    earlier, _ = _seen_before(lines, line_text)
    windows, window_text = piece.windows(REPEAT_WINDOW, short=False)
    _, more = _seen_before(windows, window_text)
    left = piece.word_bounds[text_of + 1] - np.arange(len(text_of))
    covered = np.zeros(len(text_of) + 1, np.int64)  # +1 where a repeated window begins, -1 where it has ended
    at = np.flatnonzero(left >= REPEAT_WINDOW)[more]
    covered[at] += 1
    np.subtract.at(covered, at + REPEAT_WINDOW, 1)
    same_next = np.zeros(len(text_of), bool)
    same_next[1:] = (piece.words[1:] == piece.words[:-1]) & (text_of[1:] == text_of[:-1])
    odd = np.add.reduceat(~_PROSE[data], piece.starts, dtype=np.int64) > 0 if len(text_of) else np.zeros(0, bool)
    white = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    return {
        "n_words": piece.n_words,
        "word_chars": piece.per_text(_FIRST_BYTE[data] & ~white),
        "n_symbols": piece.per_text(_SYMBOLS[data]),
        "n_dup_lines": tally(line_text, earlier),
        "n_repeat_words": tally(text_of, np.cumsum(covered[:-1]) > 0),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_upper": piece.per_text(_UPPER[data]),
        "n_letters": piece.per_text(_LETTERS[data]),
        "n_digits": piece.per_text(_DIGITS[data]),
        "n_marks": piece.per_text(_MARKS[data]),
        "n_same_next": tally(text_of, same_next),
        "n_odd_words": tally(text_of, odd),
    }


def profile(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``COUNTS`` of each row's ``text`` (bigint); a null text counts as empty.

    Columns of ``docs`` that have these names are replaced.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        parts = [counts(p) for p in pieces(texts)]
        return [pa.array(np.concatenate([p[c] for p in parts]).astype(np.int64)) for c in COUNTS]

    return add_columns(docs, text, run, ", ".join(f"{c} bigint" for c in COUNTS))
