"""Allow and block lists for URLs, all rules matched in one walk over each URL.

Rules are globs over a canonical URL, ``.host/path``: ``*`` stands for any
signs but a slash, ``**`` for any signs. Their automata lie side by side in
machine words, one bit for each state, and step together for many URLs at once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerorank.llm.batches import add_columns
from aerorank.llm.words import utf8


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


#: Globs of URLs that are blocked where no rule applies: hosts and paths of spam, betting and advertising.
UNWANTED = ("**casino**", "**-pills**", "**viagra**", "**spam**", "**betting**", "*.ads-**", "*.adserver.**", "**/ads/**")


class Automaton:
    """Globs as states in words of 64 bits."""

    def __init__(self, globs: list[str]) -> None:
        states = sum(len(re.sub(rb"\*+", b"", g.encode())) + 1 for g in globs)
        self.width = states // 64 + 1
        self.first = np.zeros(self.width, np.uint64)
        self.step = np.zeros((256, self.width), np.uint64)  # states that a byte leads to from the one before
        self.stay = np.zeros((256, self.width), np.uint64)  # states that a byte does not end
        self.last: list[int] = []
        at = 0
        for glob in globs:
            self._set(self.first, at)
            for part in re.findall(rb"\*\*|\*|[^*]", glob.encode()):
                if part[0] == 42:
                    rows = [b for b in range(256) if len(part) == 2 or b != 47]
                    self._set(self.stay, at, rows)
                else:
                    at += 1
                    self._set(self.step, at, [part[0]])
            self.last.append(at)
            at += 1

    @staticmethod
    def _set(table: np.ndarray, bit: int, rows: list[int] | None = None) -> None:
        where = bit // 64 if rows is None else (rows, bit // 64)
        table[where] |= np.uint64(1) << np.uint64(bit % 64)

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text (rows) which globs match all of it."""
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        state = np.tile(self.first, (len(sizes), 1))
        begins, sizes = offsets[:-1][order], sizes[order]
        for k in range(int(sizes[0]) if len(sizes) else 0):
            active = int(np.searchsorted(-sizes, -k))  # texts longer than k
            signs, now = data[begins[:active] + k], state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = moved & self.step[signs] | now & self.stay[signs]
        bits = np.array(self.last)
        found = np.empty((len(sizes), len(bits)), bool)
        found[order] = state[:, bits // 64] >> (bits % 64).astype(np.uint64) & np.uint64(1) > 0
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z made small) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def filter_urls(pages: DataFrame, rules: list[Rule], unwanted: tuple[str, ...] = UNWANTED, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that applies and the ``verdict``.

    The longest rule that fits decides. Where none does, ``rule`` is null and
    the URL is blocked if it matches one of ``unwanted``, else allowed.
    """
    ordered = sorted(rules, key=lambda r: -len(r.name))
    machine = Automaton([r.glob for r in ordered] + list(unwanted))
    names = np.array([r.name for r in ordered] + [None], object)
    verdicts = np.array([r.verdict for r in ordered], object)

    def run(texts: pa.Array) -> list[pa.Array]:
        found = machine.match(*utf8(texts))
        ruled, others = found[:, : len(ordered)], found[:, len(ordered) :].any(1)
        which = np.where(ruled.any(1), ruled.argmax(1) if ordered else 0, len(ordered))
        verdict = np.append(verdicts, None)[which]
        verdict = np.where(which < len(ordered), verdict, np.where(others, "block", "allow"))
        return [pa.array(names[which], pa.string()), pa.array(verdict, pa.string())]

    host, path = host_and_path(F.col(f"`{url}`"))
    parts = pages.withColumns({"host": host, "path": path}).withColumn("canonical_url", F.concat(F.lit("."), "host", "path"))
    return add_columns(parts, "canonical_url", run, "rule string, verdict string").drop("canonical_url")
