"""Benchmark items that occur inside documents.

A long document and a short item have few n-grams in common compared with all
that the document has, so their similarity says nothing; what counts is the
share of the item's n-grams that the document contains. An item is searched by
the smallest hashes of its n-grams (its MinHash sketch), with just so many that
a document that contains enough of the item contains one of them for certain.
Items are partitioned by size, and a document is only searched for those
partitions whose items can fit into it. Each hit is verified on all n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorank.llm.batches import add_columns
from aerorank.llm.words import Piece, pieces

BLOCK_GRAMS = 2_000_000
_FILTER = np.uint64((1 << 20) - 1)


@dataclass
class Partition:
    """Items of similar size: their sketches as sorted hashes, each with its item."""

    least: int  # fewest n-grams of a document that can contain one of the items
    hashes: np.ndarray
    items: np.ndarray


class ItemIndex:
    """N-gram sets of a block of items, searchable by sketch."""

    def __init__(self, sets: list[np.ndarray], widths: list[int], percent: int) -> None:
        self.sets, self.percent = sets, percent
        self.by_width: dict[int, list[Partition]] = {}
        self.filters: dict[int, np.ndarray] = {}
        classes: dict[tuple[int, int], list[int]] = {}
        for k, grams in enumerate(sets):
            classes.setdefault((widths[k], len(grams).bit_length()), []).append(k)
        for (width, _), members in sorted(classes.items()):
            sketches = [sets[k][: len(sets[k]) - self.needed(k) + 1] for k in members]
            hashes, items = np.concatenate(sketches), np.repeat(members, [len(s) for s in sketches])
            order = np.argsort(hashes)
            least = min(self.needed(k) for k in members)
            self.by_width.setdefault(width, []).append(Partition(least, hashes[order], items[order]))
            self.filters.setdefault(width, np.zeros(int(_FILTER) + 1, bool))[hashes & _FILTER] = True

    def needed(self, item: int) -> int:
        """How many of an item's n-grams make the asked share."""
        return -(-self.percent * len(self.sets[item]) // 100)

    def search(self, piece: Piece) -> Iterator[tuple[int, int, int]]:
        """Text, item and number of the item's n-grams in the text, where that is enough."""
        for width, partitions in self.by_width.items():
            grams, text_of = piece.windows(width, short=False)
            maybe = np.flatnonzero(self.filters[width][grams & _FILTER])
            bounds = np.searchsorted(text_of, np.arange(piece.n_texts + 1))
            room = np.diff(bounds)[text_of[maybe]]
            pairs = set()
            for part in partitions:
                rows = maybe[room >= part.least]
                low, high = (np.searchsorted(part.hashes, grams[rows], side) for side in ("left", "right"))
                for row, a, b in zip(*(x[high > low] for x in (rows, low, high)), strict=True):
                    pairs |= {(int(text_of[row]), int(item)) for item in part.items[a:b]}
            for text, item in sorted(pairs):
                shared = int(np.isin(self.sets[item], grams[bounds[text] : bounds[text + 1]]).sum())
                if shared >= self.needed(item):
                    yield text, item, shared


def _item_sets(items: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Each item's n-gram hashes, smallest first; an item with fewer words is one n-gram of its own width."""

    def run(texts: pa.Array) -> list[pa.Array]:
        sets, widths = [], []
        for piece in pieces(texts, lower=True):
            grams, text_of = piece.windows(width)
            parts = np.split(grams, np.searchsorted(text_of, np.arange(1, piece.n_texts)))
            sets += [np.unique(p).view(np.int64) for p in parts]
            widths += np.minimum(piece.n_words, width).tolist()
        return [pa.array(sets, pa.list_(pa.int64())), pa.array(widths, pa.int64())]

    named = items.select(F.col(f"`{key}`").alias("item"), F.col(f"`{text}`").cast("string").alias("text"))
    return add_columns(named, "text", run, "grams array<bigint>, width bigint").where("width > 0").drop("text").distinct()


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """``docs`` with ``leaks``: the items of which a row's text contains at least ``percent`` of the n-grams.

    ``leaks`` is an array of structs ``item``, ``n_shared`` and ``n_grams``,
    empty where there are none, as for null and empty texts. A-Z count as a-z.
    Items without words are never found. Items are taken in blocks of about
    ``BLOCK_GRAMS`` n-grams, so that a block fits into a task's memory however
    many there are; every block is compared with all texts.
    """
    sets = _item_sets(items, item_key, item_text, width)
    n_blocks = -(-(sets.agg(F.sum(F.size("grams"))).first()[0] or 0) // BLOCK_GRAMS)
    kind = sets.schema["item"].dataType.simpleString()
    entry = f"array<struct<item:{kind},n_shared:bigint,n_grams:bigint>>"
    found, names = docs, [f"leaks_{k}" for k in range(n_blocks)]
    for k, name in enumerate(names):
        block = sets.where(F.pmod(F.xxhash64("grams"), F.lit(n_blocks)) == k).toArrow()
        ids = block["item"].to_pylist()
        index = ItemIndex(
            [np.sort(np.array(g, np.int64).view(np.uint64)) for g in block["grams"].to_pylist()],
            block["width"].to_pylist(),
            percent,
        )

        def run(texts: pa.Array, index: ItemIndex = index, ids: list = ids) -> list[pa.Array]:
            hits: list[list[dict]] = []
            for piece in pieces(texts, lower=True):
                of_piece: list[list[dict]] = [[] for _ in range(piece.n_texts)]
                for row, item, shared in index.search(piece):
                    of_piece[row].append({"item": ids[item], "n_shared": shared, "n_grams": len(index.sets[item])})
                hits += of_piece
            kinds = pa.struct([("item", block_type), ("n_shared", pa.int64()), ("n_grams", pa.int64())])
            return [pa.array(hits, pa.list_(kinds))]

        block_type = block.schema.field("item").type
        found = add_columns(found, text, run, f"{name} {entry}")
    leaks = F.concat(*names) if names else F.lit(None)
    return found.withColumn("leaks", F.coalesce(leaks, F.array()).cast(entry)).drop(*names)
