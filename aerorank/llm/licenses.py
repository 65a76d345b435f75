"""License notices in texts, found with SQL expressions alone.

A notice is a set of words, and a block of text bears its label if the block
holds enough of them. The search is an exact set-similarity join: words are
ordered by how many texts have them, rare ones first. A block that holds enough
of a notice then has one of its first words (the prefix), so all other blocks
are never looked at. Of the rest, the number of known words and how many come
after the first common one decide which are compared.

Blocks fit each notice: twice as many words as it has, every such number of
words, so that a notice of its own length always lies in one block. Texts are
read twice and stay in their rows; only word counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What stands between words once A-Z are small letters: ASCII signs other than letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    """Words that tell a license. ``phrase``: they must stand in this order, nothing between them."""

    label: str
    text: str
    phrase: bool = True
    percent: int = 80  # share of the distinct words that a block must hold; all for a phrase

    @property
    def words(self) -> list[str]:
        """Small letters and digits of ``text``, which holds no other signs within words."""
        return "".join(c if c.isalnum() else " " for c in self.text.lower()).split()

    @property
    def required(self) -> int:
        return -(-len(set(self.words)) * (100 if self.phrase else self.percent) // 100)


PHRASES = [
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
]

#: The opening or central sentence of common licenses.
PASSAGES = [
    Notice(label, text, phrase=False)
    for label, text in [
        (
            "mit",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights to "
            "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ),
        (
            "bsd",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met",
        ),
        (
            "isc",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies",
        ),
        (
            "apache",
            "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
            "http www apache org licenses",
        ),
        (
            "gpl",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation",
        ),
        ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
        ("unlicense", "This is free and unencumbered software released into the public domain"),
        ("cc-by-nc", "licensed under CC BY NC"),
        ("cc-by-sa", "licensed under CC BY SA"),
        ("cc-by-nd", "licensed under CC BY ND"),
    ]
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _texts(values: list[str]) -> Column:
    return F.array(*(F.lit(v) for v in values)).cast("array<string>")


def words_of(text: Column) -> Column:
    """Words of a text in order: runs of letters, digits and signs beyond ASCII, A-Z as a-z; none for null."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), _CAPITALS, _SMALL)
    return F.filter(F.split(lower, _BETWEEN), lambda w: w != "")


def word_order(docs: DataFrame, text: str, notices: list[Notice]) -> list[str]:
    """All words of ``notices``, those in the fewest texts of ``docs`` first."""
    known = sorted({word for notice in notices for word in notice.words})
    held = docs.select(F.explode(F.array_intersect(_texts(known), words_of(F.col(f"`{text}`")))).alias("word"))
    counts = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}
    return sorted(known, key=lambda word: (counts.get(word, 0), word))


@dataclass(frozen=True)
class _Index:
    """The notices as literals, each with its words in the corpus order."""

    notices: list[Notice]
    order: list[str]

    def prefix(self, notice: Notice) -> list[str]:
        ordered = [word for word in self.order if word in notice.words]
        return ordered[: len(ordered) - notice.required + 1]

    def candidates(self, words: Column) -> Column:
        """Places of prefix words, as (block, notice, rank of the word), each block and notice with its rarest."""
        owners = {w: [k for k, n in enumerate(self.notices) if w in self.prefix(n)] for w in self.order}
        owners = {w: found for w, found in owners.items() if found}
        pairs = [part for w, found in owners.items() for part in (F.lit(w), F.array(*map(F.lit, found)))]
        sizes = F.array(*(F.lit(len(n.words)) for n in self.notices))
        ranks, kinds = len(self.order), len(self.notices)

        def blocks(hit: Column) -> Column:
            rank = F.array_position(_texts(self.order), hit["word"]) - 1
            # A word lies in the block that begins before it, and in the one before that.
            number = lambda k, back: ((F.floor(hit["at"] / F.get(sizes, k)) - back) * kinds + k) * ranks + rank
            both = F.transform(F.element_at(F.create_map(*pairs), hit["word"]), lambda k: F.array(number(k, 1), number(k, 0)))
            return F.filter(F.flatten(both), lambda code: code >= 0)

        placed = F.transform(words, lambda word, at: F.struct(word.alias("word"), at.alias("at")))
        hits = F.filter(placed, lambda hit: hit["word"].isin(list(owners)))
        codes = F.array_sort(F.array_distinct(F.flatten(F.transform(hits, blocks))))
        block = lambda code: F.floor(code / ranks)
        rarest = _let(codes, lambda all_: F.filter(all_, lambda c, i: (i == 0) | (block(c) != block(F.get(all_, i - 1)))))
        split = lambda c: F.struct(
            F.floor(block(c) / kinds).cast("int").alias("block"), (block(c) % kinds).cast("int").alias("notice"), (c % ranks).cast("int").alias("rank")
        )
        return F.when(F.arrays_overlap(words, _texts(list(owners))), F.transform(rarest, split))

    def compare(self, words: Column, place: Column) -> Column:
        """The notice of a candidate place with the share of its words that the block holds, and where it stands."""
        struct = lambda n: F.struct(
            F.lit(n.label).alias("label"),
            F.lit(n.phrase).alias("phrase"),
            F.lit(len(n.words)).alias("n"),
            F.lit(n.required).alias("required"),
            _texts(n.words).alias("words"),
            _texts([w for w in self.order if w in n.words]).alias("ordered"),
        )
        notice = F.get(F.array(*map(struct, self.notices)), place["notice"])

        def found(n: Column) -> Column:
            start = place["block"] * n["n"]
            return _let(F.slice(words, start + 1, 2 * n["n"]), lambda block: self._in_block(n, block, start, place["rank"]))

        return _let(notice, found)

    def _in_block(self, notice: Column, block: Column, start: Column, rank: Column) -> Column:
        word = F.get(_texts(self.order), rank)
        after = lambda ordered: F.size(ordered) - F.array_position(ordered, word) + 1
        # Known words of the block in corpus order; no other can be shared.
        known = F.array_intersect(_texts(self.order), block)
        may = lambda k: (F.size(k) >= notice["required"]) & (F.least(after(k), after(notice["ordered"])) >= notice["required"])
        common = _let(known, lambda k: F.when(may(k), F.size(F.array_intersect(notice["ordered"], k))).otherwise(0))
        here = lambda at: F.slice(block, at + 1, notice["n"]) == notice["words"]
        # A phrase that begins in the second half belongs to the next block.
        places = F.filter(F.sequence(F.lit(0), notice["n"] - 1), here)
        places = F.when(notice["phrase"], F.transform(places, lambda at: (start + at).cast("bigint"))).otherwise(F.array(start.cast("bigint")))
        enough = lambda n: F.when(n >= notice["required"], places).otherwise(F.array().cast("array<bigint>"))
        return _let(
            common,
            lambda n: F.struct(
                notice["label"].alias("label"),
                notice["phrase"].alias("phrase"),
                (n / F.size(notice["ordered"])).alias("share"),
                enough(n).alias("places"),
            ),
        )


def find_licenses(docs: DataFrame, text: str = "text", notices: list[Notice] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, the notices that its whole text holds.

    Each has ``label``, ``phrase``, ``share`` (of the notice's words, 0 to 1) and
    ``places``: the first word of each phrase, or of the block that holds a
    passage, counted from 0. Null and empty texts have none. Columns of
    ``docs`` with these two names are replaced.
    """
    notices = [*PHRASES, *PASSAGES] if notices is None else notices
    index = _Index(notices, word_order(docs, text, notices))

    def scan(words: Column) -> Column:
        compared = F.transform(index.candidates(words), lambda place: index.compare(words, place))
        return F.struct(F.size(words).cast("bigint").alias("n_words"), F.filter(compared, lambda m: F.size(m["places"]) > 0).alias("licenses"))

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "licenses")]
    found = _let(words_of(F.col(f"`{text}`")), scan)
    none = F.array()
    scanned = docs.select(*kept, F.inline(F.array(found)))
    return scanned.withColumn("licenses", F.coalesce("licenses", none.cast(scanned.schema["licenses"].dataType)))
