"""Documents whose sets of word n-grams are nearly equal, and the groups that they form.

Every link between two different sets is found or implied, none is estimated:

1. n-grams get one order for the whole corpus, rare ones first. Two sets that
   overlap enough then share an n-gram in the first part of both (the prefix).
2. Equal sets become one node. For each n-gram that several prefixes share, all
   nodes are compared with the first few of them, then nodes outside its largest
   group with more nodes inside. That joins nearly all copies, in a bounded
   number of comparisons for each.
3. Where such an n-gram still holds several groups, its sets go into a prefix
   tree, and those of the smaller groups search it for partners in another group.

The nodes of a very common n-gram are split into blocks. Each pair of a block that
waits in a tree and one that searches it is a group of its own, of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerorank.llm.batches import add_columns
from aerorank.llm.components import connected_components
from aerorank.llm.trie import Entry, build, search
from aerorank.llm.words import mix, pieces

BUCKET_BITS = 20
PARTS = 64
BLOCK = 2000
SMALL = 64
CENTRES = 8
MORE_CENTRES = 64
BROADCAST_ROWS = 2_000_000


def ngram_order(texts: DataFrame, width: int) -> np.ndarray:
    """Rank of each bucket of n-grams by how often they occur in all ``texts``, rarest first.

    Counts are kept for 2**20 ranges of the hash, so their size is fixed. Any
    order gives right results; a better one only leaves fewer sets to compare.
    """
    shift = np.uint64(64 - BUCKET_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.uint32)
        for batch in batches:
            for piece in pieces(batch.column(0), lower=True):
                buckets, n = np.unique(piece.windows(width)[0] >> shift, return_counts=True)
                total[buckets] += n.astype(np.uint32)
        counts = [part.tobytes() for part in np.split(total, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(counts, pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.uint32).astype(np.int64) for c in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    found = texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for part, of_part in found:
        size = len(counts) // PARTS
        counts[part * size : (part + 1) * size] = np.frombuffer(of_part, np.int64)
    ranks = np.empty(len(counts), np.uint32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint32)
    return ranks


def _sets(texts: pa.Array, width: int, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """The n-gram set of each text as sorted numbers whose order is the corpus order."""
    shift = np.uint64(64 - BUCKET_BITS)
    low = (np.uint64(1) << shift) - np.uint64(1)
    for piece in pieces(texts, lower=True):
        grams, text_of = piece.windows(width)
        tokens = ranks[grams >> shift].astype(np.uint64) << shift | grams & low
        signed = (tokens ^ np.uint64(1 << 63)).view(np.int64)
        for part in np.split(signed, np.searchsorted(text_of, np.arange(1, piece.n_texts))):
            part = np.sort(part)
            yield part[np.append(True, part[1:] != part[:-1])] if len(part) else part


def _node(tokens: np.ndarray) -> int | None:
    """A number for the set; different sets share one with a chance of 1 in 2**64."""
    return int(mix(np.add.reduce(mix(tokens.view(np.uint64)), keepdims=True)).view(np.int64)[0]) if len(tokens) else None


def _arrays(parts: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *parts])))


def _with_prefixes(rows: DataFrame, text: str, width: int, ranks: np.ndarray, percent: int) -> DataFrame:
    """``rows`` with ``node``, ``size`` and ``grams``, the prefix of the set for ``percent``."""

    def run(texts: pa.Array) -> list[pa.Array]:
        sets = list(_sets(texts, width, ranks))
        nodes, sizes = [_node(s) for s in sets], [len(s) for s in sets]
        sets = [s[: len(s) + percent * len(s) // -100 + 1] for s in sets]
        return [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), _arrays(sets)]

    return add_columns(rows, text, run, "node bigint, size bigint, grams array<bigint>")


def _with_overlap(pairs: DataFrame, width: int, ranks: np.ndarray) -> DataFrame:
    """``pairs`` with ``common`` and ``total``, the sizes of the intersection and union of the sets of ``texts.a`` and ``texts.b``."""

    def run(texts: pa.Array) -> list[pa.Array]:
        both = zip(_sets(texts.field("a"), width, ranks), _sets(texts.field("b"), width, ranks), strict=True)
        sizes = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in both]
        common, total = np.array(sizes, np.int64).reshape(-1, 2).T
        return [pa.array(common), pa.array(total - common)]

    return add_columns(pairs, "texts", run, "common bigint, total bigint")


def _may_overlap(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets (``size``), whose first common n-gram is at ``at`` in each, can overlap enough."""
    small, large = F.least(a["size"], b["size"]), F.greatest(a["size"], b["size"])
    most = F.least(a["size"] - a["at"], b["size"] - b["at"])
    return (100 * small >= percent * large) & ((100 + percent) * most >= percent * (small + large))


def _small(rows: DataFrame) -> DataFrame:
    """``rows`` as one side of a join: sent to all tasks up to a fixed number, so that the other side stays where it is."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


@dataclass(frozen=True)
class _Corpus:
    """The texts, the order of their n-grams, and a row for each with its node, set size and prefix."""

    rows: DataFrame
    width: int
    percent: int
    ranks: np.ndarray
    prefixes: DataFrame

    def linked(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b) whose whole sets overlap enough. Only their texts are read for that."""
        pairs = pairs.checkpoint()
        if pairs.isEmpty():
            return pairs
        nodes = _small(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        keys = self.prefixes.select("key", "node").join(nodes, "node", "left_semi").groupBy("node").agg(F.min("key").alias("key"))
        texts = self.rows.alias("r").join(_small(keys.select("key")).alias("k"), F.expr("r.key <=> k.key"), "left_semi")
        # Texts are packed better than sets of hashes, so they travel and the sets are made where pairs meet.
        width, ranks = self.width, self.ranks
        texts = add_columns(texts, "text", lambda column: [pa.array([_node(s) for s in _sets(column, width, ranks)], pa.int64())], "node bigint")
        side = lambda end: texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}"))
        met = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", F.struct(F.col("text_a").alias("a"), F.col("text_b").alias("b")).alias("texts"))
        near = _with_overlap(met, width, ranks).where(100 * F.col("common") >= self.percent * F.col("total"))
        return near.select("a", "b").distinct()


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` once for each pair of a home and a probe block that the node takes part in.

    It waits (``home``) in one of the n-gram's ``blocks`` for all ``probe_blocks``,
    and if it ``probes``, it is in one of these and searches all ``blocks``. So
    every probe meets every other node, and no pair of blocks holds many nodes.
    """
    own, own_probe = F.pmod("node", "blocks"), F.pmod("node", "probe_blocks")
    pair = lambda home, probe: F.struct(home.alias("home_block"), probe.alias("probe_block"))
    upto = lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
    waits = F.transform(upto("probe_blocks"), lambda k: pair(own, k))
    searches = F.transform(upto("blocks"), lambda k: pair(k, own_probe))
    rows = rows.withColumn("pair", F.explode(F.when(F.col("probes"), F.array_union(waits, searches)).otherwise(waits)))
    return rows.select(
        *(c for c in rows.columns if c not in ("pair", "probes", "blocks", "probe_blocks")),
        "pair.*",
        (F.col("pair.home_block") == own).alias("home"),
        (F.col("probes") & (F.col("pair.probe_block") == own_probe)).alias("probes"),
    )


def _partners(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes from different groups, for each n-gram and pair of blocks, that may overlap enough."""

    def search_blocks(blocks: pa.Array) -> list[pa.Array]:
        found, seen = [], set()
        for block in blocks.to_pylist():
            entries = [(Entry(r["node"], r["group"], r["size"], r["left"], tuple(r["rest"])), r) for r in block]
            home = sorted((e for e, r in entries if r["home"]), key=lambda e: e.rest)
            tree = build(home) if home else None
            pairs = {tuple(sorted((p.node, e.node))) for p, r in entries if tree and r["probes"] for e in search(tree, p, percent)}
            found.append([{"a": a, "b": b} for a, b in pairs - seen])
            seen |= pairs
        return [pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))]

    members = F.collect_list(F.struct("node", "group", "size", "left", "rest", "home", "probes"))
    blocks = rows.groupBy("gram", "home_block", "probe_block").agg(members.alias("members")).select("members")
    found = add_columns(blocks, "members", search_blocks, "pairs array<struct<a:bigint,b:bigint>>")
    return found.select(F.inline("pairs")).distinct()


def _with_partners(posts: DataFrame, percent: int) -> DataFrame:
    """``posts`` without n-grams whose nodes cannot be linked, by their sizes and positions.

    That drops most n-grams that unlike texts have in common. Ones with many nodes are kept unseen.
    """
    counted = posts.withColumn("n", F.count("*").over(Window.partitionBy("gram"))).where("n > 1").checkpoint()
    place = F.struct("node", "size", "at")
    few = counted.where(F.col("n") <= SMALL).groupBy("gram").agg(F.collect_list(place).alias("m"))
    near = lambda a: F.exists("m", lambda b: (a["node"] < b["node"]) & _may_overlap(a, b, percent))
    few = few.where(F.exists("m", near)).select("gram", F.inline("m"))
    return few.union(counted.where(F.col("n") > SMALL).select("gram", "node", "size", "at"))


def _grouped(posts: DataFrame, groups: DataFrame) -> DataFrame:
    return posts.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))


def _across_groups(posts: DataFrame, groups: DataFrame, corpus: _Corpus) -> DataFrame:
    """Pairs that may overlap enough and that ``groups`` does not connect yet."""
    grouped = _grouped(posts, groups)
    # Copies share many n-grams. Of those with the same nodes the first is enough: whatever two of these nodes
    # share before it has other nodes, and so is searched itself.
    mark = lambda k: F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"mark_{k}")
    members = [F.count("*").alias("n"), mark(1), mark(2)]
    mixed = (
        grouped.groupBy("gram")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.mode("group").alias("main"), *members)
        .where("low < high")
        .groupBy("n", "mark_1", "mark_2")
        .agg(F.min("gram").alias("gram"), F.first("main").alias("main"))
        .select("gram", "main", "n")
        .checkpoint()
    )
    # The largest group waits in the trees; the others search the trees of all blocks.
    probing = grouped.join(mixed.where(F.col("n") > BLOCK), "gram").where("group <> main").groupBy("gram").agg(F.count("*").alias("n_probes"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("bigint")
    mixed = mixed.join(probing, "gram", "left").select(
        "gram", "main", blocks(F.col("n")).alias("blocks"), blocks(F.coalesce("n_probes", F.lit(1))).alias("probe_blocks")
    )
    rows = grouped.join(mixed, "gram").withColumn("probes", F.col("group") != F.col("main"))
    prefixes = corpus.prefixes.select("node", "grams").join(_small(rows.select("node").distinct()), "node", "left_semi")
    rest = F.slice("grams", F.col("at") + 2, F.size("grams"))
    rows = rows.join(prefixes.dropDuplicates(["node"]), "node").withColumns({"rest": rest, "left": F.col("size") - F.col("at") - 1})
    rows = _in_blocks(rows.select("gram", "node", "group", "size", "left", "rest", "probes", "blocks", "probe_blocks"))
    return _partners(rows, corpus.percent)


def _stars(centres: DataFrame, others: DataFrame, order: Column, most: int, percent: int) -> DataFrame:
    """For each shared n-gram pairs of the first ``most`` of ``centres`` with all ``others`` that may be near them."""
    place = F.struct("size", "at")
    nth = F.row_number().over(Window.partitionBy("gram").orderBy(order))
    centres = centres.withColumn("nth", nth).where(F.col("nth") <= most)
    centres = centres.select("gram", F.col("node").alias("centre"), place.alias("centre_place"))
    pairs = others.join(centres, "gram").where("centre <> node").where(_may_overlap(F.col("centre_place"), place, percent))
    return pairs.select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct()


def _strays(posts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """For each shared n-gram pairs of nodes outside its largest group with many nodes inside."""
    grouped = _grouped(posts, groups)
    of_gram = [F.min("group").alias("low"), F.max("group").alias("high"), F.mode("group").alias("main")]
    mixed = grouped.join(grouped.groupBy("gram").agg(*of_gram).where("low < high"), "gram")
    # From the other end of the order, as the first ones have been centres for all.
    return _stars(mixed.where("group = main"), mixed.where("group <> main"), F.desc("node"), MORE_CENTRES, percent)


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` once more ``links`` are known. Each group stands for the links that made it."""
    links = links.checkpoint()
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links)).checkpoint()


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two rows are linked if their sets of ``width``-word n-grams (A-Z as a-z)
    share at least ``percent`` of their union. ``component_id`` is the smallest
    key that a row reaches by links. A text with fewer words is one n-gram; a
    null or empty text has none and is linked with nothing.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    ranks = ngram_order(rows.select("text"), width)
    prefixes = _with_prefixes(rows, "text", width, ranks, percent).drop("text")
    prefixes = prefixes.select("key", "node", "size", "grams").checkpoint()

    each = prefixes.select("node", "size", F.posexplode("grams").alias("at", "gram"))
    shared = each.groupBy("gram").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    # The n-grams grow with the texts, so they are not sent to all tasks. What follows keeps this distribution by n-gram.
    posts = each.join(shared.select("gram").hint("merge"), "gram").dropDuplicates(["gram", "node"])
    posts = _with_partners(posts, percent).checkpoint()
    corpus = _Corpus(rows, width, percent, ranks, prefixes)
    # Edited copies of one text need not all be near one of them, but hardly any is far from many.
    groups = connected_components(corpus.linked(_stars(posts, posts, F.asc("node"), CENTRES, percent))).checkpoint()
    groups = _joined(groups, corpus.linked(_strays(posts, groups, percent)))
    groups = _joined(groups, corpus.linked(_across_groups(posts, groups, corpus)))

    found = prefixes.select("key", "node", "size").join(groups, "node", "left")
    found = found.withColumn("group", F.coalesce("component", "node"))
    least = found.where("node IS NOT NULL").groupBy("group").agg(F.min("key").alias("component_id"))
    return found.join(least, "group", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")
    )
