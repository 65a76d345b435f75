"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorank.session import shared_dir


def _mark(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for each node of ``edges``.

    ``edges`` has columns ``a`` and ``b`` (bigint, no nulls). In turn, every
    node hands its larger neighbours to its smallest one and links its smaller
    neighbours to the smallest of them, until each component is a star. That
    takes about as many passes as the logarithm of the longest path. A node
    with very many neighbours is only ever reduced to a minimum before it is
    joined, and its edges stay spread over all tasks.
    """
    shared_dir(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    now = now.checkpoint()
    before, mark = None, _mark(now)
    # Edges lead from the larger node to the smaller one, so a node without any from it is the least around it.
    while mark[0] and mark != before:
        least = now.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "b")
        up = now.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = least.withColumnRenamed("least", "b").union(down).distinct().checkpoint()
        before, mark = mark, _mark(now)
    roots = now.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
