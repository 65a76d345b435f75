"""How quality filters interact: what each removes first, again or alone, in every order.

Each filter's failing rows are stored as a table of ids. Semi and anti joins
with these tables split all rows into classes that fail the same filters.
What is left after any prefix of an order, and what its next filter removes,
is a union of such classes, so no row is joined again for each order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerorank.session import run_dir


def failing_ids(rows: DataFrame, conditions: dict[str, Column], copies: str | None, key: str, text: str, part: str) -> tuple[DataFrame, DataFrame]:
    """Two stored tables: every row with its number (``row``, ``id``, ``part``), and ``row``, ``filter`` for each failure.

    The filter named ``copies`` fails rows whose text also stands under a
    smaller key. Rows are numbered, as keys may repeat or be null; a null key is
    neither smaller nor greater than any.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "filter_audit")
    source = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    failed = F.array_compact(F.array(*(F.when(failing, F.lit(name)) for name, failing in conditions.items())))
    rows.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{key}`").alias("id"),
        F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(source, 256)).alias("digest"),
        failed.cast("array<string>").alias("failed"),
    ).write.parquet(f"{folder}/rows")
    seen = spark.read.parquet(f"{folder}/rows")
    failures = seen.select("row", F.explode("failed").alias("filter"))
    if copies:
        # The first of equal texts is found by digest and key, so that many copies do not meet in one task.
        first = seen.groupBy("digest").agg(F.min("id").alias("id")).where("id IS NOT NULL")
        later = seen.where("id IS NOT NULL").join(first, ["digest", "id"], "left_anti")
        failures = failures.union(later.select("row", F.lit(copies).alias("filter")))
    failures.write.partitionBy("filter").parquet(f"{folder}/failures")
    return seen.select("row", "id", "part"), spark.read.schema("row bigint, filter string").parquet(f"{folder}/failures")


def failure_classes(rows: DataFrame, failures: DataFrame, filters: str) -> DataFrame:
    """``rows`` with ``failed``: a bit for each of ``filters`` that the row fails."""
    classes = rows.withColumn("failed", F.lit(0))
    for bit, name in enumerate(filters):
        failing = failures.where(F.col("filter") == name).select("row")
        hit = classes.join(failing, "row", "left_semi").withColumn("failed", F.col("failed") + F.lit(1 << bit))
        classes = hit.union(classes.join(failing, "row", "left_anti")).checkpoint()
    return classes


def _steps(filters: str) -> list[tuple[str, int, int, int]]:
    """Order, number of the step, bits of the filters before it, and the bit of its own, for all orders."""
    bits = {name: 1 << k for k, name in enumerate(filters)}
    return [
        ("".join(order), k + 1, sum(bits[name] for name in order[:k]), bits[order[k]])
        for order in permutations(filters)
        for k in range(len(filters))
    ]


def audit(
    rows: DataFrame,
    conditions: dict[str, Column],
    copies: str | None,
    labels: dict[str, DataFrame],
    key: str = "doc_id",
    text: str = "text",
    part: str = "source",
) -> DataFrame:
    """Counts for each ``part``, order of the filters and step in it.

    ``conditions`` tell when a row fails a filter, by its one-letter name;
    ``copies`` names one more, for texts that stand under a smaller key too.
    ``labels`` are tables whose first column holds keys; ``<name>_lost`` counts
    the rows removed that have one. Null parts and texts count as empty. Rows
    that repeat a key each count. Without rows there is no result.
    """
    filters = "".join(sorted([*conditions, *([copies] if copies else [])]))
    classes = failure_classes(*failing_ids(rows, conditions, copies, key, text, part), filters)
    marked = [classes.select("part", "failed", F.lit("n").alias("of"))]
    for name, ids in labels.items():
        labelled = classes.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi")
        marked.append(labelled.select("part", "failed", F.lit(name).alias("of")))
    every = marked[0]
    for more in marked[1:]:
        every = every.union(more)
    count = lambda name: F.count_if(F.col("of") == name).alias(name)
    sizes = every.groupBy("part", "failed").agg(*(count(name) for name in ["n", *labels]))

    steps = _steps(filters)
    pairs = sorted({(before, own) for _, _, before, own in steps})
    pair = F.explode(F.array(*(F.struct(F.lit(b).alias("before"), F.lit(o).alias("own")) for b, o in pairs)))
    fails = F.col("failed").bitwiseAND(F.col("own")) > 0
    gone = F.col("failed").bitwiseAND(F.col("before")) > 0
    total = lambda when, n: F.coalesce(F.sum(F.when(when, n)), F.lit(0)).cast("bigint")
    # In one order of k a row is removed by the filter that comes first among those it fails.
    first = F.col("n") * F.lit(factorial(len(filters))) / F.greatest(F.bit_count("failed"), F.lit(1))
    of_pair = (
        sizes.select("*", pair.alias("pair"))
        .select("*", "pair.*")
        .groupBy("part", "before", "own")
        .agg(
            total(~fails & ~gone, F.col("n")).alias("kept"),
            total(fails & ~gone, F.col("n")).alias("removed"),
            total(fails & gone, F.col("n")).alias("redundant"),
            total(F.col("failed") == F.col("own"), F.col("n")).alias("unique_fails"),
            *(total(fails & ~gone, F.col(name)).alias(f"{name}_lost") for name in labels),
            total(fails, first).alias("shapley"),
        )
    )
    order = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, own int")
    return of_pair.join(F.broadcast(order), ["before", "own"]).select(
        "part", "filter_order", "step", *(c for c in of_pair.columns if c not in ("part", "before", "own"))
    )
