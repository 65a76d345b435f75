"""Distributed statistics: correlation, quantile bins, histograms and rank correlation.

Every operator here reduces flight-grain rows with associative aggregates
first (map-side combine), and only orders or windows the reduced tables
(distinct values, bins), so no group of raw rows is ever sent to one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerorank.functions import as_col
from aerorank.operators.keys import attach_scalars


def pearson(a, b) -> Column:
    """Pearson correlation aggregate over rows where both sides are non-NULL.

    NULL (never an error) for fewer than two pairs or a constant side.
    """
    a, b = as_col(a).cast("double"), as_col(b).cast("double")
    pa = F.when(b.isNotNull(), a)
    pb = F.when(a.isNotNull(), b)
    sa, sb = F.stddev_pop(pa), F.stddev_pop(pb)
    ok = (F.count(pa) >= 2) & (sa > 0) & (sb > 0)
    return F.when(ok, F.try_divide(F.covar_pop(pa, pb), sa * sb))


# --------------------------------------------------------------------------
# Equal-frequency bins
# --------------------------------------------------------------------------


def _fractions(max_q: int) -> list[Fraction]:
    return sorted({Fraction(j, q) for q in range(1, max_q + 1) for j in range(q + 1)})


def quantile_edges(
    values: DataFrame, x: str, max_q: int, weight: str | None = None, adaptive: bool = True
) -> DataFrame:
    """One row: ``q`` and the sorted, de-duplicated bin edges.

    ``q`` is min(max_q, distinct values) when ``adaptive``, else ``max_q``.

    Edges are the exact quantiles at j/q (linear interpolation at p x (n - 1)).
    ``values`` may be pre-aggregated, with ``weight`` counting each value.
    All candidate probabilities for q = 1..max_q are computed in one pass.
    """
    fr = _fractions(max_q)
    pos = {f: i for i, f in enumerate(fr)}
    probs = F.array(*[F.lit(float(f)) for f in fr])
    v = F.col(x).cast("double")
    freq = F.col(weight).cast("bigint") if weight else F.lit(1)
    stats = values.where(F.col(x).isNotNull()).agg(
        F.count_distinct(F.col(x)).alias("_distinct"),
        F.percentile(v, probs, freq).alias("_all"),
    )
    q = (F.least(F.lit(max_q), F.col("_distinct")) if adaptive else F.lit(max_q)).cast("int")
    pick = F.lit(None).cast("array<double>")
    for qq in range(max_q, 0, -1):
        idx = [pos[Fraction(j, qq)] for j in range(qq + 1)]
        pick = F.when(q == qq, F.array(*[F.col("_all")[i] for i in idx])).otherwise(pick)
    return stats.select(q.alias("q"), F.array_distinct(pick).alias("edges"))


def bin_of(x, edges) -> Column:
    """Bin number for right-closed bins over sorted edges; the minimum falls in bin 1."""
    xv = as_col(x).cast("double")
    return F.when(
        xv.isNotNull(), F.greatest(F.size(F.filter(as_col(edges), lambda e: e < xv)), F.lit(1))
    ).cast("int")


def equal_frequency_bins(df: DataFrame, x: str, max_q: int, adaptive: bool = True) -> tuple[DataFrame, DataFrame]:
    """Assign each row of ``df`` an equal-frequency bin of ``x``.

    q is min(max_q, distinct values) when ``adaptive``, else max_q.
    Returns ``(binned, bins)``: ``binned`` is ``df`` plus ``load_bin_no``
    (NULL for NULL x; NULL for every row when x has at most one distinct
    value), and ``bins`` has one row per bin with ``bin_lower`` and
    ``bin_upper``, empty bins included. Values are reduced to distinct values before the
    edges and the value-to-bin map are built, and the map is joined back by
    value.
    """
    distinct = df.where(F.col(x).isNotNull()).groupBy(x).agg(F.count(F.lit(1)).alias("_n"))
    edges = quantile_edges(distinct, x, max_q, weight="_n", adaptive=adaptive)
    usable = edges.where(F.size("edges") >= 2)
    value_bins = attach_scalars(distinct.select(x), usable).select(
        x, bin_of(F.col(x), F.col("edges")).alias("load_bin_no")
    )
    binned = df.join(value_bins, on=x, how="left")
    bins = usable.select(
        F.posexplode(F.slice("edges", 2, F.size("edges") - 1)).alias("i", "bin_upper"),
        "edges",
    ).select(
        (F.col("i") + 1).cast("int").alias("load_bin_no"),
        F.element_at("edges", F.col("i") + 1).alias("bin_lower"),
        F.col("bin_upper"),
    )
    return binned, bins


# --------------------------------------------------------------------------
# Equal-width histogram
# --------------------------------------------------------------------------


def equal_width_histogram(df: DataFrame, x: str, n_bins: int) -> DataFrame:
    """Counts of non-NULL ``x`` in ``n_bins`` equal-width bins from its minimum to its maximum.

    A bin holds ``lower <= x < upper``; the last also holds the maximum. When
    min = max the range is widened by 0.5 each way. Empty bins show 0; no
    rows when there is no value.
    """
    v = F.col(x).cast("double")
    vals = df.select(v.alias("_x")).where(F.col("_x").isNotNull())
    lohi = vals.agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"), F.count("_x").alias("_cnt"))
    same = F.col("_lo0") == F.col("_hi0")
    bounds = lohi.where(F.col("_cnt") > 0).select(
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins)))

    def lower(b):
        return F.col("_lo") + (b - 1) * F.col("_w")

    # First guess from the division, then correct it against the exact edge
    # expressions the report prints, so the count of a bin always agrees with
    # its printed bounds.
    guess = (F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")) + 1).cast("int")
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(n_bins))
    fixed = (
        F.when((guess > 1) & (F.col("_x") < lower(guess)), guess - 1)
        .when((guess < n_bins) & (F.col("_x") >= lower(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = attach_scalars(vals, bounds).select(fixed.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("flights")
    )
    grid = bounds.select(F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"), "_lo", "_w")
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            lower(F.col("bin")).alias("bin_lower"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_upper"),
            F.coalesce(F.col("flights"), F.lit(0)).cast("bigint").alias("flights"),
        )
    )


# --------------------------------------------------------------------------
# Rank correlation against a 0/1 label
# --------------------------------------------------------------------------


def spearman_with_label(
    long: DataFrame, group: list[str], x: str, label: str, min_values: int = 3
) -> DataFrame:
    """Spearman correlation of ``x`` with a 0/1 ``label`` per group.

    Each side needs at least ``min_values`` non-NULL values and non-zero
    variance (checked on its own values); ranks are tie-averaged and taken
    over rows where both are non-NULL; a NULL correlation gives no row.

    Rows are first reduced to one row per (group, distinct x) with counts of
    pairs and positives. Average ranks follow from running counts over those
    distinct values, and the label's ranks from its two class sizes, so the
    correlation is exact without ever sorting a group's raw rows.
    """
    xv = F.col(x).cast("double")
    lab = F.col(label).cast("double")
    per_value = long.select(*group, xv.alias("_x"), lab.alias("_y")).groupBy(*group, "_x").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("_y").alias("_pairs"),
        F.sum("_y").alias("_pos"),
        F.min("_y").alias("_ymin"),
        F.max("_y").alias("_ymax"),
    )
    checks = per_value.groupBy(*group).agg(
        F.sum(F.when(F.col("_x").isNotNull(), F.col("_rows"))).alias("_nx"),
        F.min("_x").alias("_xmin"),
        F.max("_x").alias("_xmax"),
        F.sum("_pairs").alias("_ny"),
        F.min("_ymin").alias("_ylo"),
        F.max("_ymax").alias("_yhi"),
    )
    pairs = per_value.where(F.col("_x").isNotNull() & (F.col("_pairs") > 0))
    by_value = Window.partitionBy(*group).orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    ranked = pairs.select(
        *group,
        "_pairs",
        "_pos",
        (F.sum("_pairs").over(by_value) - F.col("_pairs") + (F.col("_pairs") + 1) / 2.0).alias("_rx"),
        F.sum("_pairs").over(whole).alias("_n"),
        F.sum("_pos").over(whole).alias("_n1"),
    )
    m = (F.col("_n") + 1) / 2.0
    n0 = F.col("_n") - F.col("_n1")
    r0 = (n0 + 1) / 2.0
    r1 = n0 + (F.col("_n1") + 1) / 2.0
    dx = F.col("_rx") - m
    rho = ranked.groupBy(*group).agg(
        F.sum(dx * (F.col("_pos") * (r1 - m) + (F.col("_pairs") - F.col("_pos")) * (r0 - m))).alias("_cov"),
        F.sum(F.col("_pairs") * dx * dx).alias("_vx"),
        F.first(F.col("_n1") * (r1 - m) * (r1 - m) + n0 * (r0 - m) * (r0 - m)).alias("_vy"),
    )
    ok = (
        (F.col("_nx") >= min_values)
        & (F.col("_xmin") < F.col("_xmax"))
        & (F.col("_ny") >= min_values)
        & (F.col("_ylo") < F.col("_yhi"))
    )
    value = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return (
        checks.where(ok)
        .join(rho, group, "inner")
        .select(*group, value.alias("spearman"))
        .where(F.col("spearman").isNotNull())
    )
