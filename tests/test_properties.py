"""Property checks on random small inputs: merge order independence and exact level-wise positions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerorank.operators.keys import greatest_per_key
from aerorank.operators.stats import spearman_with_label

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 2), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 5)),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(rows=rows, seed=st.integers(0, 1000))
def test_greatest_per_key_does_not_depend_on_batch_order(spark, rows, seed):
    import random

    schema = "k int, loaded int, v int, w int"
    whole = greatest_per_key(spark.createDataFrame(rows, schema), ["k"], ["loaded"])
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    half = len(shuffled) // 2
    first = greatest_per_key(spark.createDataFrame(shuffled[:half] or shuffled, schema), ["k"], ["loaded"])
    second = spark.createDataFrame(shuffled[half:] or shuffled, schema)
    merged = greatest_per_key(first.unionByName(second).unionByName(second), ["k"], ["loaded"])
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)


def _average_ranks(values):
    order = sorted(range(len(values)), key=lambda i: values[i])
    ranks = [0.0] * len(values)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and values[order[j + 1]] == values[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def _pearson(a, b):
    n = len(a)
    ma, mb = sum(a) / n, sum(b) / n
    cov = sum((x - ma) * (y - mb) for x, y in zip(a, b))
    va = sum((x - ma) ** 2 for x in a)
    vb = sum((y - mb) ** 2 for y in b)
    return cov / (va * vb) ** 0.5 if va > 0 and vb > 0 else None


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 6), st.integers(0, 1)), min_size=3, max_size=40))
def test_spearman_matches_brute_force(spark, pairs):
    xs, ys = [float(p[0]) for p in pairs], [p[1] for p in pairs]
    df = spark.createDataFrame([("g", x, y) for x, y in zip(xs, ys)], "g string, x double, y int")
    got = spearman_with_label(df, ["g"], "x", "y").collect()
    want = None
    if len(set(xs)) > 1 and len(set(ys)) > 1:
        want = _pearson(_average_ranks(xs), _average_ranks(ys))
    if want is None:
        assert got == []
    else:
        assert len(got) == 1 and abs(got[0]["spearman"] - want) < 1e-9
