"""Personal data and secrets in texts, found and redacted with SQL expressions alone.

Generators propose spans generously, and spans of different kinds may overlap.
Those that meet their kind's definition (an address's form, a card's check
digit) are certain. Boosted trees judge the rest by format and context; they
learn from half of all spans, and spans above a threshold calibrated on the
other half are added. The trees become one SQL expression, so that spans
stay inside their rows and nothing is shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECISION = 0.98
ROWS_PER_PARTITION = 100_000

#: Pattern of each generator. Boundaries in front and possessive counts keep a search linear on any text
#: without changing which spans are found from left to right.
GENERATORS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+",
}
BASE = ("email", "ip", "card", "phone")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_NAMED = r"(?i)(?:token|secret|passw(?:or)?d|api.?key|access.?key|credential)s?[\x20\"']*[:=][\x20\"']*$"
FEATURES = ("kind", "valid", "size", "digits", "letters", "capitals", "hex", "quoted", "assigned", "spaced")


def _valid(kind: str, value: Column) -> Column:
    """Whether a proposed span meets its kind's definition; for secrets, whether it mixes letters and digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
        "secret": value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
    }[kind]


def _proposed(kind: str, text: Column) -> Column:
    """Spans of one generator: kind, start, end, value, and what stands before and after.

    Splitting at the pattern gives the texts between the matches, so positions
    are sums of lengths.
    """
    pattern = F.lit(GENERATORS[kind])
    gaps, hits = F.split(text, GENERATORS[kind], -1), F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(
            F.lit(BASE.index(kind) if kind in BASE else len(BASE)).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            part["hit"].alias("value"),
            F.right(part["gap"], F.lit(32)).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.expr("CAST(array() AS array<struct<kind:int,start:int,end:int,value:string,before:string>>)")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    rare = F.contains(text, F.lit("@")) if kind == "email" else text.rlike("[0-9]")
    return F.when(rare, F.filter(found, lambda s: s["value"].isNotNull())).otherwise(none)


def _features(span: Column) -> dict[str, Column]:
    value, before = span["value"], span["before"]
    size = F.length(value)
    share = lambda signs: F.length(F.regexp_replace(value, f"[^{signs}]", "")) / size
    valid = F.lit(False)
    for k, kind in enumerate(GENERATORS):
        valid = F.when(span["kind"] == k, _valid(kind, value)).otherwise(valid)
    return {
        "kind": span["kind"].cast("double"),
        "valid": valid.cast("double"),
        "size": size.cast("double"),
        "digits": share("0-9"),
        "letters": share("A-Za-z"),
        "capitals": share("A-Z"),
        "hex": share("0-9a-fA-F"),
        "quoted": before.rlike("[\"'`]$").cast("double"),
        "assigned": before.rlike("[:=][\\x20\"'`]*$").cast("double"),
        "spaced": before.rlike("(?:^|\\s)$").cast("double"),
    }


def propose(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``proposed``: the spans of all generators with their features."""
    source = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    lists = docs.withColumns({f"_{kind}": _proposed(kind, source) for kind in GENERATORS})
    spans = F.concat(*(f"_{kind}" for kind in GENERATORS))
    featured = F.transform(spans, lambda s: F.struct(s.alias("span"), F.struct(*(c.alias(n) for n, c in _features(s).items())).alias("f")))
    return lists.withColumn("proposed", featured).drop(*(f"_{kind}" for kind in GENERATORS))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as text, with their weights, and the least score of an added span."""

    trees: tuple[tuple[str, float], ...]
    threshold: float

    def score(self, features: Column) -> Column:
        return sum((weight * _tree(tree.splitlines()[1:], features) for tree, weight in self.trees), F.lit(0.0))


def _tree(lines: list[str], features: Column) -> Column:
    """The SQL expression of a tree that is given as indented lines: If, its branch, Else, its branch, or Predict."""
    head = lines[0].strip()
    if head.startswith("Predict"):
        return F.lit(float(head.split(":")[1]))
    indent = lines[0][: len(lines[0]) - len(lines[0].lstrip())]
    other = next(k for k, line in enumerate(lines) if line.startswith(f"{indent}Else"))
    feature, limit = re.search(r"feature (\d+) <= (\S+)\)", head).groups()
    test = features[FEATURES[int(feature)]] <= float(limit)
    return F.when(test, _tree(lines[1:other], features)).otherwise(_tree(lines[other + 1 :], features))


def fit(docs: DataFrame, text: str = "text") -> SpanModel | None:
    """A model of spans like those in ``docs``; None if there are no positive or no negative ones to learn from.

    All spans of all rows count; those with equal features are one weighted
    row. A span of a defined kind is positive if it meets the definition. A
    secret is positive if it is named as one (``token = ...``); the name is no
    feature, so the trees learn what such strings look like elsewhere.
    """
    spans = propose(docs.select(F.col(f"`{text}`").alias("text"))).select(F.explode("proposed").alias("p"))
    label = F.when(F.col("p.span.kind") < len(BASE), F.col("p.f.valid")).otherwise(F.col("p.span.before").rlike(_NAMED).cast("double"))
    spans = spans.select("p.f.*", label.alias("label"), (F.abs(F.xxhash64("p.span.value")) % 2).alias("half"))
    alike = spans.groupBy(*FEATURES, "label", "half").agg(F.count("*").cast("double").alias("n"))
    alike = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(alike).cache()
    try:
        # Each level of a tree is a job over all partitions, so there are only as many as the rows fill.
        few = alike.coalesce(1 + alike.count() // ROWS_PER_PARTITION)
        train, held = few.where("half = 0"), few.where("half = 1")
        if train.agg(F.count_distinct("label")).first()[0] < 2:
            return None
        model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.5, seed=1, weightCol="n").fit(train)
        raw = vector_to_array("rawPrediction")[1]
        scored = model.transform(held).groupBy(F.round(raw, 1).alias("score")).agg(F.sum(F.col("label") * F.col("n")).alias("hits"), F.sum("n").alias("n"))
        threshold, hits, n = float("inf"), 0.0, 0
        for row in scored.orderBy(F.desc("score")).collect():
            hits, n = hits + row["hits"], n + row["n"]
            if hits >= PRECISION * n:
                threshold = row["score"] - 0.05
        trees = zip((t.toDebugString for t in model.trees), model.treeWeights, strict=True)
        # A classifier's raw score is twice the sum of its trees; the expression leaves the factor out.
        return SpanModel(tuple((t, 2 * w) for t, w in trees), threshold)
    finally:
        alike.unpersist()


def find_spans(docs: DataFrame, text: str = "text", model: SpanModel | None = None) -> DataFrame:
    """``docs`` with ``pii``: the spans of personal data in each text, by start and kind.

    Each has ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``certain``. Certain spans meet a kind's definition and may overlap; spans
    that the model adds overlap none of them. Null and empty texts have none.
    """
    certain = lambda p: (p["span"]["kind"] < len(BASE)) & (p["f"]["valid"] == 1)
    # The columns of docs stay together, so that none can clash with those added here.
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own"), F.col(f"`{text}`").alias("text"))
    found = propose(own).withColumn("_sure", F.filter("proposed", certain))
    more = F.array().cast(found.schema["proposed"].dataType)
    if model:
        apart = lambda p: ~F.exists("_sure", lambda q: (p["span"]["start"] < q["span"]["end"]) & (q["span"]["start"] < p["span"]["end"]))
        more = F.filter("proposed", lambda p: ~certain(p) & (model.score(p["f"]) >= model.threshold) & apart(p))
    kinds = F.array(*(F.lit(k) for k in GENERATORS))

    def plain(sure: bool):
        return lambda p: F.struct(
            p["span"]["start"].alias("start"),
            p["span"]["kind"].alias("order"),
            F.get(kinds, p["span"]["kind"]).alias("kind"),
            p["span"]["end"].alias("end"),
            F.lit(sure).alias("certain"),
        )

    spans = F.array_sort(F.concat(F.transform("_sure", plain(True)), F.transform(more, plain(False))))
    return found.select("own", spans.alias("pii")).select(*(F.col("own")[c].alias(c) for c in docs.columns if c != "pii"), "pii")


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """The texts of ``find_spans`` with each span replaced by its kind in brackets; overlapping spans become one."""
    source = F.col(f"`{text}`")

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(source, done["at"] + 1, span["start"] - done["at"])
        mark = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], F.array(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    whole = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(source, done["at"] + 1, F.length(source)))
    return found.withColumn(text, F.when(F.size("pii") > 0, F.aggregate("pii", start, step, whole)).otherwise(source))
