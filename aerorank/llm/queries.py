"""The text operations applied to a folder of tables: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``conversations``
as ``<name>.parquet``. Tables are read and processed whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerorank.llm import bpe, chat, classifier, filter_audit, html, jaccard, leaks, licenses, pii, rules, urls, warc, whitening
from aerorank.llm.ship import ship_package
from aerorank.session import run_dir

TOKENIZER = "word_bpe_49k.json"

#: Verdicts for hosts and sections of the crawl.
URL_RULES = [
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality and whether it is kept."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return classifier.classify(docs).select("doc_id", "quality", "kept")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: 85 % of the 4-word shingles in common."""
    return jaccard.near_copies(read(spark, data_dir, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, a row for each of both."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = leaks.find_leaks(docs, read(spark, data_dir, "benchmark")).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", F.col("leak.item").alias("item_id"), "leak.n_shared", "leak.n_grams")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens, with digests of its token ids and of the text decoded from them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, tokenizer_path(), decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts, whether it fails the base rules, and whether it is kept."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rules.judge(docs).select("doc_id", *counts, "base_failed", "kept", "probability")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's main text."""
    pages = html.extract_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation's digests, read back from its training examples."""
    ship_package(conversations.sparkSession)
    return chat.digest_conversations(chat.format_turns(conversations))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return urls.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and lists the records that they hold."""
    path = run_dir(spark, "web_archives")
    warc.write_archives(read(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).drop("payload", "url")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in each document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_spans(docs, model=pii.fit(docs))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    certain = F.filter("pii", lambda s: s["certain"])
    count = lambda kind: F.size(F.filter("pii", lambda s: s["certain"] & (s["kind"] == kind))).cast("bigint")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in pii.BASE), F.sha2(listed(certain), 256).alias("base_sha256"), listed("pii").alias("spans")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's value on every whitened component, with how much of the variance that explains."""
    rows = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit(rows, "embedding")
    explained = F.array(*(F.lit(float(v / fitted.total_variance)) for v in fitted.variances)).cast("array<double>")
    values = whitening.whiten(rows, "embedding", fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return values.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases in each document, and the licenses that it names or quotes."""
    found = licenses.find_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    places = F.flatten(F.transform(F.filter("licenses", lambda m: m["phrase"]), lambda m: m["places"]))
    labels = lambda marks: F.array_join(F.array_sort(F.array_distinct(F.transform(marks, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(F.filter("licenses", lambda m: m["phrase"])).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def quality_filters(text: Column) -> dict[str, Column]:
    """When a text fails each filter: A short, B repetitive, C shouting, D with signs of markup or code."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    share = lambda part, whole: F.struct(part.alias("part"), whole.alias("whole"))
    distinct = F.transform(F.array(words), lambda w: share(F.size(F.array_distinct(w)), F.size(w)))[0]
    return {
        "A": F.size(words) < 50,
        "B": 100 * distinct["part"] < 65 * distinct["whole"],
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source in every order; E removes texts that stand under a smaller id."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    labels = read(spark, data_dir, "labels")
    lost = {"good": labels.where("quality = 1").select("doc_id"), "toxic": labels.where("toxic = 1").select("doc_id")}
    return filter_audit.audit(docs, quality_filters(F.col("text")), "E", lost)
