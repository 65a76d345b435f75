"""From raw documents to token ids: drop poor texts, copies and leaked benchmark items, redact, encode.

Each stage reads what the one before has written. A stage is a function of
``(spark, docs, data_dir)``; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerorank.llm import bpe, classifier, jaccard, leaks, pii
from aerorank.llm.queries import read, tokenizer_path
from aerorank.llm.ship import ship_package
from aerorank.session import run_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts go."""
    ship_package(spark)
    return classifier.classify(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80 % of its 5-word shingles."""
    ship_package(spark)
    groups = jaccard.near_copies(docs).checkpoint()
    first = groups.where("doc_id <=> component_id").groupBy("doc_id").agg(F.count("*").alias("n")).checkpoint()
    kept = docs.alias("d").join(first.select("doc_id").alias("f"), F.expr("d.doc_id <=> f.doc_id"), "left_semi")
    # Rows that repeat an id are told apart by their text.
    return kept if first.where("n > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = leaks.find_leaks(docs, read(spark, data_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data and secrets replaced by their kind."""
    clean = pii.redact(pii.find_spans(docs, model=pii.fit(docs)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    ship_package(spark)
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), tokenizer_path())
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("personal data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``, each over the written result of the one before."""
    docs, folder = read(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
