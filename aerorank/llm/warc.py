"""Web archives in which a payload that occurs several times is stored once.

Archives are gzip files of WARC records. They are written and read by Spark's
text source, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_BYTES = 1000
_BREAK = "\r\n"


def resolve_revisits(headers: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``headers`` with ``record_type`` and ``refers_to``.

    ``headers`` has ``page_id``, ``payload_digest`` and ``payload_bytes``. Of
    the rows with one digest, those with the largest ``page_id`` are responses,
    the others revisit it. Payloads under ``least_bytes`` are always responses,
    and so are rows whose page_id is null.
    """
    large = F.col("payload_bytes") >= least_bytes
    originals = headers.where(large).groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    originals = originals.where("n > 1").drop("n")
    revisits = large & (F.col("page_id") < F.col("original"))
    return headers.join(originals, "payload_digest", "left").select(
        *headers.columns,
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("original")).alias("refers_to"),
    )


def _record(date: str) -> Column:
    """A page's record: headers, an empty line, and the payload unless it is a revisit."""
    revisit = F.col("record_type") == "revisit"
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK)), F.lit(""))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(f"WARC/1.0{_BREAK}"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        line("WARC-Refers-To", urn("refers_to")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string"))),
        F.lit(_BREAK),
        F.when(revisit, F.lit("")).otherwise(F.col("html")),
    )


def write_archives(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``path``.

    A null html is an empty payload; a null url or page_id leaves its header out.
    """
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns(
        {"payload_digest": F.sha1(F.encode("html", "UTF-8")), "payload_bytes": F.octet_length("html").cast("bigint")}
    )
    # Only headers are shuffled by digest; a page then finds its own by page_id, or is a response if none revisits.
    headers = resolve_revisits(rows.select("page_id", "payload_digest", "payload_bytes"))
    revisits = headers.where("record_type = 'revisit'").select("page_id", "payload_digest", "refers_to").distinct()
    rows = rows.join(revisits, ["page_id", "payload_digest"], "left")
    rows = rows.withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.select(_record(stamp).alias("value")).write.option("lineSep", _BREAK * 2).option("compression", "gzip").text(path)


_FIELDS = {
    "page_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "payload_bytes": "WARC-Payload-Length",
    "payload_digest": "WARC-Payload-Digest",
    "record_type": "WARC-Type",
    "refers_to": "WARC-Refers-To",
}
_NUMBERS = ("page_id", "payload_bytes", "refers_to")


def _parse(lines: Iterator[str]) -> Iterator[dict]:
    """Records from the lines of an archive; a payload may itself contain line breaks and headers."""
    for line in lines:
        if line != "WARC/1.0":
            continue
        headers = dict(part.split(": ", 1) for part in iter(lambda: next(lines), ""))
        size, parts, got = int(headers["Content-Length"]), [], -len(_BREAK)
        while got < size:
            parts.append(next(lines))
            got += len(parts[-1].encode()) + len(_BREAK)
        row: dict = {name: headers.get(header) for name, header in _FIELDS.items()}
        for name in _NUMBERS:
            row[name] = int(re.sub(r"^<urn:page:|>$", "", row[name])) if row[name] else None
        yield row | {"payload_digest": row["payload_digest"].removeprefix("sha1:"), "payload": _BREAK.join(parts)}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the archives in ``path``, with the headers and the ``payload`` (empty for revisits)."""
    names = [*_FIELDS, "payload"]
    kinds = [pa.int64() if n in _NUMBERS else pa.string() for n in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch.column(0).to_pylist())
        rows, size = [], 0
        for row in _parse(lines):
            rows.append(row)
            size += len(row["payload"])
            if size > 1 << 23 or len(rows) == 10_000:
                yield _batch(rows)
                rows, size = [], 0
        yield _batch(rows)

    def _batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)], names)

    schema = ", ".join(f"{n} {'bigint' if n in _NUMBERS else 'string'}" for n in names)
    return spark.read.option("lineSep", _BREAK).text(path).mapInArrow(run, schema)
