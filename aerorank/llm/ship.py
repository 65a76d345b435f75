"""Sending this package to the executors, so that a job runs where it is not installed."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_SENT: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Gives the tasks of this session's application the package's source, once."""
    context = spark.sparkContext
    if context.applicationId not in _SENT:
        root = Path(__file__).resolve().parents[2]
        folder = tempfile.mkdtemp(prefix="aerorank-source-")
        context.addPyFile(shutil.make_archive(f"{folder}/aerorank_source", "zip", root, "aerorank"))
        _SENT.add(context.applicationId)
