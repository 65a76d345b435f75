"""Tables derived once per version of the extracts and kept in the shared folder.

The current flights and the feature table are read by most reports; they are
built once for each version of the extracts and of this package (a
fingerprint of the input files' paths, sizes and modification times and of
the package source) and later reports read the stored copy instead of
rebuilding it inside their own plans.
"""

from __future__ import annotations

import functools
import hashlib
import pathlib
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aerorank.session import hadoop_delete, hadoop_path_exists, hadoop_publish, shared_dir
from aerorank.sources.tables import table_path


# Whoever builds a table renews its claim this often; one left unrenewed for long counts as given up.
RENEW_SECONDS = 5
STALE_SECONDS = 30

# Modules that decide what the stored tables hold.
_DECISIVE = ("columns.py", "functions/*.py", "operators/*.py", "sources/*.py", "plans/*.py")


@functools.lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """A fingerprint of the modules that make stored tables, so that these follow code changes."""
    root = pathlib.Path(__file__).resolve().parents[1]
    digest = hashlib.sha256()
    for path in sorted(p for pattern in _DECISIVE for p in root.glob(pattern) if p.name != "sql.py"):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


@contextmanager
def _claimed(spark: SparkSession, path: str) -> Iterator[bool]:
    """Whether this session may build ``path``; its claim is renewed until the block ends."""
    jvm = spark.sparkContext._jvm
    claim = jvm.org.apache.hadoop.fs.Path(f"{path}.claim")
    fs = claim.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(claim.getParent())
    mine = fs.createNewFile(claim)
    if not mine and fs.exists(claim):
        mine = time.time() - fs.getFileStatus(claim).getModificationTime() / 1000 > STALE_SECONDS
    if not mine:
        yield False
        return
    ended = threading.Event()

    def renew() -> None:
        while not ended.wait(RENEW_SECONDS):
            fs.setTimes(claim, int(time.time() * 1000), -1)

    fs.setTimes(claim, int(time.time() * 1000), -1)
    renewing = threading.Thread(target=renew, daemon=True)
    renewing.start()
    try:
        yield True
    finally:
        ended.set()
        renewing.join()
        fs.delete(claim, False)


def built_once(spark: SparkSession, path: str, marker: str, build: Callable[[str], str]) -> str:
    """``path``, which one session builds while others that need it wait.

    ``build(folder)`` writes below a private folder and returns what to move to
    ``path``, so nobody reads half of it. ``marker`` is a file in ``path`` that
    only a complete result has.
    """
    while not hadoop_path_exists(spark, f"{path}/{marker}"):
        with _claimed(spark, path) as mine:
            if mine and not hadoop_path_exists(spark, f"{path}/{marker}"):
                staged = f"{path}-building-{uuid.uuid4().hex[:12]}"
                hadoop_publish(spark, build(staged), path)
                if hadoop_path_exists(spark, staged):
                    hadoop_delete(spark, staged)
        if not mine:
            time.sleep(1)
    return path


def dataset_key(spark: SparkSession, data_dir: str, extracts: list[str], extra: str = "") -> str:
    """A fingerprint of the named extracts (path, size and modification time of each) and of the code."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [extra, code_fingerprint()]
    for name in extracts:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        status = fs.getFileStatus(path)
        parts.append(f"{path.toString()}|{fs.getContentSummary(path).getLength()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:20]


def stored_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    extracts: list[str],
    build: Callable[[str], str],
) -> DataFrame:
    """Read ``name`` for this version of the extracts, building it first if needed.

    ``build(folder)`` writes the table into a new folder and returns its path.
    """
    path = f"{shared_dir(spark)}/{name}/{dataset_key(spark, data_dir, extracts)}/table"
    return spark.read.parquet(built_once(spark, path, "_SUCCESS", build))
