"""Where the library keeps its tables, and how it cuts long lineages.

Tables written by jobs (ingested feeds, prepared history, predictions,
merged submissions) live under one shared folder:

1. the ``gradecast.table.dir`` setting when given, else
2. a ``gradecast`` folder inside ``spark.checkpoint.dir``, else
3. a ``gradecast`` folder inside ``spark.sql.warehouse.dir``.

On a cluster all three name shared storage, never a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

TABLE_DIR_KEY = "gradecast.table.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = _conf(spark, "spark.checkpoint.dir")
    if value:
        return value
    try:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        return jdir.get() if jdir.isDefined() else None
    except Exception:
        return None


def table_root(spark: SparkSession) -> str:
    """Root folder for the tables this library writes."""
    explicit = _conf(spark, TABLE_DIR_KEY)
    if explicit:
        return explicit.rstrip("/")
    ck = checkpoint_dir(spark)
    if ck:
        return ck.rstrip("/") + "/gradecast"
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/gradecast"


def source_tag(source: str) -> str:
    """Short stable tag of an input location, so tables of different inputs never mix."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def table_path(spark: SparkSession, source: str, name: str) -> str:
    """Location of table ``name`` derived from the feeds at ``source``."""
    return f"{table_root(spark)}/{source_tag(source)}/{name}"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the checkpoint folder, else the table root."""
    ck = checkpoint_dir(spark)
    return (ck.rstrip("/") + "/gradecast-scratch") if ck else table_root(spark) + "/scratch"


@contextmanager
def open_writers(spark: SparkSession, files: int = 64) -> Iterator[None]:
    """Let writes into partition folders keep up to ``files`` files open in a task.

    Without this, a task holds and sorts all its rows to write one folder
    after another. The session's own setting is put back afterwards.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(files))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialise(df: DataFrame, name: str = "step", by: str | None = None) -> DataFrame:
    """Write a result that later steps reuse and read it back.

    The table goes to a fresh folder under the shared scratch root, so the
    downstream plan starts from a plain scan: planning stays small, and an
    executor lost later never forces the upstream work to run again. Steps
    that need one value of the column ``by`` read only the files of that value.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/{uuid.uuid4().hex}/{name}"
    if by is not None:
        with open_writers(spark):
            df.write.option("compression", "zstd").partitionBy(by).parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Cut a long lineage with a reliable checkpoint in the cluster's checkpoint folder.

    Used by iterative jobs whose plans grow each round. The result is
    persisted first so the checkpoint does not compute it twice. Without a
    checkpoint folder the persisted result is returned.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(df.sparkSession):
        return kept.checkpoint(eager=True)
    return kept
