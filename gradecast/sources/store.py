"""Teacher-grade submissions on plain Parquet, appended batch by batch.

A merge writes only its own batch, into a fresh folder; Spark's commit marks
a finished write with ``_SUCCESS``, and readers skip folders without it. A
merge stopped half-way therefore changes nothing, and running it again gives
the same table. The latest submission of each key is worked out when the
table is read, from distinct submission ids, so the order and the batching
of merges never matter. ``compact`` gathers many small batches into one
folder that readers use in their place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gradecast.functions.columns import normalise_centre_no
from gradecast.session import open_writers
from gradecast.sources.feeds import SCHEMAS

SUBMISSION_KEY = ("candidate_id", "centre_no", "cert_code", "spec_code", "qualification_level")
LATEST_COLUMNS = (
    "entry_id", "candidate_id", "centre_no", "cert_code", "spec_code", "qualification_level", "cag",
    "centre_rank", "submitted_at", "n_submissions",
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, as tables written by Spark are."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return _exists(spark, folder.rstrip("/") + "/_SUCCESS")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Reduce conformed submissions to one row per key: the latest time, then the larger entry id.

    Keys compare nulls as equal (grouping does). ``n_submissions`` counts
    distinct entry ids, so a row that is there twice counts once. Both are
    aggregates, which Spark combines map-side first.
    """
    newest = F.max(F.struct("submitted_at", "entry_id", "cag", "centre_rank"))
    agg = rows.groupBy(*SUBMISSION_KEY).agg(newest.alias("_r"), F.count_distinct("entry_id").cast("bigint").alias("n_submissions"))
    return agg.select("_r.*", *SUBMISSION_KEY, "n_submissions").select(*LATEST_COLUMNS)


def conform_submissions(batch: DataFrame) -> DataFrame:
    """Teacher-grade rows in the feed's columns, with normalised centres."""
    return batch.select(*SCHEMAS["centre_grades"].names).withColumn("centre_no", normalise_centre_no("centre_no"))


def versions(rows: DataFrame) -> DataFrame:
    """Every conformed submission with the time it held: from its own time up to, but not at, that of the next one of its key.

    Of submissions with equal key and time the largest entry id counts. The
    last version of a key has no end; it is the row of ``latest_per_key``.
    """
    newest = F.max(F.struct("entry_id", "cag", "centre_rank"))
    kept = rows.groupBy(*SUBMISSION_KEY, "submitted_at").agg(newest.alias("_r")).select("_r.*", *SUBMISSION_KEY, "submitted_at")
    own = Window.partitionBy(*SUBMISSION_KEY).orderBy("submitted_at")  # a key is one entry: few submissions
    return kept.select(
        "entry_id", *SUBMISSION_KEY, "cag", "centre_rank", F.row_number().over(own).alias("version"),
        F.col("submitted_at").alias("valid_from"), F.lead("submitted_at").over(own).alias("valid_to"),
    )


class AssessmentTable:
    """The latest teacher grade per submission key, kept by appending batches of submissions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _compacted(self) -> str | None:
        """The newest finished compaction; its list of batches is written last."""
        found = [c for c in _children(self.spark, f"{self.path}/compacted") if committed(self.spark, f"{self.path}/compacted/{c}/batches")]
        return f"{self.path}/compacted/{max(found)}" if found else None

    def _parts(self) -> list[str]:
        """Folders that together hold every merged submission."""
        base, covered = self._compacted(), set()
        if base:
            covered = {r.name for r in self.spark.read.schema("name string").parquet(f"{base}/batches").collect()}
        batches = finished_writes(self.spark, f"{self.path}/batches")
        return ([f"{base}/rows"] if base else []) + [path for name, path in batches.items() if name not in covered]

    def submissions(self) -> DataFrame:
        """Every merged submission; a row merged again may be there twice."""
        parts = self._parts()
        if not parts:
            return self.spark.createDataFrame([], SCHEMAS["centre_grades"])
        return self.spark.read.schema(SCHEMAS["centre_grades"]).parquet(*parts)

    def read(self) -> DataFrame:
        """The latest submission of each key."""
        return latest_per_key(self.submissions())

    def versions(self) -> DataFrame:
        """Every submission with the time it held, for reading grades as they stood at any moment."""
        return versions(self.submissions())

    def merge(self, batch: DataFrame, name: str | None = None) -> None:
        """Append a batch of raw teacher-grade rows.

        A batch with a ``name`` is written once, however often it is merged.
        Without one, only rows with an entry id new to the table are written.
        """
        rows = conform_submissions(batch)
        if name is None:
            name = uuid.uuid4().hex
            rows = rows.join(self.submissions().select("entry_id"), "entry_id", "left_anti").select(*rows.columns)
        write_once(rows, f"{self.path}/batches", name)

    def compact(self) -> None:
        """Gather all finished batches in one folder, without repeated rows.

        Gives the same table with fewer files. The small batches stay on disk
        for readers that already opened them.
        """
        base = self._compacted()
        number = int(base.rsplit("/", 1)[1].split("-")[0]) + 1 if base else 1
        target = f"{self.path}/compacted/{number:012d}-{uuid.uuid4().hex}"
        names = list(finished_writes(self.spark, f"{self.path}/batches"))
        self.submissions().distinct().write.parquet(f"{target}/rows")
        self.spark.createDataFrame([(n,) for n in names], "name string").coalesce(1).write.parquet(f"{target}/batches")


def finished_writes(spark: SparkSession, folder: str) -> dict[str, str]:
    """One finished attempt per name written by ``write_once``: its path by name."""
    chosen: dict[str, str] = {}
    for child in sorted(_children(spark, folder)):
        name = child.rsplit("-", 1)[0]
        if name not in chosen and committed(spark, f"{folder}/{child}"):
            chosen[name] = f"{folder}/{child}"
    return chosen


def input_state(spark: SparkSession, path: str) -> str:
    """Text that changes when the files at ``path`` do: place, size, number of files and time of the last change."""
    fs, p, _ = _fs(spark, path)
    held = fs.getContentSummary(p)
    return f"{path} {held.getLength()} {held.getFileCount()} {fs.getFileStatus(p).getModificationTime()}"


def write_once(df: DataFrame, folder: str, name: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as ``<folder>/<name>-<attempt>`` unless a finished attempt exists.

    Replaying the same step after a stop finds the finished attempt and
    writes nothing; an unfinished attempt is ignored, never removed.
    """
    spark = df.sparkSession
    if not any(c.rsplit("-", 1)[0] == name and committed(spark, f"{folder}/{c}") for c in _children(spark, folder)):
        with open_writers(spark):
            df.write.partitionBy(*partition_by).parquet(f"{folder}/{name}-{uuid.uuid4().hex[:12]}")


def read_once_written(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """Union of everything that ``write_once`` finished in ``folder``."""
    chosen = finished_writes(spark, folder)
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*chosen.values())
