"""Live teacher-grade submissions: latest grade per entry, counts per day and cohort.

Each job reads submissions with ``readStream`` and hands every micro-batch
to ``foreachBatch``. Progress lives in the query's checkpoint folder, and
every batch write is idempotent (see ``gradecast.sources.store``), so a
restart after a stop replays at most the unfinished batch without counting
a row twice. Late and out-of-order rows are handled by the merge rule
(latest submission time wins), not dropped by a watermark: a late
resubmission must still replace the grade it supersedes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gradecast.functions.columns import normalise_centre_no
from gradecast.operators.allocate import points_by_level
from gradecast.operators.linking import grades_for_link, link_assessments
from gradecast.sources.feeds import SCHEMAS
from gradecast.sources.store import AssessmentTable, read_once_written, write_once


def submission_stream(spark: SparkSession, source: str | tuple[str, str], max_files_per_trigger: int = 1000) -> DataFrame:
    """Teacher-grade submissions as a stream of Parquet files.

    ``source`` is a folder that receives submission files, or a pair
    (folder, file-name pattern) to pick some files of a shared folder.
    """
    reader = spark.readStream.schema(SCHEMAS["centre_grades"]).option("maxFilesPerTrigger", max_files_per_trigger)
    if isinstance(source, tuple):
        folder, pattern = source
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    return reader.parquet(source)


def batch_name(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_latest_assessments(spark: SparkSession, source: str | tuple[str, str], table_path: str, checkpoint: str) -> DataFrame:
    """Append every micro-batch to the assessment table; returns the latest submission per key."""
    table = AssessmentTable(spark, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_name(batch_id))

    _run(submission_stream(spark, source), handle, checkpoint)
    return table.read()


def cohort_cag_counts(latest: DataFrame) -> DataFrame:
    """Latest valid teacher grades per (level, centre, spec code, grade)."""
    valid = latest.where(F.col("spec_code").isNotNull() & points_by_level("qualification_level", "cag").isNotNull())
    return valid.groupBy("qualification_level", "centre_no", "spec_code", "cag").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def stream_cohort_cag_counts(spark: SparkSession, source: str | tuple[str, str], table_path: str, checkpoint: str) -> DataFrame:
    """Cohort-grade counts of the latest grades, current with every batch that has arrived.

    The counts are taken from the assessment table when they are read, so a
    resubmission moves its entry from the old grade to the new one.
    """
    return cohort_cag_counts(stream_latest_assessments(spark, source, table_path, checkpoint))


ENTRY_KEY = ["candidate_id", "centre_no", "entry_code"]


def missing_grade_counts(entries: DataFrame, graded: DataFrame) -> DataFrame:
    """Per level and centre: distinct entries, and those without a row in ``graded`` (keys may repeat there)."""
    wanted = entries.select(F.col("level").alias("qualification_level"), *ENTRY_KEY).distinct()
    found = graded.select(*ENTRY_KEY).distinct().withColumn("_graded", F.lit(True))
    return wanted.join(found, ENTRY_KEY, "left").groupBy("qualification_level", "centre_no").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_if(F.col("_graded").isNull()).alias("n_missing")
    )


def stream_missing_grades(spark: SparkSession, source: str | tuple[str, str], entries: DataFrame, graded_path: str, checkpoint: str) -> DataFrame:
    """Entries per level and centre that still lack a teacher grade, while grades arrive.

    ``entries`` are this year's conformed entries. Each batch is linked to
    them and leaves only the keys of the entries that it grades, written once
    under its batch id; late rows and resubmissions grade an entry once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        linked = link_assessments(grades_for_link(batch, None), entries)
        write_once(linked.where("link_tier is not null").select(*ENTRY_KEY).distinct(), graded_path, batch_name(batch_id))

    _run(submission_stream(spark, source), handle, checkpoint)
    graded = read_once_written(spark, graded_path, "candidate_id string, centre_no string, entry_code string")
    return missing_grade_counts(entries, graded)


SUBMISSION_DAY_SCHEMA = T.StructType([
    T.StructField("qualification_level", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("candidate_id", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])


def stream_submission_counts(spark: SparkSession, source: str | tuple[str, str], partials_path: str, checkpoint: str) -> DataFrame:
    """Submissions and distinct candidates per level and UTC day, late rows included.

    Each batch writes its partial counts per (level, day, candidate) once,
    under its batch id; the result adds the partials up, so a later row for
    an earlier day updates that day.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        day = utc_day("submitted_at")
        part = batch.groupBy("qualification_level", day.alias("day"), "candidate_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows")
        )
        write_once(part, partials_path, batch_name(batch_id))

    _run(submission_stream(spark, source), handle, checkpoint)
    partials = read_once_written(spark, partials_path, SUBMISSION_DAY_SCHEMA)
    return submission_day_counts(partials)


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def submission_day_counts(partials: DataFrame) -> DataFrame:
    """Add up per-batch partials into rows and distinct candidates per level and day."""
    return partials.groupBy("qualification_level", "day").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count_distinct("candidate_id").cast("bigint").alias("n_candidates"),
    )


def sittings(submissions: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Group each centre's submissions into sittings: a row less than the gap after the one before belongs to the same one.

    Rows are reduced to one per centre and time before they are ordered.
    """
    times = submissions.groupBy("centre_no", "submitted_at").agg(F.sum("n_rows").alias("n_rows"))
    own = Window.partitionBy("centre_no").orderBy("submitted_at")
    apart = F.unix_micros("submitted_at") - F.unix_micros(F.lag("submitted_at").over(own)) >= gap_minutes * 60_000_000
    begins = times.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_sitting", F.sum("_new").over(own))
    per_sitting = begins.groupBy("centre_no", "_sitting").agg(F.min("submitted_at").alias("started_at"), F.max("submitted_at").alias("ended_at"), F.sum("n_rows").alias("n_rows"))
    placed = submissions.select("centre_no", "submitted_at", "candidate_id").join(begins.select("centre_no", "submitted_at", "_sitting"), ["centre_no", "submitted_at"])
    candidates = placed.groupBy("centre_no", "_sitting").agg(F.count_distinct("candidate_id").alias("n_candidates"))
    return per_sitting.join(candidates, ["centre_no", "_sitting"]).drop("_sitting")


def stream_sittings(spark: SparkSession, source: str | tuple[str, str], partials_path: str, checkpoint: str, gap_minutes: int = 60) -> DataFrame:
    """Each centre's sittings, while submissions arrive.

    A batch leaves its rows per centre, time and candidate, once under its
    batch id. Sittings are cut when they are read, so a late row may lengthen
    one, join two, or form its own.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(normalise_centre_no("centre_no").alias("centre_no"), "submitted_at", "candidate_id").agg(F.count(F.lit(1)).alias("n_rows"))
        write_once(rows, partials_path, batch_name(batch_id))

    _run(submission_stream(spark, source), handle, checkpoint)
    rows = read_once_written(spark, partials_path, "centre_no string, submitted_at timestamp, candidate_id string, n_rows long")
    return sittings(rows, gap_minutes)
