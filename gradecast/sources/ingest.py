"""Feeds kept as conformed tables, each written once for each state of its input."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.sources.feeds import conform_entries, conform_history, read_csv_feed, read_table, unreadable_numbers
from gradecast.sources.store import finished_writes, input_state, write_once

log = logging.getLogger(__name__)

#: Partition folder of a row: its series, so named that a missing series, a blank one and one made of digits stay apart.
SERIES_FOLDER = "series_folder"


def keep_table(df: DataFrame, folder: str, inputs: Iterable[str], partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` under ``folder`` unless that was finished before for the same state of its input files, and read it back.

    A write that stopped half-way is ignored, so a rerun gives the same table.
    """
    spark = df.sparkSession
    name = hashlib.sha1("\n".join(input_state(spark, p) for p in inputs).encode()).hexdigest()
    write_once(df, folder, name, partition_by)
    return spark.read.schema(df.schema).parquet(finished_writes(spark, folder)[name])


def keep_history(conformed: DataFrame, folder: str, inputs: Iterable[str]) -> DataFrame:
    """The conformed history, partitioned by series."""
    series = F.coalesce(F.concat(F.lit("series "), "series"), F.lit("none"))
    return keep_table(conformed.withColumn(SERIES_FOLDER, series), folder, inputs, (SERIES_FOLDER,)).select(*conformed.columns)


def ingest_results_history(spark: SparkSession, source_folder: str, target_path: str) -> DataFrame:
    """Read the past-results feed and keep the conformed history."""
    conformed = conform_history(read_table(spark, source_folder, "results_history"))
    return keep_history(conformed, target_path, [f"{source_folder.rstrip('/')}/results_history.parquet"])


def ingest_exam_entries(spark: SparkSession, source_folder: str, target_path: str) -> DataFrame:
    """Read this year's entry feed and keep the conformed entries table."""
    conformed = conform_entries(read_table(spark, source_folder, "exam_entries"))
    return keep_table(conformed, target_path, [f"{source_folder.rstrip('/')}/exam_entries.parquet"])


def ingest_history_files(spark: SparkSession, paths: Iterable[str], target_path: str) -> DataFrame:
    """Stack past results from headed CSV files into the conformed history table.

    Columns are bound by name, so files may order them differently. Number
    cells that cannot be read become null; all of them are kept, with column,
    text and count, in a table beside the history, whose place is logged.
    """
    paths = list(paths)
    cells_path = f"{target_path.rstrip('/')}-unreadable"
    cells = keep_table(unreadable_numbers(spark, paths, "results_history"), cells_path, paths)
    total = cells.agg(F.sum("n")).first()[0]
    if total:
        log.warning("%s number cells could not be read; see %s", total, cells_path)
    return keep_history(conform_history(read_csv_feed(spark, paths, "results_history")), target_path, paths)
