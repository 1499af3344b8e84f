"""Upserts of teacher-grade submissions: idempotent, order-free, restartable streams."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gradecast.sources.feeds import read_table
from gradecast.sources.store import AssessmentTable, conform_submissions, latest_per_key, LATEST_COLUMNS
from gradecast.streaming.assessments import (
    missing_grade_counts, stream_cohort_cag_counts, stream_latest_assessments, stream_missing_grades, stream_submission_counts,
)

SCHEMA = (
    "entry_id long, candidate_id string, centre_no string, cert_code string, spec_code string, "
    "qualification_level string, cag string, centre_rank int, submitted_at timestamp"
)
T0 = dt.datetime(2020, 6, 1, 9, 0, 0)


def _rows():
    # Made-up submissions: a resubmission, a late row older than its key's latest, a null code and a padded centre.
    return [
        (1, "K1", "0012", "C1", "S1", "A level", "B", 2, T0),
        (2, "K1", "12", "C1", "S1", "A level", "A", 1, T0 + dt.timedelta(days=3)),
        (3, "K1", "12", "C1", "S1", "A level", "C", 5, T0 + dt.timedelta(days=1)),
        (4, "K2", "7", None, "S1", "AS", "U", None, T0),
        (5, "K2", "7", None, "S1", "AS", "E", 3, T0),
        (6, "K3", "A007", "C9", "S9", "GCSE", "X", 1, T0),
    ]


def _snapshot(df):
    return sorted(tuple(r) for r in df.select(*LATEST_COLUMNS).collect())


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    rows = _rows()
    whole = AssessmentTable(spark, str(tmp_path / "whole"))
    whole.merge(spark.createDataFrame(rows, SCHEMA))
    expect = _snapshot(whole.read())
    whole.merge(spark.createDataFrame(rows, SCHEMA))
    assert _snapshot(whole.read()) == expect

    parts = AssessmentTable(spark, str(tmp_path / "parts"))
    for chunk in (rows[3:], rows[1:2], rows[:1], rows[2:3], rows[1:4]):
        parts.merge(spark.createDataFrame(chunk, SCHEMA))
    assert _snapshot(parts.read()) == expect

    direct = latest_per_key(conform_submissions(spark.createDataFrame(rows, SCHEMA)))
    assert _snapshot(direct) == expect
    by_key = {(r[1], r[2], r[5]): r for r in expect}
    assert by_key[("K1", "12", "A level")][0] == 2 and by_key[("K1", "12", "A level")][-1] == 3
    assert by_key[("K2", "7", "AS")][0] == 5  # equal times: the larger entry id
    assert ("K3", "7", "GCSE") in by_key


def test_unfinished_batch_is_ignored(spark, tmp_path):
    table = AssessmentTable(spark, str(tmp_path / "t"))
    table.merge(spark.createDataFrame(_rows()[:2], SCHEMA))
    before = _snapshot(table.read())
    os.makedirs(tmp_path / "t" / "batches" / "late-deadbeef0000")  # a write that stopped half-way
    os.makedirs(tmp_path / "t" / "compacted" / "000000000001-dead" / "rows")
    assert _snapshot(table.read()) == before


def test_merge_writes_only_new_rows_and_compaction_changes_nothing(spark, tmp_path):
    rows, table = _rows(), AssessmentTable(spark, str(tmp_path / "t"))
    table.merge(spark.createDataFrame(rows[:4], SCHEMA))
    table.merge(spark.createDataFrame(rows[2:], SCHEMA))
    assert table.submissions().count() == len(rows)
    for _ in range(2):
        table.merge(spark.createDataFrame(rows[:1], SCHEMA), "batch=1")
    expect = _snapshot(table.read())
    table.compact()
    assert len(table._parts()) == 1 and table.submissions().count() == len(rows)
    assert _snapshot(table.read()) == expect
    table.merge(spark.createDataFrame([(7, "K3", "7", "C9", "S9", "GCSE", "5", 1, T0 + dt.timedelta(days=9))], SCHEMA))
    assert len(table._parts()) == 2 and {r[0] for r in _snapshot(table.read())} == {2, 5, 7}
    table.compact()
    assert len(table._parts()) == 1 and {r[0] for r in _snapshot(table.read())} == {2, 5, 7}


def test_streams_restart_from_stored_progress(spark, data_dir, tmp_path):
    source, grades = str(tmp_path / "incoming"), read_table(spark, os.path.join(data_dir, "sf0.001"), "centre_grades")
    first, second = grades.randomSplit([0.5, 0.5], seed=5)

    def run():
        latest = stream_latest_assessments(spark, source, str(tmp_path / "latest"), str(tmp_path / "progress"))
        return _snapshot(latest), stream_submission_counts(spark, source, str(tmp_path / "days"), str(tmp_path / "day_progress")).agg(F.sum("n_rows")).first()[0]

    first.repartition(3).write.parquet(source)
    assert run() == (_snapshot(latest_per_key(conform_submissions(first))), first.count())
    second.repartition(2).write.mode("append").parquet(source)
    whole = (_snapshot(latest_per_key(conform_submissions(grades))), grades.count())
    assert run() == whole
    assert run() == whole  # nothing new: nothing is counted twice


def test_resubmission_moves_its_cohort_count(spark, tmp_path):
    source = str(tmp_path / "incoming")
    # Made-up grades: the second batch corrects K1 from B to A and adds an off-scale one.
    batches = [[(1, "K1", "12", "C", "S", "A level", "B", 1, T0), (2, "K2", "012", "C", "S", "A level", "B", 2, T0)],
               [(3, "K1", "0012", "C", "S", "A level", "A", 1, T0 + dt.timedelta(days=1)), (4, "K3", "12", "C", "S", "A level", "Q", 1, T0)]]
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(source)
        counts = stream_cohort_cag_counts(spark, source, str(tmp_path / "table"), str(tmp_path / "progress"))
        seen.append({(r.centre_no, r.cag): r.n for r in counts.collect()})
    assert seen == [{("12", "B"): 2}, {("12", "B"): 1, ("12", "A"): 1}]


def test_missing_grades_fall_as_grades_arrive(spark, tmp_path):
    columns = "candidate_id string, centre_no string, entry_code string, level string, private_flag int, centre_type int, age int, n_gcses int, mean_gcse_uk double, mean_gcse_england double, ks2_score double, country string"
    # Made-up entries: K1 twice with two codes, one of them repeated; K2 and K4 once.
    keys = [("K1", "12", "C1", "AS"), ("K1", "12", "C1", "AS"), ("K1", "12", "S1", "AS"), ("K2", "12", "S2", "AS"), ("K4", "9", "C4", "GCSE")]
    entries = spark.createDataFrame([(*k, 0, 1, 17, 5, 50.0, 50.0, None, "England") for k in keys], columns)
    source, seen = str(tmp_path / "incoming"), []
    # The certification code finds C1, so S1 stays open; K2 links by specification; K9 has no entry.
    for rows in ([(1, "K1", "0012", "C1", "S1", "AS", "A", 1, T0), (2, "K9", "12", "C1", "S1", "AS", "A", 1, T0)],
                 [(3, "K2", "12", "XX", "S2", "GCSE", "?", None, T0), (4, "K1", "12", "C1", "S1", "AS", "B", 1, T0)]):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(source)
        counts = stream_missing_grades(spark, source, entries, str(tmp_path / "graded"), str(tmp_path / "progress"))
        seen.append({(r.qualification_level, r.centre_no): (r.n_entries, r.n_missing) for r in counts.collect()})
    assert seen == [{("AS", "12"): (3, 2), ("GCSE", "9"): (1, 1)}, {("AS", "12"): (3, 1), ("GCSE", "9"): (1, 1)}]
    assert {r.n_missing for r in missing_grade_counts(entries, entries).collect()} == {0}
