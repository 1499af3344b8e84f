"""Full runs give each entry one grade; tables and streams keep every row."""

import pytest
from pyspark.sql import functions as F

from gradecast.plans import catalogue as C
from gradecast.plans.standardise import final_grades
from gradecast.sources.feeds import read_csv_feed, unreadable_numbers, write_table


@pytest.fixture(scope="module", params=["A level", "AS", "GCSE"])
def run(request, spark, data_dir):
    return C._run(spark, f"{data_dir}/sf0.01", request.param)[1]


def test_one_grade_per_entry(run, spark, data_dir):
    key = ["entry_id", "subject"]
    for rows in (run.marks, run.calibration, final_grades(run)):
        assert rows.count() == rows.select(*key).distinct().count()
    latest = C._latest_grades(spark, f"{data_dir}/sf0.01").select("entry_id")
    assert final_grades(run).join(latest, "entry_id", "left_anti").isEmpty()


def test_plan_of_final_grades_stays_small(run):
    plan = run.final._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("FileScan") < 20


def test_streams_read_a_folder_of_part_files(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{source}/centre_grades.parquet").repartition(3).write.parquet(str(tmp_path / "centre_grades.parquet"))
    for job in (C.stream_latest_assessment, C.stream_submission_counts, C.stream_cohort_cag_counts):
        one, parts = job(spark, source), job(spark, str(tmp_path))
        assert one.count() == parts.count() > 0
        assert one.exceptAll(parts.select(*one.columns)).isEmpty()


def test_written_tables_keep_text_and_earlier_results(spark, tmp_path):
    first = write_table(spark.createDataFrame([(1, "2019"), (2, ""), (3, None), (4, "June 2019")], "entry_id long, series string"), str(tmp_path))
    write_table(first.where("entry_id = 1"), str(tmp_path))
    assert sorted(map(tuple, first.collect())) == [(1, "2019"), (2, ""), (3, None), (4, "June 2019")]


def test_jobs_open_only_their_tables(spark, data_dir, tmp_path):
    for name in ("results_history", "centre_renumbers", "subject_codes", "dlp_centres", "exam_entries", "centre_grades"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/sf0.001/{name}.parquet")
    for job in (C.min_subject_size, C.cohort_weights, C.centre_current_expected, C.predict_centres):
        assert job(spark, str(tmp_path)).columns


def test_quoted_cells_stay_whole(spark, tmp_path):
    path = tmp_path / "history.csv"
    # Cells made up to hold quotes, commas and line breaks.
    path.write_text('entry_id,candidate_id,centre_no,age,grade\n1,"K ""x"", y",0012,17,NA\n2,"two\nlines",,NA,\n')
    rows = read_csv_feed(spark, str(path), "results_history").orderBy("entry_id").select("candidate_id", "centre_no", "age", "grade").collect()
    assert [tuple(r) for r in rows] == [('K "x", y', "0012", 17, None), ("two\nlines", "", None, "")]


def test_unreadable_numbers_are_reported(spark, tmp_path):
    path = tmp_path / "history.csv"
    path.write_text("entry_id,age,grade\n1,seventeen,A\n2,NA,B\n3,,C\n4,17,seventeen\n")
    assert [tuple(r) for r in unreadable_numbers(spark, [str(path)], "results_history").collect()] == [("age", "seventeen", 1)]
