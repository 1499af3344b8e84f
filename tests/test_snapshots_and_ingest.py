"""Reports hold each entry once; kept feeds are written once, whatever stops a write."""

import logging
import os

import pytest

from gradecast.plans.reports import publish_stages, report_marks
from gradecast.plans.standardise import load_feeds, standardise
from gradecast.sources.ingest import ingest_history_files, ingest_results_history
from gradecast.sources.store import open_writers

KEY = ["entry_id", "subject"]


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return standardise(load_feeds(spark, f"{data_dir}/sf0.01"), "GCSE", min_subject_size=20)


def test_boundaries_need_no_later_stage(run):
    assert run.boundaries.count() > 0
    assert not {"small", "slotted", "final"} & vars(run).keys()


def keys(df):
    found = [tuple(r) for r in df.select("entry_id", "subject").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_reports_hold_the_entries_of_their_stage(spark, run, tmp_path):
    modelled = {tuple(r) for r in run.prepared.model_rows.select(*KEY).distinct().collect()}
    private = {tuple(r) for r in run.prepared.private_rows.select(*KEY).distinct().collect()} - modelled
    assert private and keys(report_marks(run)) == modelled | private
    written = {r.report: spark.read.csv(r.path, header=True, schema="entry_id long, subject string, centre_no string, cag string, mark double, grade string, status string", nullValue="NA") for r in publish_stages(run, str(tmp_path)).collect()}
    assert {name: keys(df) for name, df in written.items()} == {"initial": modelled | private, "small": modelled, "independent": modelled | private, "final": modelled | private}
    assert written["initial"].where("status = 'private' and grade is not null").isEmpty()


def test_history_is_kept_by_series_and_written_once(spark, tmp_path):
    # Made-up rows: series that are missing, blank, or made of digits.
    rows = [(1, "June 2019"), (1, "June 2019"), (2, None), (3, ""), (4, "2019"), (5, "a/b=c")]
    source, target = tmp_path / "feeds", tmp_path / "kept"
    write = lambda rows: spark.createDataFrame(rows, "entry_id long, series string").write.mode("append").parquet(str(source / "results_history.parquet"))
    write(rows)
    read = lambda: sorted((r.entry_id, r.series) for r in ingest_results_history(spark, str(source), str(target)).collect())
    os.makedirs(target / "unfinished-0")  # a write that stopped half-way
    assert read() == sorted(rows, key=lambda r: (r[0], r[1] or "")) and read()
    (only,) = [p for p in target.iterdir() if (p / "_SUCCESS").exists()]
    assert len([p for p in only.iterdir() if p.name.startswith("series_folder=")]) == 5
    write([(9, "June 2018")])
    assert (9, "June 2018") in read() and len([p for p in target.iterdir() if (p / "_SUCCESS").exists()]) == 2


def test_partition_folders_are_written_without_sorting(spark):
    spark.sql("create table if not exists by_series (entry_id long, series string) using parquet partitioned by (series)")
    plan = lambda: spark.sql("explain insert into by_series select id, cast(id % 3 as string) from range(9)").first()[0]
    before = plan()
    with open_writers(spark):
        inside = plan()
    assert "Sort [" in before and "Sort [" not in inside and plan().count("Sort [") == before.count("Sort [")


def test_all_unreadable_cells_are_kept(spark, tmp_path, caplog):
    path = tmp_path / "history.csv"
    path.write_text("entry_id,age,grade\n" + "".join(f"{i},age {i},A\n" for i in range(1500)))
    with caplog.at_level(logging.WARNING):
        assert ingest_history_files(spark, [str(path)], str(tmp_path / "kept")).where("age is null").count() == 1500
    assert "1500 number cells" in caplog.text
    (cells,) = (tmp_path / "kept-unreadable").iterdir()
    assert spark.read.parquet(str(cells)).count() == 1500
