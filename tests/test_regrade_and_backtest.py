"""Corrected cohorts are graded again alone; predictions are tested on a known year."""

import pytest
from pyspark.sql import functions as F

from gradecast.operators.model import backtest
from gradecast.plans.standardise import history_rows, load_feeds, regrade, standardise
from gradecast.profiles import PROFILES
from gradecast.sources.store import conform_submissions, latest_per_key

GRADE = ["entry_id", "subject", "mark", "final_grade"]


def test_only_touched_cohorts_are_graded_again(spark, data_dir):
    folder, cohort = f"{data_dir}/sf0.01", ["subject", "centre_no"]
    grades = latest_per_key(conform_submissions(load_feeds(spark, folder).grades))
    run = standardise(load_feeds(spark, folder, grades), "A level", min_subject_size=20)
    nothing = regrade(run, load_feeds(spark, folder, grades), grades.limit(0))
    assert nothing.where("regraded").isEmpty()
    assert nothing.select(*GRADE).exceptAll(run.final.select(*GRADE)).isEmpty()
    # Naming unchanged submissions as corrected must give the grades of the run again.
    some = run.final.where("final_grade is not null").orderBy("entry_id").limit(5).select("entry_id", *cohort)
    again = regrade(run, load_feeds(spark, folder, grades), some)
    touched = again.where("regraded").select(*cohort).distinct()
    assert some.select(*cohort).exceptAll(touched).isEmpty() and touched.count() < run.final.select(*cohort).distinct().count()
    assert again.count() == run.final.count()
    assert again.select(*GRADE).exceptAll(run.final.select(*GRADE)).isEmpty()


@pytest.mark.parametrize("level", ["A level", "GCSE"])
def test_backtest_never_sees_the_tested_series(spark, data_dir, level):
    prof = PROFILES[level]
    history, cut_rows = history_rows(load_feeds(spark, f"{data_dir}/sf0.001"), prof)
    rows = {(r.subject, r.centre_no, r.grade): r for r in backtest(history, cut_rows, "June 2019", prof).collect()}
    worst = prof.scale.label(0)
    other = lambda df: df.withColumn("grade", F.when(F.col("series") == "June 2019", worst).otherwise(F.col("grade")))
    changed = backtest(other(history), other(cut_rows), "June 2019", prof).collect()
    assert len(changed) == len(rows) > 0
    for r in changed:
        assert r.pred == rows[r.subject, r.centre_no, r.grade].pred
        assert r.actual == (1.0 if r.grade == worst else 0.0)
    assert all((r.pred is None) == (r.n_past == 0) for r in rows.values())
    assert all(r.actual == 1.0 for r in rows.values() if r.grade == worst)
