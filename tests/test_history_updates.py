"""Corrections count once, however they are split; awards and year effects keep their laws."""

import pytest
from pyspark.sql import functions as F
from gradecast.plans import catalogue as C
from gradecast.sources.history_counts import HistoryCounts

ROWS = "entry_id long, subject string, centre_no string, grade string, age int, n_gcses int, mean_gcse_uk double"


def test_corrections_apply_once(spark, tmp_path):
    rows = [(i, "x", "1" if i % 3 else "2", "ABCDEU"[i % 6], 17, 5, 50.0 if i % 4 else None) for i in range(40)]
    table = lambda rows: {"AS": spark.createDataFrame(rows, ROWS)}
    late = [(100, "x", "9", "A", 17, 5, 50.0), (100, "x", "9", "A", 17, 5, 50.0)]
    before, after = rows[:10], [(i, s, c, "U", *r) for i, s, c, _, *r in rows[:5]] + late  # five become U, five are withdrawn, one comes late, twice

    def counts(name, parts):
        stored = HistoryCounts(spark, str(tmp_path / name))
        stored.store_first(table(rows))
        for ids in parts:
            stored.apply("june", table([r for r in before if r[0] in ids]), table([r for r in after if r[0] in ids]))
        return sorted(tuple(r) for r in stored.read().collect())

    every = set(range(200))
    want = counts("whole", [every])
    assert counts("again", [every, every]) == want
    assert counts("split", [{100, 7}, {3}, every, {3}]) == want
    sizes = {r[2]: (r[4], r[8]) for r in want}
    assert sizes["9"] == (2, 0) and sum(n for n, _ in sizes.values()) == 40 - 5 + 2 and sum(n for _, n in sizes.values()) == 40


def test_year_effects(spark, data_dir):
    rows = C.prediction_year_effects(spark, f"{data_dir}/sf0.01").cache()
    assert rows.count() == rows.select("level", "subject", "centre_no", "series", "grade").distinct().count() > 0
    per_cohort = rows.groupBy("level", "subject", "centre_no", "grade").agg(F.count_distinct("pred").alias("preds"), F.count_distinct(F.col("n_series") + F.col("n_left")).alias("sizes"), F.sum("n_series").alias("n"), F.max(F.col("n_series") + F.col("n_left")).alias("n_hist"))
    assert per_cohort.where("preds != 1 or sizes != 1 or n != n_hist").isEmpty()
    assert rows.where("(n_left = 0) != (pred_without is null)").isEmpty()
    # Leaving a series out by hand gives the same prediction.
    one = rows.where("level = 'A level' and n_left > 3").orderBy("subject", "centre_no", "series").first()
    from gradecast.operators import model as M
    from gradecast.plans.standardise import load_feeds, prepare

    prep = prepare(load_feeds(spark, f"{data_dir}/sf0.01"), "A level")
    prof = prep.profile
    rest = prep.history.where(~((F.col("subject") == one.subject) & (F.col("centre_no") == one.centre_no) & (F.col("series") == one.series)))
    pred = M.predict_cohorts(prep.model_rows, prep.inner, prep.matrix, M.centre_history(rest, prof), M.centre_history_expected(rest, prep.matrix, prep.inner, prof), prof)
    want = pred.where((F.col("subject") == one.subject) & (F.col("centre_no") == one.centre_no)).first()[f"pred{prof.scale.points(one.grade)}"]
    assert one.pred_without == pytest.approx(want, abs=1e-12)
