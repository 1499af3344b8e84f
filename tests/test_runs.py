"""Whole runs on small feeds: invariants that hold for any input."""

import os

import pytest
from pyspark.sql import functions as F

from gradecast.plans.standardise import first_rows, load_feeds, one_row_per_entry, standardise
from gradecast.profiles import A_LEVEL, AS_LEVEL, GCSE


@pytest.fixture(scope="module", params=[A_LEVEL, GCSE, AS_LEVEL], ids=lambda p: p.level)
def run(request, spark, data_dir):
    feeds = load_feeds(spark, os.path.join(data_dir, "sf0.01"))
    return request.param, feeds, standardise(feeds, request.param, min_subject_size=20)


def test_predictions_are_ordered_cdfs(run):
    prof, _, r = run
    pts = prof.scale.points_best_first()
    preds = r.prepared.predictions.where(F.col("r").isNotNull()).collect()
    assert preds
    for row in preds:
        vals = [row[f"pred{p}"] for p in pts]
        assert all(0.0 <= v <= 1.0 for v in vals)
        assert vals == sorted(vals)


def test_no_entry_lost_and_private_only_changes_private(run):
    prof, _, r = run
    key = ["entry_id", "subject"]
    modelled = r.prepared.model_rows.select(*key).distinct()
    private = r.prepared.private_rows.select(*key).distinct().join(modelled, key, "left_anti").count()
    modelled = modelled.count()
    assert r.marks.count() == modelled
    assert r.small.count() == modelled
    assert r.final.count() == modelled + private
    assert r.final.groupBy(*key).count().where("count > 1").count() == 0
    joined = r.small.select(*key, F.col("imputed").alias("before")).join(
        r.final.where(~F.col("is_private")).select(*key, "imputed"), key
    )
    if not prof.large_centre_step:
        assert joined.where(~F.col("before").eqNullSafe(F.col("imputed"))).count() == 0


def test_smallest_cohorts_get_their_cags(run):
    prof, _, r = run
    tiny = r.small.where(F.col("h") <= prof.small_full_weight)
    assert tiny.count() > 0
    assert tiny.where(~F.col("imputed").eqNullSafe(F.col("points"))).count() == 0


def test_grades_never_improve_down_the_rank_order(run):
    prof, _, r = run
    from pyspark.sql.window import Window

    w = Window.partitionBy("subject", "centre_no").orderBy("rank")
    x = r.small.where(F.col("h") > prof.small_no_weight).withColumn("prev", F.lag("imputed").over(w))
    # Within a calibrated cohort, marks fall down the rank order, so grades by mark never rise.
    cal = x.where(F.col("status") == "calibrated")
    assert cal.where(F.col("prev").isNotNull() & (F.col("imputed") > F.col("prev"))).count() == 0


def test_large_cohort_blocks_never_lower(spark, run):
    prof, feeds, r = run
    if not prof.large_centre_step:
        pytest.skip("no large-cohort step on this level")
    from gradecast.operators.adjust import slot_private_candidates

    key = ["entry_id", "matched_on", "link_no"]
    before = slot_private_candidates(r.small, r.prepared.private_rows.withColumn("status", F.lit("private")), prof)
    j = before.select(*key, F.col("imputed").alias("before")).join(r.final.select(*key, "imputed"), key)
    assert j.count() == r.final.count()
    assert j.where(F.col("before").isNotNull() & F.col("imputed").isNotNull() & (F.col("imputed") < F.col("before"))).count() == 0


def test_plan_has_no_python_udf_or_cartesian_product(run):
    _, _, r = run
    plan = r.final._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_run_reviews(run):
    from gradecast.operators.allocate import target_shares
    from gradecast.operators.audits import centre_grade_shift, final_grade_distribution

    prof, feeds, r = run
    dist = final_grade_distribution(r.final, target_shares(feeds.targets), prof).collect()
    assert dist
    by_subject = {}
    for row in dist:
        by_subject.setdefault(row["subject"], []).append(row)
    for rows in by_subject.values():
        rows.sort(key=lambda x: -prof.scale.points(x["grade"]))
        finals = [x["final_share"] for x in rows]
        assert finals == sorted(finals) and abs(finals[-1] - 1.0) < 1e-12
        assert rows[-1]["target_share"] is None
    shift = centre_grade_shift(r.final, prof).collect()
    assert all(x["n_down"] + x["n_up"] <= x["n_entries"] for x in shift)
    assert sum(x["n_entries"] for x in shift) == r.final.where("imputed IS NOT NULL").count()


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from gradecast.plans.standardise import final_grades

    folder = os.path.join(data_dir, "sf0.001")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            shuffled = load_feeds(spark, folder, load_feeds(spark, folder).grades.repartition(int(parts)))
            out = final_grades(standardise(shuffled, GCSE, min_subject_size=10))
            results.append(sorted(tuple(r) for r in out.select("entry_id", "matched_on", "link_no", "mark", "final_grade", "status").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_numbered_rows_are_one_row_per_entry(run):
    prof, _, r = run
    key = ["entry_id", "subject", "matched_on", "link_no"]
    for rows in (r.prepared.model_rows, r.prepared.private_rows):
        once = first_rows(rows, prof)
        assert sorted(map(tuple, once.select(*key).collect())) == sorted(map(tuple, one_row_per_entry(rows).select(*key).collect()))
        assert prof.calibration_score in once.columns and "role" not in once.columns
