"""Every calibration rule, every report value and crowded rank orders, on rows made up for the tests."""

import dataclasses
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradecast.operators.allocate import calibration_population, rank_cohorts, teacher_order
from gradecast.plans.reports import report_boundaries, report_centre_history, report_centre_prediction, report_matrix
from gradecast.plans.standardise import Prepared
from gradecast.profiles import A_LEVEL, AS_LEVEL, GCSE

TARGETS = "level string, subject string, total_matched int"
MARKS = "entry_id long, candidate_id string, subject string, age int, score double, n_gcses int, mark double, country string, centre_type int"


def population(spark, profile, rows):
    """Entry ids that calibrate, of rows given as changes to an entry that does."""
    good = {
        "candidate_id": "c", "subject": "History", "age": profile.standard_age, "score": 5.0, "n_gcses": 3,
        "mark": 300.0, "country": "England", "centre_type": 1,
    }
    data = [tuple({"entry_id": i, **good, "candidate_id": f"c{i}", **changes}.values()) for i, changes in enumerate(rows)]
    marks = spark.createDataFrame(data, MARKS).withColumnRenamed("score", profile.calibration_score)
    label = profile.target_label
    other = "AS" if label != "AS" else "GCSE"
    targets = spark.createDataFrame(
        [(label, s, 500) for s in ("History", "Mathematics", "Further Mathematics")] + [(label, "Latin", 499), (label, "Welsh", None), (other, "Greek", 900)], TARGETS
    )
    return {r.entry_id for r in calibration_population(marks, targets, profile).collect()}


@pytest.mark.parametrize("profile", [A_LEVEL, AS_LEVEL, GCSE], ids=lambda p: p.level)
def test_each_rule_leaves_out_its_entries(spark, profile):
    always_out = [
        {"age": profile.standard_age + 1}, {"age": profile.standard_age - 1}, {"age": None}, {"score": None}, {"mark": None},
        {"country": "Wales"}, {"country": None}, {"subject": "Latin"}, {"subject": "Welsh"}, {"subject": "Greek"}, {"subject": "Unlisted"},
    ]
    few_gcses = [{"n_gcses": 2}, {"n_gcses": None}]
    centre_types = [{"centre_type": 2}, {"centre_type": 5}, {"centre_type": 7}]
    always_in = [{}, {"centre_type": None}, {"centre_type": 3}, {"mark": 0.0}, {"score": 0.0}]
    rows = always_in + (centre_types if profile is not GCSE else few_gcses)
    kept = len(rows)
    rows += always_out + (few_gcses if profile is not GCSE else centre_types)
    assert population(spark, profile, rows) == set(range(kept))


@pytest.mark.parametrize("profile", [A_LEVEL, AS_LEVEL, GCSE], ids=lambda p: p.level)
def test_further_mathematicians_leave_a_level_mathematics_only(spark, profile):
    rows = [
        {"candidate_id": "both", "subject": "Mathematics"},
        {"candidate_id": "both", "subject": "Further Mathematics"},
        {"candidate_id": "both", "subject": "History"},
        {"candidate_id": "one", "subject": "Mathematics"},
        {"candidate_id": "abroad", "subject": "Mathematics"},
        # Counts as taking the subject, though this entry itself doesn't calibrate.
        {"candidate_id": "abroad", "subject": "Further Mathematics", "country": "Wales"},
        {"candidate_id": None, "subject": "Mathematics"},
        {"candidate_id": None, "subject": "Further Mathematics"},
    ]
    want = {0, 1, 2, 3, 4, 6, 7}
    assert population(spark, profile, rows) == (want - {0, 4} if profile is A_LEVEL else want)


def prepared(spark, **tables):
    current = spark.createDataFrame([("History", "GCE B"), ("History", "GCE A"), ("Latin", None)], "subject string, qual_type string")
    fields = dict.fromkeys(f.name for f in dataclasses.fields(Prepared))
    return Prepared(**fields | {"profile": AS_LEVEL, "current": current} | tables)


def shares(prefix):
    return ", ".join(f"{prefix}{p} double" for p in AS_LEVEL.scale.points_best_first())


def test_matrix_report(spark):
    matrix = spark.createDataFrame(
        [("History", 1, 30, 0.1234567, 0.25, 0.5, 0.75, 1.0, 1.0), ("History", 2, 12, 0.0, 0.0, 0.0, 0.0, 1 / 3, 1.0), ("Latin", 1, 4, *[None] * 6)],
        f"subject string, decile int, n long, {shares('m')}",
    )
    out = report_matrix(prepared(spark, matrix=matrix))
    assert out.columns == ["QualificationLevel", "Type", "SubjectGroup", "NMatchHistoricalCandidates", "Decile", "GradeA", "GradeB", "GradeC", "GradeD", "GradeE"]
    assert {tuple(r) for r in out.collect()} == {
        ("AS", "GCE A", "History", 42, 1, 12.3457, 25.0, 50.0, 75.0, 100.0),
        ("AS", "GCE A", "History", 42, 2, 0.0, 0.0, 0.0, 0.0, 33.3333),
        ("AS", None, "Latin", 4, 1, *[None] * 5),
    }


def test_centre_history_report(spark):
    history = spark.createDataFrame([("History", "12", 9, 7, 0.12347, 0.5, 0.5, 2 / 3, 1.0, 1.0)], f"subject string, centre_no string, n_hist long, n_matched long, {shares('c')}")
    out = report_centre_history(prepared(spark, centre_history=history))
    assert out.columns[-5:] == ["ActualHistA", "ActualHistB", "ActualHistC", "ActualHistD", "ActualHistE"]
    assert [tuple(r) for r in out.collect()] == [("AS", "GCE A", "National", "History", "12", 9, 7, 12.35, 50.0, 50.0, 66.67, 100.0)]


def test_centre_prediction_report(spark):
    entries = spark.createDataFrame([("12", 4), ("12", 3), ("13", None)], "centre_no string, centre_type int")
    predictions = spark.createDataFrame(
        [("History", "12", 8, 6, 0.2, 0.4, 0.6, 0.8, 0.99999, 1.0), ("Latin", "14", 1, 0, *[None] * 6)],
        f"subject string, centre_no string, n_current long, n_matched_current long, {shares('pred')}",
    )
    out = report_centre_prediction(prepared(spark, predictions=predictions), entries)
    assert out.columns[5:8] == ["CentreType", "NCurrentCandidates", "NMatchedCandidates"]
    assert {tuple(r) for r in out.collect()} == {
        ("AS", "GCE A", "National", "History", "12", 3, 8, 6, 20.0, 40.0, 60.0, 80.0, 100.0),
        ("AS", None, "National", "Latin", "14", None, 1, 0, *[None] * 5),
    }


def test_boundaries_report(spark):
    cuts = [("History", g, 40, c) for g, c in zip("ABCDE", (1001.0, 480.5, 400.0, 320.0, 200.0))] + [("Latin", "E", 3, 150.0)]
    run = SimpleNamespace(prepared=prepared(spark), boundaries=spark.createDataFrame(cuts, "subject string, grade string, n long, boundary double"))
    out = report_boundaries(run)
    assert out.columns == ["SubjectGroup", "NMatchedCands", "MarkCutE", "MarkCutD", "MarkCutC", "MarkCutB", "MarkCutA"]
    assert {tuple(r) for r in out.collect()} == {("History", 40, 200.0, 320.0, 400.0, 480.5, 1001.0), ("Latin", 3, 150.0, None, None, None, None)}


def test_crowded_ranks_are_split_and_keep_their_order(spark):
    ids = spark.range(30_000).withColumnRenamed("id", "entry_id")
    rank = F.when(F.col("entry_id") % 3 == 0, F.lit(None)).when(F.col("entry_id") % 50 == 1, F.col("entry_id") % 7).otherwise(F.lit(5)).cast("int")
    rows = ids.select("entry_id", F.lit("History").alias("subject"), (F.col("entry_id") % 2).cast("int").alias("points"), rank.alias("centre_rank"))
    got = rank_cohorts(rows, ["subject"], ("entry_id",), "rank", "n")
    assert got.columns == [*rows.columns, "n", "rank"]
    want = rows.withColumn("want", F.row_number().over(Window.partitionBy("subject").orderBy(*teacher_order("entry_id"))))
    both = got.join(want.select("entry_id", "want"), "entry_id")
    assert both.count() == both.where("rank = want and n = 30000").count() == 30_000
