"""Marks, boundaries and adjustments against worked examples."""

from pyspark.sql import functions as F

from gradecast.operators.adjust import adjust_small_centres, slot_private_candidates, tie_block_best
from gradecast.operators.allocate import apply_boundaries, impute_marks, nearest_rank_boundaries, place_in_cdf
from gradecast.operators.model import expected_from_counts
from gradecast.operators.prepare import current_rows, current_rows_by_level
from gradecast.profiles import A_LEVEL, GCSE, PROFILES
from gradecast.sources.feeds import SCHEMAS, conform_entries

CDF = [0.1, 0.3, 0.5, 0.7, 0.9, 0.95, 1.0]  # A* down to U


def test_marks_from_rank_order(spark):
    rows = [((k - 0.5) / 4, *CDF) for k in range(1, 5)]
    df = spark.createDataFrame(rows, "rho double, " + ", ".join(f"pred{p} double" for p in range(6, -1, -1)))
    got = place_in_cdf(df, "rho", "pred", A_LEVEL.scale, 10).orderBy("rho").collect()
    assert [r["mark"] for r in got] == [587.5, 462.5, 337.5, 212.5]
    assert [r["unadjusted"] for r in got] == ["A", "B", "C", "D"]


def test_no_prediction_gives_no_mark(spark):
    df = spark.createDataFrame([(0.5, *[None] * 7)], "rho double, " + ", ".join(f"pred{p} double" for p in range(6, -1, -1)))
    r = place_in_cdf(df, "rho", "pred", A_LEVEL.scale, 10).first()
    assert r["mark"] is None and r["unadjusted"] is None


def test_boundaries_and_grades(spark):
    marks = spark.createDataFrame([("Maths", m) for m in (587.5, 462.5, 337.5, 212.5)], "subject string, mark double")
    shares = spark.createDataFrame(
        [("Maths", g, s) for g, s in zip(["A*", "A", "B", "C", "D", "E"], [0.0, 0.25, 0.375, 0.75, 1.0, 1.0])],
        "subject string, grade string, share double",
    )
    b = {r["grade"]: r["boundary"] for r in nearest_rank_boundaries(marks, shares).collect()}
    assert b == {"A*": 1001.0, "A": 587.5, "B": 587.5, "C": 337.5, "D": 212.5, "E": 212.5}
    bdf = spark.createDataFrame([("Maths", g, v) for g, v in b.items()], "subject string, grade string, boundary double")
    to_grade = spark.createDataFrame([("Maths", m) for m in (587.5, 462.5, 337.5, 212.5, 200.0)], "subject string, mark double")
    got = apply_boundaries(to_grade, bdf, A_LEVEL.scale).orderBy(F.desc("mark")).collect()
    assert [r["grade"] for r in got] == ["A", "C", "C", "D", "U"]
    missing = spark.createDataFrame([("Other", 300.0)], "subject string, mark double")
    assert apply_boundaries(missing, bdf, A_LEVEL.scale).first()["grade"] is None


def test_higher_mark_never_lower_grade(spark):
    marks = spark.createDataFrame([("S", float(m)) for m in range(0, 700, 7)], "subject string, mark double")
    shares = spark.createDataFrame(
        [("S", g, s) for g, s in zip(["A*", "A", "B", "C", "D", "E"], [0.05, 0.2, 0.45, 0.7, 0.85, 0.95])],
        "subject string, grade string, share double",
    )
    graded = apply_boundaries(marks, nearest_rank_boundaries(marks, shares), A_LEVEL.scale).orderBy("mark").collect()
    pts = [r["points"] for r in graded]
    assert pts == sorted(pts)


def test_small_cohort_blend(spark):
    # Cohort sizes (4, 60) give H = 7.5 and w = 0.75.
    rows = [("S", "1", 7.5, (k - 0.5) / 4, cag, model) for k, cag, model in [(1, 6, 5), (2, 5, 4), (3, 5, 3), (4, 4, 2)]]
    df = spark.createDataFrame(rows, "subject string, centre_no string, h double, rho double, points int, imputed int")
    got = adjust_small_centres(df, A_LEVEL).orderBy("rho").collect()
    assert [r["imputed"] for r in got] == [6, 5, 5, 4]


def test_small_cohort_without_history_gets_cags(spark):
    rows = [("S", "1", 0.0, (k - 0.5) / 3, cag, None) for k, cag in [(1, 4), (2, 2), (3, 2)]]
    df = spark.createDataFrame(rows, "subject string, centre_no string, h double, rho double, points int, imputed int")
    got = adjust_small_centres(df, A_LEVEL).orderBy("rho").collect()
    assert [r["imputed"] for r in got] == [4, 2, 2]


def test_tie_blocks(spark):
    grades = [5] * 3 + [4] * 8 + [3]
    rows = [(i + 1, "Mathematics", "7", "4", i + 1, g) for i, g in enumerate(grades)]
    df = spark.createDataFrame(rows, "entry_id long, subject string, centre_no string, cag string, centre_rank int, m int")
    got = [r["best"] for r in tie_block_best(df, "m", GCSE.block_size).orderBy("centre_rank").collect()]
    assert got == [5] * 10 + [4, 4]
    with_null = df.withColumn("m", F.when(F.col("centre_rank") == 2, F.lit(None)).otherwise(F.col("m")))
    got = [r["best"] for r in tie_block_best(with_null, "m", 10).orderBy("centre_rank").collect()]
    assert got == [None] * 10 + [4, 4]


def test_only_cohorts_with_private_candidates_are_ranked_again(spark):
    kinds = "entry_id long, matched_on string, link_no int, subject string, centre_no string, points int, centre_rank int"
    graded = [(i, "spec", 1, "x", centre, 6 - i % 4, i % 4, i % 4 + 1, 5 - i % 4) for centre, first in (("a", 0), (None, 4), ("b", 8)) for i in range(first, first + 4)]
    private = [(50, "spec", 1, "x", "a", 6, 2), (51, "spec", 1, "x", None, 1, 9)]
    got = slot_private_candidates(spark.createDataFrame(graded, kinds + ", rank long, imputed int"), spark.createDataFrame(private, kinds), A_LEVEL)
    rows = {r.entry_id: r for r in got.collect()}
    assert len(rows) == 14 and sum(r.is_private for r in rows.values()) == 2
    assert (rows[50].full_rank, rows[50].imputed) == (2, 5) and (rows[51].full_rank, rows[51].imputed) == (5, 1)
    assert [rows[i].full_rank for i in (0, 1, 8, 9)] == [1, 3, 1, 2]
    assert rows[9].above is None and rows[1].above is not None


def test_large_cohorts_get_the_marks_and_slots_of_small_ones(spark, monkeypatch):
    # Made-up cohorts of seven entries with tied and missing ranks, and one private entry in each.
    rows = [(i, "cert", 1, f"S{i % 3}", "C", i % 5 + 1, None if i % 4 == 0 else i % 3) for i in range(21)]
    schema = "entry_id long, matched_on string, link_no int, subject string, centre_no string, points int, centre_rank int"
    entries, private = spark.createDataFrame(rows, schema), spark.createDataFrame([(90 + i, "cert", 1, f"S{i}", "C", 3, 1) for i in range(3)], schema)
    predictions = entries.groupBy("subject", "centre_no").agg(F.count("*").alias("n_current"), F.lit(20.0).alias("h"), *(F.lit((7 - p) / 7).alias(f"pred{p}") for p in range(7)))

    def graded():
        marks = impute_marks(entries, predictions, A_LEVEL)
        out = slot_private_candidates(marks.withColumn("imputed", F.col("g")), private, A_LEVEL)
        return sorted(tuple(r) for r in out.select("entry_id", F.coalesce("mark", F.lit(-1.0)), "full_rank", "imputed").collect())

    small = graded()
    for module in ("allocate", "adjust"):
        monkeypatch.setattr(f"gradecast.operators.{module}.LARGE_COHORT", 2)
    assert len(small) == 24 and graded() == small


def test_expected_shares_take_one_shuffle(spark, capsys):
    pts = A_LEVEL.scale.points_best_first()
    counts = spark.createDataFrame([("S", "C", 1, 3), ("S", "C", 2, 1), ("S", "D", None, 2)], "subject string, centre_no string, _d int, n long")
    matrix = spark.createDataFrame([("S", 1, 9, *[1.0] * 7), ("S", 2, 9, *[0.5] * 7)], "subject string, decile int, n long, " + ", ".join(f"m{p} double" for p in pts))
    found = expected_from_counts(counts, matrix, A_LEVEL, "p")
    found.explain()
    by_cohort = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line and "centre_no#" in line]
    assert len(by_cohort) == 1
    assert {(r.centre_no, r.n_with_cell, r.p6) for r in found.collect()} == {("C", 4, 0.875), ("D", 0, None)}


def test_several_levels_are_linked_in_one_pass(spark):
    grades = spark.createDataFrame(
        [(1, "a", "7", "C1", "S1", "A level", "B", 1), (2, "a", "7", "C2", "S2", "GCSE", "9", 1), (3, "b", "7", "C1", "S1", "AS", "A", 1)],
        "entry_id long, candidate_id string, centre_no string, cert_code string, spec_code string, qualification_level string, cag string, centre_rank int",
    )
    codes = spark.createDataFrame(
        [("Art", "A level", "t", "C1", "S1"), ("Art", "AS", "t", "C1", "S1"), ("Art", "GCSE", "t", "C2", "S2")], "subject string, level string, qual_type string, cert_code string, spec_code string"
    )
    entries = conform_entries(spark.createDataFrame([], SCHEMAS["exam_entries"]))
    dlp = spark.createDataFrame([], "centre_no string")
    both = current_rows_by_level(grades, entries, codes, dlp, tuple(PROFILES.values()))
    for profile in PROFILES.values():
        one = current_rows(grades, entries, codes, dlp, profile)
        same = both.where(F.col("level") == profile.level).select(*one.columns)
        assert one.count() == same.count() == 2 and one.exceptAll(same).isEmpty()
