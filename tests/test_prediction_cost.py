"""Candidate scores and expected shares stay cheap to compute on large tables."""

from pyspark.sql import functions as F

from gradecast.operators.model import expected_from_counts
from gradecast.operators.prepare import current_rows, one_score_per_candidate
from gradecast.profiles import A_LEVEL
from gradecast.sources.feeds import SCHEMAS, conform_entries


def test_newest_scores_are_found_without_sorting(spark, capsys):
    rows = [("a", "June 2018", 1, 50.0), ("a", "June 2019", 5, 60.0), ("a", "June 2019", 3, 70.0), ("b", "June 2019", 2, 40.0), ("b", None, 9, 30.0)]
    history = spark.createDataFrame(rows, "candidate_id string, series string, entry_id long, mean_gcse_uk double")
    scores = one_score_per_candidate(history.withColumns({"age": F.lit(A_LEVEL.standard_age), "n_gcses": F.lit(9), "ks2_score": F.col("mean_gcse_uk")}), A_LEVEL)
    scores.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    assert {tuple(r) for r in scores.collect()} == {("a", 70.0), ("b", 30.0)}


def test_expected_shares_can_be_compiled(spark):
    pts = A_LEVEL.scale.points_best_first()
    counts = spark.range(4).selectExpr("'S' as subject", "string(id) as centre_no", "int(id) + 1 as _d", "id as n")
    matrix = spark.range(4).selectExpr("'S' as subject", "int(id) + 1 as decile", *[f"0.5D as m{p}" for p in pts])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = expected_from_counts(counts, matrix, A_LEVEL, "p")._jdf.queryExecution().debug().codegenToSeq()
        largest = max(parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert largest <= 8000  # the JVM only interprets longer methods


def test_only_entries_with_a_grades_code_are_linked(spark, monkeypatch):
    from gradecast.operators import prepare

    seen, link = [], prepare.link_assessments
    monkeypatch.setattr(prepare, "link_assessments", lambda grades, entries: seen.append(entries) or link(grades, entries))
    grades = spark.createDataFrame(
        [(1, "a", "7", "C1", "S1", "A level", "B", 1), (2, "b", "7", "C1", "S1", "A level", "B", 2)],
        "entry_id long, candidate_id string, centre_no string, cert_code string, spec_code string, qualification_level string, cag string, centre_rank int",
    )
    raw = [(c, "7", code, *[None] * 12) for c, code in (("a", "C1"), ("a", "X"), ("b", "S1"), ("b", None))]
    codes = spark.createDataFrame([("Art", "A level", "t", "C1", "S1")], "subject string, level string, qual_type string, cert_code string, spec_code string")
    entries = conform_entries(spark.createDataFrame(raw, SCHEMAS["exam_entries"]))
    got = current_rows(grades, entries, codes, spark.createDataFrame([], "centre_no string"), A_LEVEL)
    assert {(r.entry_id, r.link_tier) for r in got.collect()} == {(1, 1), (2, 2)}
    assert sorted(r.entry_code for r in seen[0].collect()) == ["C1", "S1"]
