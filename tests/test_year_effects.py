"""Predictions without one past series come from the counts behind the full predictions."""

from gradecast.operators import model as M
from gradecast.plans import catalogue
from gradecast.profiles import A_LEVEL

CUTS = [10.0 * k for k in range(1, 10)]
PTS = A_LEVEL.scale.points_best_first()


def test_rows_of_each_level_are_counted_once(spark, data_dir, monkeypatch):
    count, calls = M.cohort_decile_counts, []
    monkeypatch.setattr(M, "cohort_decile_counts", lambda *given, **named: calls.append(1) or count(*given, **named))
    catalogue.prediction_year_effects(spark, f"{data_dir}/sf0.001")
    assert len(calls) == 6  # past and current rows of three levels


def test_a_series_left_out_is_missing_from_the_counts(spark):
    """Made-up cohorts: repeated rows, missing scores, a missing centre, and one with a single series."""
    kinds = "subject string, centre_no string, series string, grade string, mean_gcse_uk double"
    years = {"June 2017": ("A", 2), "June 2018": ("C", 3), "June 2019": ("U", 1)}
    past = [("x", "1", s, g, 55.0) for s, (g, n) in years.items() for _ in range(n)] + [("x", "1", "June 2019", "U", None)]
    past += [("x", "2", "June 2018", "B", 55.0), ("x", None, "June 2018", "B", 55.0), ("x", "3", "June 2018", "B", 55.0)]
    now = [("x", c, None, None, 55.0) for c in ("1", "1", "2", None, "4")]
    rows = lambda data: spark.createDataFrame(data, kinds).selectExpr("*", "18 as age", "9 as n_gcses")
    matrix = M.matrix_wide(rows(past), CUTS, A_LEVEL)
    counts = M.cohort_decile_counts(rows(past), CUTS, A_LEVEL, parts=("series",))
    current = M.cohort_decile_counts(rows(now), CUTS, A_LEVEL, grade_col=None)
    full = M.predict_cohorts(rows(now), CUTS, matrix, M.history_from_counts(counts, A_LEVEL), M.expected_from_counts(counts, matrix, A_LEVEL, "p"), A_LEVEL)
    got = M.year_effects(counts, current, matrix, full, A_LEVEL).collect()
    assert {(r.centre_no, r.series, r.n_series, r.n_left) for r in got} == {("1", "June 2017", 2, 5), ("1", "June 2018", 3, 4), ("1", "June 2019", 2, 5), ("2", "June 2018", 1, 0)}
    assert len(got) == 4 * len(PTS) and all((r.pred_without is None) == (r.n_left == 0) for r in got)
    # Without 2017 none of the cohort's past grades is an A; all matched rows have one decile, so nothing else moves.
    assert next(r.pred_without for r in got if (r.series, r.grade) == ("June 2017", "A")) < next(r.pred for r in got if (r.series, r.grade) == ("June 2017", "A"))
