"""Marks from rank order, national boundaries, and grades from marks.

Inside each cohort the teacher's rank order is kept: an entry's mid-rank
share ``rho = (rank - 0.5) / n`` is placed inside the cohort's predicted
CDF, which gives a grade and a mark interpolated inside that grade's band.
Nationally, boundaries are the marks whose rank share is nearest each
target cumulative share, and every mark is graded against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradecast.functions.columns import (
    cdf_names,
    grade_from_cdf,
    grade_label,
    grade_points,
    interpolated_mark,
    normalise_centre_no,
    round_half_away,
)
from gradecast.operators.ranking import group_sizes, rank_in_groups, split_by_size, values_at_ranks
from gradecast.profiles import PROFILES, GradeScale, Profile
from gradecast.session import materialise

# A boundary that no mark reaches: used when a grade's target share is 0.
UNREACHABLE_BOUNDARY = 1001.0


def points_by_level(level_col: str, grade_col: str) -> F.Column:
    """Points of a grade on the scale of the row's own level; null elsewhere."""
    expr = None
    for level, prof in PROFILES.items():
        cond = F.col(level_col) == F.lit(level)
        pts = grade_points(grade_col, prof.scale)
        expr = F.when(cond, pts) if expr is None else expr.when(cond, pts)
    return expr.otherwise(F.lit(None).cast("int"))


def teacher_order(*tiebreak: str) -> list[F.Column]:
    """Rank order inside a cohort: best CAG first, then teacher rank (missing last), then ids."""
    return [F.col("points").desc(), F.col("centre_rank").asc_nulls_last(), *[F.col(c).asc() for c in tiebreak]]


# Teacher ranks per bucket when ranking a cohort: a bucket holds one CAG and this many ranks.
RANK_BUCKET = 64
# Crowded buckets are cut by rank, and equal or missing ranks by entry id in ranges of this width.
ID_RANGE = 1 << 12
# Cohorts of more rows are ranked by several tasks.
LARGE_COHORT = 1 << 12


def teacher_buckets() -> list[F.Column]:
    """Coarse, non-null keys that order like ``teacher_order``: CAG, then rank range with missing ranks last."""
    rank_range = F.floor(F.col("centre_rank") / F.lit(RANK_BUCKET)).cast("bigint")
    return [(-F.col("points")).cast("int"), F.coalesce(rank_range, F.lit(1 << 30).cast("bigint"))]


def rank_cohorts(df: DataFrame, cohort: list[str], tiebreak: tuple[str, ...], rank_col: str, size_col: str | None) -> DataFrame:
    """Teacher rank order within each cohort, ranked bucket by bucket (see ``rank_in_groups``).

    ``tiebreak`` begins with the entry id.
    """
    finer = [F.col("centre_rank"), F.floor(F.col("entry_id") / F.lit(ID_RANGE))]
    return rank_in_groups(df, cohort, teacher_order(*tiebreak), teacher_buckets(), rank_col=rank_col, size_col=size_col, split_exprs=finer)


def centre_rank_order(grades_raw: DataFrame) -> DataFrame:
    """One rank order per cohort (level, centre, spec code) across teacher grades.

    Rows need a spec code and a CAG on their level's scale. The window is
    partitioned by cohort, which is bounded by one centre's entries in one
    specification.
    """
    rows = grades_raw.where(F.col("spec_code").isNotNull()).select(
        "entry_id", "qualification_level", normalise_centre_no("centre_no").alias("centre_no"), "spec_code", "cag",
        points_by_level("qualification_level", "cag").alias("points"), "centre_rank",
    ).where(F.col("points").isNotNull())
    ranked = rank_cohorts(rows, ["qualification_level", "centre_no", "spec_code"], ("entry_id",), "cohort_rank", "cohort_size")
    return ranked.withColumn("rho", (F.col("cohort_rank") - F.lit(0.5)) / F.col("cohort_size"))


def place_in_cdf(df: DataFrame, rho: str, cdf_prefix: str, scale: GradeScale, mark_digits: int | None) -> DataFrame:
    """Add ``g`` (points), ``mark`` and ``unadjusted`` (label) from ``rho`` and a wide CDF."""
    cdf = [f"{cdf_prefix}{p}" for p in scale.points_best_first()]
    g, edge, upper = grade_from_cdf(rho, cdf, scale)
    out = df.withColumn("g", g).withColumn("_edge", edge).withColumn("_upper", upper)
    out = out.withColumn("mark", interpolated_mark(rho, "g", "_edge", "_upper", mark_digits))
    return out.withColumn("unadjusted", grade_label("g", scale)).drop("_edge", "_upper")


def impute_marks(model_rows: DataFrame, predictions: DataFrame, profile: Profile) -> DataFrame:
    """Rank each modelled cohort across CAGs and give every entry a mark and unadjusted grade.

    ``model_rows`` are modelled current rows (private entries excluded);
    ``predictions`` is the wide output of ``predict_centres``. A cohort with
    a null prediction (no history) gets null marks and grades.
    """
    cohort = ["subject", "centre_no"]
    pred = predictions.select(*cohort, "h", *[F.col(f"pred{p}") for p in profile.scale.points_best_first()])
    few, many = split_by_size(model_rows, cohort, predictions.where(F.col("n_current") > F.lit(LARGE_COHORT)))
    tiebreak = ("entry_id", "matched_on", "link_no")
    # Most cohorts are small: one shuffle by cohort serves the join and the ranking.
    own = Window.partitionBy(*cohort)
    few = few.join(pred, cohort, "left").withColumns({
        "rank": F.row_number().over(own.orderBy(*teacher_order(*tiebreak))).cast("bigint"), "cohort_size": F.count(F.lit(1)).over(own),
    })
    # The ranking reads its rows several times.
    many = rank_cohorts(materialise(many, "large"), cohort, tiebreak, "rank", "cohort_size")
    many = many.join(F.broadcast(pred.join(predictions.where(F.col("n_current") > F.lit(LARGE_COHORT)).select(*cohort), cohort, "left_semi")), cohort, "left")
    j = few.unionByName(many).withColumn("rho", (F.col("rank") - F.lit(0.5)) / F.col("cohort_size"))
    return place_in_cdf(j, "rho", "pred", profile.scale, profile.mark_digits).drop(*cdf_names("pred", profile.scale))


def standin_marks(ranked: DataFrame, history: DataFrame, profile: Profile) -> DataFrame:
    """Marks from the cohort's own historical CDF in place of a prediction.

    ``ranked`` has subject, centre_no and rho; ``history`` is the wide
    output of ``centre_history``.
    """
    pts = profile.scale.points_best_first()
    h = history.select("subject", "centre_no", *[F.col(f"c{p}").alias(f"pred{p}") for p in pts])
    j = ranked.join(h, ["subject", "centre_no"], "left")
    return place_in_cdf(j, "rho", "pred", profile.scale, profile.mark_digits)


def target_shares(targets: DataFrame, labels: tuple[str, ...] = ("A-level", "AS", "GCSE")) -> DataFrame:
    """Cumulative target counts as shares of the subject's matched total (null for a 0 total)."""
    t = targets.where(F.col("level").isin(*labels))
    share = F.when(F.coalesce(F.col("total_matched"), F.lit(0)) == 0, F.lit(None).cast("double")).otherwise(
        F.col("cumulative_count") / F.col("total_matched")
    )
    return t.select("level", "subject", "grade", "total_matched", "cumulative_count", share.alias("share"))


def calibrated_subjects(targets: DataFrame, min_matched: int = 500, labels: tuple[str, ...] = ("A-level", "AS", "GCSE")) -> DataFrame:
    """Per (level, subject) of the targets: the matched total and whether it reaches the minimum."""
    t = targets.where(F.col("level").isin(*labels))
    out = t.groupBy("level", "subject").agg(F.max("total_matched").alias("total_matched"))
    return out.select(
        "level", "subject", F.col("total_matched").cast("bigint"),
        F.coalesce(F.col("total_matched") >= F.lit(min_matched), F.lit(False)).alias("calibrated"),
    )


def nearest_rank_boundaries(marks: DataFrame, shares: DataFrame, digits: int = 10) -> DataFrame:
    """Boundary per (subject, grade): the mark whose rank share is nearest the target share.

    ``marks`` has (subject, mark); ranks run 1..n from the highest mark.
    ``shares`` has (subject, grade, share). A share of 0 gives the
    unreachable boundary 1001, a null share a null boundary; otherwise the
    rank r minimising ``|r/n - share|``, the smaller rank on a tie. Only the
    ranks around ``share * n`` are looked up, through ``values_at_ranks``.
    """
    n = group_sizes(marks, ["subject"], "mark")
    s = shares.join(n, "subject", "inner")
    base = F.floor(F.col("share") * F.col("n"))
    cands = F.array(*[F.least(F.greatest(base + F.lit(d), F.lit(1)), F.col("n")).cast("bigint") for d in (-1, 0, 1, 2)])
    wanted = s.where(F.col("share").isNotNull() & (F.col("share") != 0)).select(
        "subject", "grade", "n", "share", F.explode(F.array_distinct(cands)).alias("rank")
    )
    at = values_at_ranks(marks, ["subject"], "mark", wanted, descending=True, width=1.0, out_col="_m")
    dist = F.abs(F.col("rank") / F.col("n") - F.col("share"))
    best = at.groupBy("subject", "grade").agg(F.min_by(F.col("_m"), F.struct(dist, F.col("rank"))).alias("_b"))
    out = s.join(best, ["subject", "grade"], "left")
    boundary = (
        F.when(F.col("share").isNull(), F.lit(None).cast("double"))
        .when(F.col("share") == 0, F.lit(UNREACHABLE_BOUNDARY))
        .otherwise(round_half_away("_b", digits))
    )
    return out.select("subject", "grade", "n", "share", boundary.alias("boundary"))


def boundaries_wide(boundaries: DataFrame, scale: GradeScale) -> DataFrame:
    """One row per subject with ``b<points>`` for every grade above U and ``complete``."""
    pts = [p for p in scale.points_best_first() if p > 0]
    b = boundaries.withColumn("_p", grade_points("grade", scale)).where(F.col("_p") > 0)
    aggs = [F.max(F.when(F.col("_p") == p, F.col("boundary"))).alias(f"b{p}") for p in pts]
    aggs.append(F.count_if((F.col("_p") > 0) & F.col("boundary").isNotNull()).alias("_k"))
    wide = b.groupBy("subject").agg(*aggs)
    return wide.withColumn("complete", F.col("_k") == F.lit(len(pts))).drop("_k")


def points_from_boundaries(mark: str, scale: GradeScale) -> F.Column:
    """Number of a subject's boundaries at or below the mark; equal cuts give the higher grade.

    Null when the mark is null or the subject's boundaries are incomplete.
    """
    pts = [p for p in scale.points_best_first() if p > 0]
    total = None
    for p in pts:
        term = F.when(F.col(mark) >= F.col(f"b{p}"), F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return F.when(F.col("complete") & F.col(mark).isNotNull(), total).otherwise(F.lit(None).cast("int"))


def apply_boundaries(
    marks: DataFrame, boundaries: DataFrame, scale: GradeScale, mark: str = "mark",
    points_out: str = "points", grade_out: str = "grade",
) -> DataFrame:
    """Grade marks against their subject's boundaries; adds ``points_out`` and ``grade_out``.

    The wide boundary table has one row per subject, a size bounded by the
    subject map, and is broadcast.
    """
    wide = F.broadcast(boundaries_wide(boundaries, scale))
    j = marks.join(wide, "subject", "left").withColumn("complete", F.coalesce(F.col("complete"), F.lit(False)))
    j = j.withColumn(points_out, points_from_boundaries(mark, scale))
    j = j.withColumn(grade_out, grade_label(points_out, scale))
    return j.drop("complete", *[f"b{p}" for p in scale.points_best_first() if p > 0])


def calibration_population(marks: DataFrame, targets: DataFrame, profile: Profile) -> DataFrame:
    """Entries that set the national boundaries.

    Calibrated subjects only (target matched total at least the minimum).
    Where the profile names a co-entry exclusion, candidates with any row in
    the co-entered subject leave the main subject's set; the list is taken
    before the matched filter. Then: standard age, a calibration score, enough
    GCSEs where the level asks, a mark, the calibration country, and a centre
    type outside the excluded ones (a missing type stays).
    """
    cal = calibrated_subjects(targets, profile.min_target_matched, (profile.target_label,)).where("calibrated")
    rows = marks.join(F.broadcast(cal.select("subject")), "subject", "left_semi")
    if profile.co_entry_exclusion:
        main, co = profile.co_entry_exclusion
        takers = rows.where(F.col("subject") == F.lit(co)).select(F.col("candidate_id").alias("_cand")).distinct()
        rows = rows.join(takers, rows["candidate_id"] == takers["_cand"], "left")
        rows = rows.where(~((F.col("subject") == F.lit(main)) & F.col("_cand").isNotNull())).drop("_cand")
    cond = (
        (F.col("age") == F.lit(profile.standard_age))
        & F.col(profile.calibration_score).isNotNull()
        & F.col("mark").isNotNull()
        & (F.col("country") == F.lit(profile.calibration_country))
    )
    if profile.min_gcses is not None:
        cond = cond & (F.col("n_gcses") >= F.lit(profile.min_gcses))
    if profile.excluded_calibration_centre_types:
        cond = cond & ~F.coalesce(F.col("centre_type").isin(*profile.excluded_calibration_centre_types), F.lit(False))
    return rows.where(cond)


def co_entered_candidates(rows: DataFrame, main: str, co: str) -> DataFrame:
    """Candidates with rows in both subjects, with distinct entry ids in each."""
    both = rows.where(F.col("subject").isin(main, co)).groupBy("candidate_id").agg(
        F.count_distinct(F.when(F.col("subject") == F.lit(main), F.col("entry_id"))).alias("n_main"),
        F.count_distinct(F.when(F.col("subject") == F.lit(co), F.col("entry_id"))).alias("n_co"),
    )
    return both.where((F.col("n_main") > 0) & (F.col("n_co") > 0))


def set_boundaries(calibration: DataFrame, targets: DataFrame, profile: Profile) -> DataFrame:
    """Boundaries of each calibrated subject from its calibration marks and target shares.

    Returns (subject, grade, n, share, boundary) for every grade above U
    that has a target row.
    """
    shares = target_shares(targets, (profile.target_label,)).select("subject", "grade", "share")
    shares = shares.where(grade_points("grade", profile.scale) > 0)
    return nearest_rank_boundaries(materialise(calibration.select("subject", "mark"), "calibration"), shares)
