"""Adjustments after calibration: small cohorts, private candidates, large cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradecast.functions.columns import blend, clamp_between_neighbours, grade_from_cdf, grade_label, normalise_centre_no, taper_weight
from gradecast.operators.allocate import LARGE_COHORT, rank_cohorts, teacher_order
from gradecast.operators.ranking import cohort_totals, join_back, nearest_graded_neighbours, split_by_size
from gradecast.profiles import Profile
from gradecast.session import materialise

COHORT = ["subject", "centre_no"]


def small_cohort_cdfs(graded: DataFrame, profile: Profile, grade_col: str = "imputed") -> DataFrame:
    """Add, on rows of cohorts with harmonic size at most the small limit, the cohort's
    CAG CDF ``cag<p>``, model-grade CDF ``mod<p>`` and weight ``w``.

    ``grade_col`` holds model grade points; a null grade counts only in the
    denominator. Cohort totals are aggregated and joined back, so a very
    large cohort is combined map-side rather than in one task. Only rows of
    small cohorts are shuffled; others get nulls.
    """
    pts = profile.scale.points_best_first()
    n = F.count(F.lit(1))
    aggs = [n.alias("_n")]
    for p in pts:
        aggs.append((F.count_if(F.col("points") >= F.lit(p)) / n).alias(f"cag{p}"))
        aggs.append((F.count_if(F.col(grade_col) >= F.lit(p)) / n).alias(f"mod{p}"))
    small = F.col("h") <= F.lit(profile.small_no_weight)
    out = cohort_totals(graded.where(small), COHORT, aggs)
    out = out.withColumn("w", taper_weight("h", profile.small_full_weight, profile.small_no_weight))
    return out.unionByName(graded.where(~F.coalesce(small, F.lit(False))), allowMissingColumns=True)


def adjust_small_centres(graded: DataFrame, profile: Profile, grade_col: str = "imputed") -> DataFrame:
    """Regrade cohorts with harmonic size at most 15 from a blend of CAG and model CDFs.

    Weight 1 on the CAGs up to size 5, tapering to 0 at 15. Each entry keeps
    its rank and mark; its grade becomes the best grade whose blended share
    reaches its mid-rank share. Other cohorts are unchanged.
    """
    pts = profile.scale.points_best_first()
    x = small_cohort_cdfs(graded, profile, grade_col)
    x = x.withColumns({f"blend{p}": blend("w", f"cag{p}", f"mod{p}") for p in pts})
    g, _, _ = grade_from_cdf("rho", [f"blend{p}" for p in pts], profile.scale)
    small = F.col("h") <= F.lit(profile.small_no_weight)
    x = x.withColumn(grade_col, F.when(small, g).otherwise(F.col(grade_col)))
    drop = ["_n", *[f"{k}{p}" for k in ("cag", "mod", "blend") for p in pts]]
    return x.drop(*drop)


def slot_private_candidates(graded: DataFrame, private_rows: DataFrame, profile: Profile, grade_col: str = "imputed") -> DataFrame:
    """Grade private entries from their place in the cohort's full rank order.

    Private rows join their cohort's graded rows; ranks are redone with them.
    A private entry takes its CAG limited to the range between the nearest
    graded entries above and below, found chunk by chunk with running
    windows (see ``nearest_graded_neighbours``). Where ``graded`` has ranks,
    cohorts without a private entry keep them as ``full_rank`` and are not
    ranked again; their rows have no neighbours.
    """
    if "rank" in graded.columns:
        # Private entries are few, and so are their cohorts: small enough to broadcast.
        joined = private_rows.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("_joined"))
        flagged = join_back(graded, F.broadcast(joined), COHORT, "left")
        rest = flagged.where("_joined is null").drop("_joined").withColumns({"is_private": F.lit(False), "full_rank": F.col("rank")})
        inside = flagged.where("_joined is not null")
        large = inside.where(F.col("rank") > F.lit(LARGE_COHORT)).select(*COHORT).unionByName(joined.where(F.col("_joined") > F.lit(LARGE_COHORT)).select(*COHORT))
        few, many = split_by_size(_together(inside.drop("_joined"), private_rows), COHORT, large)
        return _slotted_small(few, grade_col).unionByName(_slotted(materialise(many, "large"), grade_col)).unionByName(rest, allowMissingColumns=True)
    return _slotted(_together(graded, private_rows), grade_col)


def _together(graded: DataFrame, private_rows: DataFrame) -> DataFrame:
    allrows = graded.unionByName(private_rows.withColumn("is_private", F.lit(True)), allowMissingColumns=True)
    return allrows.withColumn("is_private", F.coalesce(F.col("is_private"), F.lit(False)))


RANK_IDS = ("entry_id", "matched_on", "link_no")


def _slotted_small(rows: DataFrame, grade_col: str) -> DataFrame:
    """``_slotted`` for cohorts that one task can hold: one shuffle serves ranks and neighbours."""
    own = Window.partitionBy(*COHORT)
    nearest = lambda order: F.last(grade_col, ignorenulls=True).over(own.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    ranked = rows.withColumn("full_rank", F.row_number().over(own.orderBy(*teacher_order(*RANK_IDS))).cast("bigint"))
    ranked = ranked.withColumn("above", nearest(F.col("full_rank").asc())).withColumn("below", nearest(F.col("full_rank").desc()))
    return _clamped(ranked, grade_col)


def _slotted(rows: DataFrame, grade_col: str) -> DataFrame:
    ranked = rank_cohorts(rows, COHORT, RANK_IDS, "full_rank", None)
    return _clamped(nearest_graded_neighbours(ranked, COHORT, "full_rank", grade_col), grade_col)


def _clamped(rows: DataFrame, grade_col: str) -> DataFrame:
    slotted = clamp_between_neighbours("points", "above", "below")
    return rows.withColumn(grade_col, F.when(F.col("is_private"), slotted).otherwise(F.col(grade_col)))


def large_cohort_list(large_cohorts: DataFrame, subjects: tuple[str, ...]) -> DataFrame:
    """Listed large cohorts, normalised and de-duplicated."""
    return large_cohorts.select("subject", normalise_centre_no("centre_no").alias("centre_no")).where(
        F.col("subject").isin(*subjects)
    ).distinct()


def tie_block_best(rows: DataFrame, grade_col: str, block_size: int = 10) -> DataFrame:
    """Within (subject, centre, CAG), blocks of ``ceil(centre_rank / size)`` take their best grade.

    Missing ranks form one block per (subject, centre, CAG). One missing
    grade makes the whole block's grade missing. Adds ``block`` and ``best``.
    """
    block = F.ceil(F.col("centre_rank") / F.lit(float(block_size))).cast("bigint")
    x = rows.withColumn("block", block)
    best = F.when(F.max(F.col(grade_col).isNull().cast("int")) == 1, F.lit(None).cast("int")).otherwise(F.max(grade_col))
    return cohort_totals(x, ["subject", "centre_no", "cag", "block"], [best.alias("best")])


def adjust_large_centres(final: DataFrame, large_cohorts: DataFrame, profile: Profile, grade_col: str = "imputed") -> DataFrame:
    """Level up tie blocks in listed large cohorts; other rows are unchanged.

    The list grows with centres, so its join is left to the planner's size
    checks rather than forced to broadcast.
    """
    listed = large_cohort_list(large_cohorts, profile.large_centre_subjects).withColumn("_listed", F.lit(True))
    x = final.join(listed, COHORT, "left")
    in_scope = F.coalesce(F.col("_listed"), F.lit(False)) & F.col("cag").isin(*profile.large_centre_grades)
    x = x.withColumn("_scope", in_scope)
    levelled = tie_block_best(x.where("_scope"), grade_col, profile.block_size)
    levelled = levelled.withColumn(grade_col, F.col("best")).drop("best", "block")
    rest = x.where(~F.col("_scope"))
    return levelled.unionByName(rest).drop("_listed", "_scope")


def label(df: DataFrame, points_col: str, out: str, profile: Profile) -> DataFrame:
    return df.withColumn(out, grade_label(points_col, profile.scale))
