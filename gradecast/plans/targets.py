"""Boundaries that meet the national targets after all adjustments, not only before them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradecast.functions.columns import clamp_unit, grade_points
from gradecast.operators.adjust import COHORT, adjust_large_centres, adjust_small_centres, large_cohort_list, slot_private_candidates
from gradecast.operators.allocate import nearest_rank_boundaries
from gradecast.plans.standardise import Run
from gradecast.session import materialise

SUBJECT_GRADE = ["subject", "grade"]


def reached_shares(run: Run, calibration: DataFrame) -> DataFrame:
    """Share of each subject's calibration entries at or above each grade, once small and large cohorts are adjusted.

    Private candidates can change other grades only in listed large cohorts, so only there are they slotted in.
    """
    profile, scale, kept = run.profile, run.profile.scale, ["entry_id", "subject", "imputed"]
    if profile.large_centre_step:
        listed = large_cohort_list(run.feeds.large_cohorts, profile.large_centre_subjects)
        inside = lambda rows: rows.join(listed, COHORT, "left_semi")
        large = adjust_large_centres(slot_private_candidates(inside(run.small), inside(run.private), profile), run.feeds.large_cohorts, profile)
        graded = large.select(*kept).unionByName(run.small.join(listed, COHORT, "left_anti").select(*kept))
    else:
        graded = adjust_small_centres(run.initial, profile).select(*kept)
    rows = calibration.select("entry_id", "subject").join(graded, ["entry_id", "subject"])
    pts = [p for p in scale.points_best_first() if p > 0]
    shares = rows.groupBy("subject").agg(*((F.count_if(F.col("imputed") >= p) / F.count(F.lit(1))).alias(f"_s{p}") for p in pts))
    return shares.select("subject", F.inline(F.array(*(F.struct(F.lit(scale.label(p)).alias("grade"), F.col(f"_s{p}").alias("reached")) for p in pts))))


def meet_final_targets(run: Run, rounds: int = 6, tolerance: float = 0.001) -> DataFrame:
    """Move each subject's boundaries until its adjusted grades meet the targets.

    Boundaries are set for a share that starts at the target. Where the
    adjusted grades of the calibration entries then miss the target, the next
    round aims as much higher or lower. A subject has settled when no grade
    misses by more than ``tolerance`` or one entry, or when a round no longer
    brings it closer; only the others are graded again. Each subject keeps the
    round with the smallest miss, so none ends worse than it began.

    Returns level, subject, grade, n, share (the target), first_boundary,
    first_reached, boundary, reached, and round (0: the first was best).
    Every table but the graded entries has one row per subject and grade.
    """
    profile = run.profile
    calibration = materialise(run.calibration.select("entry_id", "subject", "mark"), "calibration")
    aims = run.boundaries.select(*SUBJECT_GRADE, "share", F.col("share").alias("aim"), F.lit(float("inf")).alias("last_miss"))
    tried = None  # the state of every round, a row for each subject and grade
    for number in range(rounds):
        boundaries = run.boundaries if number == 0 else materialise(nearest_rank_boundaries(calibration, aims.select(*SUBJECT_GRADE, F.col("aim").alias("share"))), "boundaries")
        moved = lambda rows: rows.join(F.broadcast(aims.select("subject").distinct()), "subject", "left_semi")
        trial = run if number == 0 else Run(replace(run.prepared, private_rows=moved(run.prepared.private_rows)), run.feeds, boundaries, moved(run.marks))
        state = boundaries.select(*SUBJECT_GRADE, "n", "boundary").join(aims, SUBJECT_GRADE).join(reached_shares(trial, calibration), SUBJECT_GRADE, "left")
        miss = F.max(F.abs(F.col("reached") - F.col("share"))).over(Window.partitionBy("subject"))
        state = materialise(state.select("*", miss.alias("miss"), F.lit(number).alias("round")), "round")
        tried = state if tried is None else tried.unionByName(state)
        moving = state.where((F.col("miss") > F.greatest(F.lit(tolerance), 1 / F.col("n"))) & (F.col("miss") < F.col("last_miss")))
        if moving.isEmpty():
            break
        # Aims stay ordered from the best grade down; a target of nothing stays out of reach.
        down = Window.partitionBy("subject").orderBy(grade_points("grade", profile.scale).desc())
        aim = F.when(F.col("share") == 0, F.lit(0.0)).otherwise(clamp_unit(F.col("aim") + F.col("share") - F.col("reached")))
        aims = moving.withColumn("aim", aim).select(*SUBJECT_GRADE, "share", F.max("aim").over(down).alias("aim"), F.col("miss").alias("last_miss"))
    best = tried.groupBy("subject").agg(F.min(F.struct("miss", "round")).alias("_b")).select("subject", F.col("_b.round").alias("round"))
    first = tried.where("round = 0").select(*SUBJECT_GRADE, F.col("boundary").alias("first_boundary"), F.col("reached").alias("first_reached"))
    return tried.join(best, ["subject", "round"]).join(first, SUBJECT_GRADE).select(
        F.lit(profile.level).alias("level"), *SUBJECT_GRADE, "n", "share", "first_boundary", "first_reached", "boundary", "reached", "round"
    )
