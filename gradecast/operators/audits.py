"""Audits and comparisons around a run: feed quality, submissions, distributions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.functions.columns import grade_label, grade_points, is_matched, normalise_centre_no
from gradecast.operators.allocate import points_by_level
from gradecast.profiles import A_LEVEL, PROFILES, Profile

LEVELS = tuple(PROFILES)

# The default close of the teacher-grade submission window (UTC).
SUBMISSION_CLOSE = dt.datetime(2020, 6, 12, 0, 0, 0)


def invalid_grade_counts(history_raw: DataFrame, grades_raw: DataFrame) -> DataFrame:
    """Grade values off their level's scale, per source, level and value; null counts as a value.

    "*" in A level history is a valid alias of A*.
    """
    def part(df: DataFrame, col: str, source: str, alias_ok: bool) -> DataFrame:
        x = df.where(F.col("qualification_level").isin(*LEVELS)).select(
            F.lit(source).alias("source"), F.col("qualification_level").alias("level"), F.col(col).alias("value")
        )
        valid = points_by_level("level", "value").isNotNull()
        if alias_ok:
            valid = valid | ((F.col("level") == F.lit(A_LEVEL.level)) & (F.col("value") == F.lit("*")))
        return x.where(~F.coalesce(valid, F.lit(False)))

    both = part(history_raw, "grade", "history", True).unionByName(part(grades_raw, "cag", "teacher", False))
    return both.groupBy("source", "level", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def is_late(close: dt.datetime = SUBMISSION_CLOSE) -> F.Column:
    """True for submissions at or after the close (UTC)."""
    epoch = int(close.replace(tzinfo=dt.timezone.utc).timestamp())
    return F.col("submitted_at") >= F.timestamp_seconds(F.lit(epoch))


def submission_lateness(grades_raw: DataFrame, close: dt.datetime = SUBMISSION_CLOSE) -> DataFrame:
    """Per centre: submissions, those at or after the close, and the first and last times."""
    g = grades_raw.withColumn("centre_no", normalise_centre_no("centre_no"))
    late = is_late(close)
    return g.groupBy("centre_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(late).cast("bigint").alias("n_late"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
    )


def centre_match_rates(entries: DataFrame) -> DataFrame:
    """Per level and centre: entries, entries with usable prior attainment, and the rate."""
    parts = []
    for prof in PROFILES.values():
        e = entries.where(F.col("level") == F.lit(prof.level))
        parts.append(e.select("level", "centre_no", is_matched(prof, prof.model_score).alias("_m")))
    x = parts[0]
    for p in parts[1:]:
        x = x.unionByName(p)
    out = x.groupBy("level", "centre_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_entries"), F.count_if("_m").cast("bigint").alias("n_matched")
    )
    return out.withColumn("match_rate", F.col("n_matched") / F.col("n_entries"))


def approx_distinct_candidates(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per centre: exact rows and a HyperLogLog++ estimate of distinct candidates.

    One pass, map-side sketches merged per centre, so a hot centre costs no
    more than a cold one. With ``rsd`` 0.01 the standard error is about 1%.
    """
    return history.groupBy("centre_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("candidate_id", rsd).cast("double").alias("n_candidates"),
    )


def cum_shares(df: DataFrame, keys: list[str], points_col: str, profile: Profile, n_name: str = "n", share_name: str = "cum_share") -> DataFrame:
    """One row per key and grade of the scale: rows and share at or above the grade."""
    pts = profile.scale.points_best_first()
    n = F.count(F.lit(1))
    agg = df.groupBy(*keys).agg(n.alias(n_name), *[(F.count_if(F.col(points_col) >= F.lit(p)) / n).alias(f"_s{p}") for p in pts])
    arr = F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"_s{p}").alias("s")) for p in pts])
    x = agg.select(*keys, n_name, F.explode(arr).alias("_x"))
    return x.select(*keys, grade_label(F.col("_x.p"), profile.scale).alias("grade"), F.col(n_name).cast("bigint"), F.col("_x.s").alias(share_name))


def history_grade_trend(prepared_history: DataFrame, profile: Profile) -> DataFrame:
    """National CDF per subject and series of the usable history."""
    x = prepared_history.withColumn("_pts", grade_points("grade", profile.scale))
    return cum_shares(x, ["subject", "series"], "_pts", profile)


def cag_national_distribution(latest_grades: DataFrame, subject_codes: DataFrame, targets: DataFrame, target_shares_df: DataFrame) -> DataFrame:
    """National CDF of the latest teacher grades per level and subject, beside the target shares."""
    parts = []
    for prof in PROFILES.values():
        g = latest_grades.where(F.col("qualification_level") == F.lit(prof.level)).withColumn(
            "_pts", grade_points("cag", prof.scale)
        ).where(F.col("_pts").isNotNull())
        m = F.broadcast(
            subject_codes.where((F.col("level") == F.lit(prof.level)) & F.col("spec_code").isNotNull())
            .select(F.col("spec_code").alias("_code"), "subject").distinct()
        )
        g = g.join(m, g["spec_code"] == m["_code"], "inner")
        shares = cum_shares(g, ["subject"], "_pts", prof, n_name="n_grades", share_name="cag_share")
        t = target_shares_df.where(F.col("level") == F.lit(prof.target_label)).select(
            "subject", "grade", F.col("share").alias("target_share")
        )
        t = t.groupBy("subject", "grade").agg(F.first("target_share").alias("target_share"))
        parts.append(shares.join(F.broadcast(t), ["subject", "grade"], "left").withColumn("level", F.lit(prof.level)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("level", "subject", "grade", "n_grades", "cag_share", "target_share")


def cag_vs_history(ranked: DataFrame, subject_codes: DataFrame, history_long: DataFrame, profile: Profile) -> DataFrame:
    """Each current cohort's CAG CDF against its pooled historical CDF."""
    r = ranked.where(F.col("qualification_level") == F.lit(profile.level))
    m = F.broadcast(
        subject_codes.where((F.col("level") == F.lit(profile.level)) & F.col("spec_code").isNotNull())
        .select(F.col("spec_code").alias("_code"), "subject").distinct()
    )
    r = r.join(m, r["spec_code"] == m["_code"], "inner")
    cur = cum_shares(r, ["subject", "centre_no"], "points", profile, n_name="n_current", share_name="cag_share")
    h = history_long.select("subject", "centre_no", "grade", "n_hist", F.col("cum_share").alias("hist_share"))
    out = cur.join(h, ["subject", "centre_no", "grade"], "left")
    return out.withColumn("diff", F.col("cag_share") - F.col("hist_share")).select(
        "subject", "centre_no", "grade", "n_current", "cag_share", F.col("n_hist").cast("bigint"), "hist_share", "diff"
    )


def outcome_change(final: DataFrame, profile: Profile) -> DataFrame:
    """Per centre and subject: final grades below, equal to and above the teacher grades."""
    return final.groupBy("centre_no", "subject").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_entries"),
        F.count_if(F.col("imputed") < F.col("points")).cast("bigint").alias("n_below"),
        F.count_if(F.col("imputed") == F.col("points")).cast("bigint").alias("n_equal"),
        F.count_if(F.col("imputed") > F.col("points")).cast("bigint").alias("n_above"),
        F.count_if(F.col("imputed").isNull()).cast("bigint").alias("n_ungraded"),
    ).withColumn("level", F.lit(profile.level))


def downgrades_by_centre_type(final: DataFrame, centre_types: DataFrame, profile: Profile) -> DataFrame:
    """Share of entries whose final grade is below the CAG, per centre type."""
    ct = centre_types.select("centre_no", F.col("centre_type").alias("_ct"))
    x = final.join(ct, "centre_no", "left")
    out = x.groupBy(F.col("_ct").alias("centre_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_entries"),
        F.count_if(F.col("imputed") < F.col("points")).cast("bigint").alias("n_downgraded"),
    )
    return out.withColumn("downgrade_share", F.col("n_downgraded") / F.col("n_entries")).withColumn("level", F.lit(profile.level)).select(
        "level", "centre_type", "n_entries", "n_downgraded", "downgrade_share"
    )


def large_centre_grades(grades_raw: DataFrame, subject_codes: DataFrame, profile: Profile) -> DataFrame:
    """Teacher grades of the level with CAG among the large-cohort grades, with their subjects."""
    g = grades_raw.where(F.col("qualification_level") == F.lit(profile.level)).where(
        F.col("cag").isin(*profile.large_centre_grades)
    ).withColumn("centre_no", normalise_centre_no("centre_no"))
    m = F.broadcast(
        subject_codes.where((F.col("level") == F.lit(profile.level)) & F.col("spec_code").isNotNull())
        .select(F.col("spec_code").alias("_code"), "subject").distinct()
    )
    return g.join(m, g["spec_code"] == m["_code"], "inner").drop("_code")


def large_centre_entries(grades_raw: DataFrame, subject_codes: DataFrame, large_cohorts: DataFrame, profile: Profile) -> DataFrame:
    """Per listed large cohort: list rows and teacher grades 4 to 1 in it."""
    lst = large_cohorts.select("subject", normalise_centre_no("centre_no").alias("centre_no")).where(
        F.col("subject").isin(*profile.large_centre_subjects)
    )
    listed = lst.groupBy("subject", "centre_no").agg(F.count(F.lit(1)).cast("bigint").alias("n_listed"))
    g = large_centre_grades(grades_raw, subject_codes, profile)
    counts = g.groupBy("subject", "centre_no").agg(F.count(F.lit(1)).alias("n_grades"))
    out = listed.join(counts, ["subject", "centre_no"], "left")
    return out.select("subject", "centre_no", "n_listed", F.coalesce(F.col("n_grades"), F.lit(0)).cast("bigint").alias("n_grades"))


def neighbour_slots(ranked: DataFrame, is_private: F.Column, grade: F.Column) -> DataFrame:
    """Private rows of a ranked cohort table with their graded neighbours and slotted grade.

    ``ranked`` has cohort keys (qualification_level, centre_no, spec_code),
    cohort_rank and points; ``grade`` gives graded rows' grades.
    """
    from gradecast.functions.columns import clamp_between_neighbours

    from gradecast.operators.ranking import nearest_graded_neighbours

    x = ranked.withColumn("_priv", is_private).withColumn("_grade", F.when(~F.col("_priv"), grade))
    x = nearest_graded_neighbours(x, ["qualification_level", "centre_no", "spec_code"], "cohort_rank", "_grade")
    x = x.where("_priv").withColumn("slotted", clamp_between_neighbours("points", "above", "below"))
    return x.select("entry_id", "cohort_rank", F.col("points").cast("int"), F.col("above").cast("int"), F.col("below").cast("int"), F.col("slotted").cast("int"))


def final_grade_distribution(final: DataFrame, target_shares_df: DataFrame, profile: Profile) -> DataFrame:
    """National CDF of final grades per subject, beside the teacher grades' CDF and the target shares.

    Only entries with a final grade count, so the three shares describe the
    same entries; boundaries are not reset after adjustments, so the final
    shares can drift off the targets.
    """
    graded = final.where(F.col("imputed").isNotNull())
    pts = profile.scale.points_best_first()
    n = F.count(F.lit(1))
    agg = graded.groupBy("subject").agg(
        n.alias("n_entries"),
        *[(F.count_if(F.col("points") >= F.lit(p)) / n).alias(f"_c{p}") for p in pts],
        *[(F.count_if(F.col("imputed") >= F.lit(p)) / n).alias(f"_f{p}") for p in pts],
    )
    arr = F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"_c{p}").alias("c"), F.col(f"_f{p}").alias("f")) for p in pts])
    x = agg.select("subject", "n_entries", F.explode(arr).alias("_x")).select(
        "subject", grade_label(F.col("_x.p"), profile.scale).alias("grade"), F.col("n_entries").cast("bigint"),
        F.col("_x.c").alias("cag_share"), F.col("_x.f").alias("final_share"),
    )
    t = target_shares_df.where(F.col("level") == F.lit(profile.target_label)).groupBy("subject", "grade").agg(
        F.first("share").alias("target_share")
    )
    out = x.join(F.broadcast(t), ["subject", "grade"], "left")
    return out.select(F.lit(profile.level).alias("level"), "subject", "grade", "n_entries", "cag_share", "final_share", "target_share")


def centre_grade_shift(final: DataFrame, profile: Profile) -> DataFrame:
    """Per centre: graded entries, mean teacher and final points, their difference, and moves down and up."""
    graded = final.where(F.col("imputed").isNotNull())
    out = graded.groupBy("centre_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_entries"),
        F.avg("points").alias("mean_cag_points"),
        F.avg("imputed").alias("mean_final_points"),
        F.count_if(F.col("imputed") < F.col("points")).cast("bigint").alias("n_down"),
        F.count_if(F.col("imputed") > F.col("points")).cast("bigint").alias("n_up"),
    )
    return out.withColumn("shift", F.col("mean_final_points") - F.col("mean_cag_points")).select(
        F.lit(profile.level).alias("level"), "centre_no", "n_entries", "mean_cag_points", "mean_final_points", "shift", "n_down", "n_up"
    )
