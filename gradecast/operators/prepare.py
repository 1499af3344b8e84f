"""Preparation: usable history and this year's modelled and private entries."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradecast.functions.columns import grade_points, is_matched, series_year
from gradecast.operators.centres import entry_role, remap_centres, with_dlp_flag
from gradecast.operators.linking import ENTRY_COLUMNS, grades_for_link, link_assessments, map_subjects
from gradecast.profiles import Profile
from gradecast.session import materialise

PREPARED_HISTORY_COLUMNS = (
    "entry_id", "matched_on", "candidate_id", "centre_no", "subject", "qual_type", "reform_phase", "grade",
    "series", "private_flag", "age", "n_gcses", "mean_gcse_uk", "ks2_score",
)


def prepare_history(
    history: DataFrame,
    renumbers: DataFrame,
    subject_codes: DataFrame,
    dlp: DataFrame,
    profile: Profile | tuple[Profile, ...],
    apply_grade_rules: bool = True,
) -> DataFrame:
    """One level's usable history from the conformed results.

    Given several profiles, the results are read once for all of them, and
    ``level`` tells their rows apart.

    Centres are renumbered one step, subjects attached by both codes (each
    match a row), and rows kept when the map level is the profile's, the
    series and reform phase are in scope, the candidate sat every paper, and
    the entry is not private outside a distance-learning centre. With
    ``apply_grade_rules`` the grade must be on the scale and excluded
    subjects go; the decile cuts are trained before those two rules.
    All filters are conjunctive and sit above two broadcast joins.
    """
    several = isinstance(profile, tuple)
    profiles = profile if several else (profile,)
    remapped = remap_centres(history, renumbers)
    mapped = map_subjects(
        remapped.drop("level"), subject_codes.where(F.col("level").isin(*(p.level for p in profiles))),
        map_cols=("subject", "level", "qual_type", "reform_phase"),
    )
    flagged = with_dlp_flag(mapped, dlp)

    def by_level(rule: Callable[[Profile], F.Column]) -> F.Column:
        """``rule`` of each row's own level."""
        return reduce(or_, ((F.col("level") == F.lit(p.level)) & rule(p) for p in profiles)) if several else rule(profile)

    # Separate conjuncts (a filter treats null as false) let Catalyst push the
    # history-only ones below the joins into the Parquet scan.
    kept = (
        flagged.where(F.col("series").isin(*dict.fromkeys(s for p in profiles for s in p.history_series)))
        .where(F.col("partial_absence") == F.lit(0))
        .where(by_level(lambda p: F.col("series").isin(*p.history_series) & F.col("reform_phase").isin(*p.reform_phases)))
        .where((F.col("private_flag") == F.lit(0)) | F.col("is_dlp"))
    )
    if apply_grade_rules:
        kept = kept.where(by_level(lambda p: grade_points("grade", p.scale).isNotNull()))
        kept = kept.where(by_level(lambda p: ~F.coalesce(F.col("subject").isin(*p.excluded_subjects), F.lit(False))))
    return kept.select(*PREPARED_HISTORY_COLUMNS, *["level"] * several)


def one_score_per_candidate(history_for_cuts: DataFrame, profile: Profile) -> DataFrame:
    """Each matched candidate's score from its newest series, then smallest entry id.

    A candidate's rows are reduced map-side, so a prolific candidate never
    gathers all its rows in one place.
    """
    score = profile.model_score
    matched = history_for_cuts.where(is_matched(profile, score))
    # Series and entry id in one number, missing ones first: unlike a struct, Spark aggregates it without sorting.
    series = F.coalesce((-series_year("series")).cast("decimal(10,0)"), F.lit(Decimal(-3 * 10**9)))
    entry = F.coalesce(F.col("entry_id").cast("decimal(19,0)"), F.lit(Decimal(-(10**19 - 1))))
    order = series * F.lit(Decimal(2 * 10**19)) + entry
    return matched.groupBy("candidate_id").agg(F.min_by(F.col(score), order).alias("prior_score"))


def current_rows(
    grades_raw: DataFrame,
    entries: DataFrame,
    subject_codes: DataFrame,
    dlp: DataFrame,
    profile: Profile,
) -> DataFrame:
    """This year's teacher grades of a level, linked, graded on the scale, with subjects.

    Every linked grade whose CAG is on the scale gets the subjects of map
    rows of the level by specification code and, separately, by
    certification code (``matched_on``). Excluded subjects go. Each row
    keeps its ``points``, ``is_dlp`` and ``role`` (modelled, private or
    dropped). Unlinked grades stay, with null entry attributes. ``role_row``
    numbers the rows of one entry, subject and role: matches by certification
    code first, then by link.
    """
    return current_rows_by_level(grades_raw, entries, subject_codes, dlp, (profile,)).drop("level")


def current_rows_by_level(
    grades_raw: DataFrame,
    entries: DataFrame,
    subject_codes: DataFrame,
    dlp: DataFrame,
    profiles: tuple[Profile, ...],
) -> DataFrame:
    """``current_rows`` of several levels, told apart by ``level``; grades are linked once for all of them."""
    any_of = lambda conditions: reduce(or_, conditions)
    own_level = lambda p: F.col("qualification_level") == F.lit(p.level) if p.filter_grades_by_level else F.lit(True)
    # Grades that no level can use are dropped before they are shuffled.
    usable = any_of(own_level(p) & grade_points("cag", p.scale).isNotNull() for p in profiles)
    grades = materialise(grades_for_link(grades_raw, None).where(usable).drop("submitted_at", "n_submissions"), "grades")
    # So are entries whose code no grade has: codes are a fixed list of some thousands, small enough to broadcast.
    used = grades.select(F.explode(F.array("cert_code", "spec_code")).alias("entry_code")).distinct()
    linked = link_assessments(grades, entries.join(F.broadcast(used), "entry_code", "left_semi"))
    codes = subject_codes.where(F.col("level").isin(*(p.level for p in profiles)))
    mapped = map_subjects(linked, codes, map_cols=("subject", "level", "qual_type"))
    counted = any_of(
        (F.col("level") == F.lit(p.level)) & own_level(p) & ~F.coalesce(F.col("subject").isin(*p.excluded_subjects), F.lit(False)) for p in profiles
    )
    points = F.coalesce(*(F.when(F.col("level") == F.lit(p.level), grade_points("cag", p.scale)) for p in profiles))
    mapped = mapped.where(counted).withColumn("points", points).where(F.col("points").isNotNull()).drop("qualification_level")
    # A grade linked to repeated entry rows, or mapped to several subjects, gives several
    # rows; number them in a fixed order so (entry_id, matched_on, link_no) is a unique key.
    per_grade = Window.partitionBy("entry_id", "level", "matched_on").orderBy(
        "subject", *[F.col(c).asc_nulls_first() for c in ENTRY_COLUMNS]
    )
    mapped = mapped.withColumn("link_no", F.row_number().over(per_grade))
    flagged = with_dlp_flag(mapped, dlp)
    order = Window.partitionBy("entry_id", "level", "subject", "role").orderBy("matched_on", "link_no")
    return flagged.withColumn("role", entry_role()).withColumn("role_row", F.row_number().over(order))


def history_subject_counts(prepared_history: DataFrame) -> DataFrame:
    """Rows of usable history per subject, and per level if there are several; small. Counts made before are taken as they are."""
    if "n_history" in prepared_history.columns:
        return prepared_history
    keys = [c for c in ("level", "subject") if c in prepared_history.columns]
    return prepared_history.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_history"))


def subjects_without_history(
    linked: DataFrame, subject_codes: DataFrame, prepared_history: DataFrame, level: str
) -> DataFrame:
    """Per subject of this year's linked grades: current entries, history rows and whether history exists.

    A grade belongs to every subject of a map row of the level whose spec
    code or certification code equals its own.
    """
    mapped = map_subjects(linked.select("entry_id", "spec_code", "cert_code"), subject_codes, level=level, map_cols=("subject",))
    cur = mapped.groupBy("subject").agg(F.count_distinct("entry_id").alias("n_current"))
    hist = history_subject_counts(prepared_history)
    out = cur.join(hist, "subject", "left")
    return out.select(
        F.lit(level).alias("level"),
        "subject",
        F.col("n_current").cast("bigint"),
        F.coalesce(F.col("n_history"), F.lit(0)).cast("bigint").alias("n_history"),
        (F.coalesce(F.col("n_history"), F.lit(0)) > 0).alias("has_history"),
    )


def subject_sizes(current: DataFrame, prepared_history: DataFrame, profile: Profile, min_size: int | None = None) -> DataFrame:
    """Current rows per subject with history, and whether the subject is kept.

    Subjects without usable history are left out; private and unlinked
    grades count. The result has one row per subject.
    """
    min_size = profile.min_subject_size if min_size is None else min_size
    with_hist = history_subject_counts(prepared_history).select("subject")
    counts = current.join(F.broadcast(with_hist), "subject", "left_semi").groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_entries")
    )
    return counts.select(
        F.lit(profile.level).alias("level"),
        "subject",
        F.col("n_entries").cast("bigint"),
        (F.col("n_entries") >= F.lit(min_size)).alias("kept"),
    )


def kept_current(current: DataFrame, sizes: DataFrame) -> DataFrame:
    """Current rows of subjects that have history and reach the minimum size.

    ``sizes`` has one row per subject (bounded by the subject map), so it is
    broadcast back instead of counting over a skewed window.
    """
    kept = sizes.where("kept").select("subject")
    return current.join(F.broadcast(kept), "subject", "left_semi")


def set_aside(current: DataFrame, sizes: DataFrame) -> DataFrame:
    """Current rows that are not graded, with the reason; dropped rows are not listed."""
    flags = sizes.select("subject", "kept")
    joined = current.where(F.col("role") != "dropped").join(F.broadcast(flags), "subject", "left")
    reason = F.when(F.col("kept").isNull(), F.lit("no history")).when(~F.col("kept"), F.lit("small subject"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("kept")
