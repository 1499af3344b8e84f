"""A full standardisation run for one qualification profile.

Stages, each a DataFrame transformation:

1. prepare usable history and this year's linked, graded entries;
2. predict every cohort's CDF from its history and intake change;
3. impute marks down each cohort's rank order;
4. set national boundaries from the calibration population and grade all
   modelled entries by mark;
5. regrade small cohorts, slot private candidates in, and (GCSE) level up
   tie blocks in listed large cohorts.

Results that several stages reuse are materialised once (see
``gradecast.session.materialise``): prepared history, linked entries,
predictions, marks and boundaries. Everything after the predictions is worked
out on first use, so a job pays only for the stages that it reads.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradecast.functions.columns import grade_label, grade_points
from gradecast.operators import model as M
from gradecast.operators.adjust import adjust_large_centres, adjust_small_centres, slot_private_candidates
from gradecast.operators.allocate import apply_boundaries, calibrated_subjects, calibration_population, impute_marks, set_boundaries
from gradecast.operators.prepare import current_rows, current_rows_by_level, kept_current, one_score_per_candidate, prepare_history, set_aside, subject_sizes
from gradecast.profiles import Profile, profile_for
from gradecast.session import materialise
from gradecast.sources.feeds import conform_entries, conform_history, read_table


class Feeds:
    """Input tables of a run, opened on first use: conformed history and entries, teacher grades and lookups.

    A job needs only the tables that it uses to be there. ``grades`` replaces
    the raw teacher-grade feed, for instance with the latest submissions.
    A job that runs several levels names them in ``profiles``: their past
    results are then prepared in one pass, and so are their linked grades.
    """

    def __init__(self, spark: SparkSession, folder: str, grades: DataFrame | None = None, profiles: tuple[Profile, ...] = ()):
        self._read = lambda name: read_table(spark, folder, name)
        self._grades = grades
        self._profiles = profiles

    @cached_property
    def history(self) -> DataFrame:
        return conform_history(self._read("results_history"))

    @cached_property
    def entries(self) -> DataFrame:
        return conform_entries(self._read("exam_entries"))

    @cached_property
    def grades(self) -> DataFrame:
        return self._grades if self._grades is not None else self._read("centre_grades")

    @cached_property
    def subject_codes(self) -> DataFrame:
        return self._read("subject_codes")

    @cached_property
    def renumbers(self) -> DataFrame:
        return self._read("centre_renumbers")

    @cached_property
    def targets(self) -> DataFrame:
        return self._read("grade_targets")

    @cached_property
    def dlp(self) -> DataFrame:
        return self._read("dlp_centres")

    @cached_property
    def large_cohorts(self) -> DataFrame:
        return self._read("large_cohorts")

    def past(self, profile: Profile) -> DataFrame:
        """Written usable history of a level before grade rules (see ``prepare_history``)."""
        if profile in self._profiles:
            return self._past.where(F.col("level") == F.lit(profile.level)).drop("level")
        return materialise(self._usable(profile), "history")

    @cached_property
    def _past(self) -> DataFrame:
        return materialise(self._usable(self._profiles), "history", by="level")

    def _usable(self, profile: Profile | tuple[Profile, ...]) -> DataFrame:
        base = prepare_history(self.history, self.renumbers, self.subject_codes, self.dlp, profile, apply_grade_rules=False)
        # Written without what neither the cuts nor the predictions read.
        return base.drop("matched_on", "qual_type", "reform_phase", "private_flag")

    def current(self, profile: Profile) -> DataFrame:
        """Written current rows of a level (see ``current_rows``)."""
        if profile in self._profiles:
            return self._current.where(F.col("level") == F.lit(profile.level)).drop("level")
        return materialise(current_rows(self.grades, self.entries, self.subject_codes, self.dlp, profile), "current")

    @cached_property
    def _current(self) -> DataFrame:
        return materialise(current_rows_by_level(self.grades, self.entries, self.subject_codes, self.dlp, self._profiles), "current", by="level")


def load_feeds(spark: SparkSession, folder: str, grades: DataFrame | None = None, profiles: tuple[Profile, ...] = ()) -> Feeds:
    """Feeds of a run in the Parquet files of ``folder``."""
    return Feeds(spark, folder, grades, profiles)


@dataclass
class Prepared:
    """Stage 1 and 2 results of a run."""

    profile: Profile
    history: DataFrame  # usable history, grade rules applied
    cut_rows: DataFrame  # rows that train the decile cuts
    scores: DataFrame
    cuts: DataFrame
    inner: list
    matrix: DataFrame
    history_counts: DataFrame  # rows per historical cohort and prior-attainment decile
    centre_history: DataFrame
    history_expected: DataFrame
    current: DataFrame  # linked, graded current rows with subjects and roles
    sizes: DataFrame
    model_rows: DataFrame
    private_rows: DataFrame
    predictions: DataFrame
    current_counts: DataFrame | None = None  # rows per modelled cohort and decile, where the job asks for them


def history_rows(feeds: Feeds, profile: Profile) -> tuple[DataFrame, DataFrame]:
    """A level's usable history, and the rows that train its decile cuts; both read one written table."""
    base = feeds.past(profile)
    graded = base.where(grade_points("grade", profile.scale).isNotNull()).where(
        ~F.coalesce(F.col("subject").isin(*profile.excluded_subjects), F.lit(False))
    )
    return graded, base if profile.cuts_before_grade_rules else graded


def prepare(feeds: Feeds, profile: Profile | str, min_subject_size: int | None = None, by_series: bool = False) -> Prepared:
    """Prepare feeds and predict every current cohort's CDF.

    With ``by_series`` the counts behind the predictions are kept for a job
    that predicts again without a series: past ones are told apart by series,
    and current ones are written too.
    """
    profile = profile_for(profile)
    graded, cut_rows = history_rows(feeds, profile)
    scores = one_score_per_candidate(cut_rows, profile)
    cuts = M.hazen_cuts(scores, profile.level)
    inner = M.inner_cuts(cuts)
    matrix = materialise(M.matrix_wide(graded, inner, profile), "matrix")
    hist_counts = materialise(M.cohort_decile_counts(graded, inner, profile, parts=("series",) * by_series), "history_counts")
    hist = M.history_from_counts(hist_counts, profile)
    hist_exp = M.expected_from_counts(hist_counts, matrix, profile, "p")
    current = feeds.current(profile)
    past = hist_counts.groupBy("subject").agg(F.sum("n").alias("n_history"))
    sizes = materialise(subject_sizes(current, past, profile, min_subject_size), "sizes")
    kept = kept_current(current, sizes)
    model_rows = kept.where(F.col("role") == "modelled")
    private_rows = kept.where(F.col("role") == "private")
    counts = materialise(M.cohort_decile_counts(model_rows, inner, profile, grade_col=None), "current_counts") if by_series else None
    pred = materialise(M.predict_cohorts(counts if by_series else model_rows, inner, matrix, hist, hist_exp, profile), "predictions")
    return Prepared(
        profile, graded, cut_rows, scores, cuts, inner, matrix, hist_counts, hist, hist_exp, current, sizes, model_rows, private_rows, pred, counts
    )


def one_row_per_entry(rows: DataFrame) -> DataFrame:
    """One row for each entry and subject, however many codes or repeated entry rows link them.

    A match by certification code goes before one by specification code, and
    among equals the first link counts.
    """
    order = Window.partitionBy("entry_id", "subject").orderBy("matched_on", "link_no")
    return rows.withColumn("_nth", F.row_number().over(order)).where("_nth = 1").drop("_nth")


def first_rows(rows: DataFrame, profile: Profile) -> DataFrame:
    """``one_row_per_entry`` for current rows of one role, which are numbered already, without what only predictions need."""
    spent = {"entry_code", "link_tier", "is_dlp", "role", "role_row", "mean_gcse_uk", "mean_gcse_england", "ks2_score"} - {profile.calibration_score}
    return rows.where("role_row = 1").drop(*spent)


class Run:
    """The named results of a run, each worked out when it is first asked for.

    Given ``boundaries``, or ``marks`` too, take the place of the run's own.
    Each cohort's grades depend only on its own rows and the boundaries.
    """

    def __init__(self, prepared: Prepared, feeds: Feeds, boundaries: DataFrame | None = None, marks: DataFrame | None = None):
        self.prepared, self.feeds, self.profile = prepared, feeds, prepared.profile
        if boundaries is not None:
            self.boundaries = boundaries
        if marks is not None:
            self.marks = marks

    @cached_property
    def marks(self) -> DataFrame:
        """Modelled entries with rank, mark and unadjusted grade."""
        return materialise(impute_marks(first_rows(self.prepared.model_rows, self.profile), self.prepared.predictions, self.profile), "marks")

    @cached_property
    def private(self) -> DataFrame:
        """Private entries, each once; an entry that is also modelled counts as that."""
        rows = first_rows(self.prepared.private_rows, self.profile)
        rows = rows.join(self.marks.select("entry_id", "subject"), ["entry_id", "subject"], "left_anti")
        return materialise(rows.withColumn("status", F.lit("private")), "private")

    @cached_property
    def calibration(self) -> DataFrame:
        """Entries that set the boundaries."""
        return calibration_population(self.marks, self.feeds.targets, self.profile)

    @cached_property
    def boundaries(self) -> DataFrame:
        """National mark boundaries by subject and grade."""
        return materialise(set_boundaries(self.calibration, self.feeds.targets, self.profile), "boundaries")

    @cached_property
    def initial(self) -> DataFrame:
        """Grades from boundaries, before adjustments."""
        cal = calibrated_subjects(self.feeds.targets, self.profile.min_target_matched, (self.profile.target_label,)).select(
            "subject", F.col("calibrated").alias("_cal")
        )
        graded = apply_boundaries(self.marks, self.boundaries, self.profile.scale, points_out="_bpoints", grade_out="_bgrade")
        graded = graded.join(F.broadcast(cal), "subject", "left").withColumn("_cal", F.coalesce(F.col("_cal"), F.lit(False)))
        status = (
            F.when(~F.col("_cal"), F.lit("uncalibrated subject"))
            .when(F.col("mark").isNull(), F.lit("no prediction"))
            .when(F.col("_bpoints").isNull(), F.lit("no boundaries"))
            .otherwise(F.lit("calibrated"))
        )
        graded = graded.withColumn("status", status)
        graded = graded.withColumn("imputed", F.when(F.col("status") == "calibrated", F.col("_bpoints")).otherwise(F.col("g")))
        return graded.drop("_bpoints", "_bgrade", "_cal")

    @cached_property
    def small(self) -> DataFrame:
        """Grades after the small-cohort adjustment."""
        small = adjust_small_centres(self.initial, self.profile)
        small = small.withColumn("status", F.when(F.col("h") <= F.lit(self.profile.small_no_weight), F.lit("small cohort")).otherwise(F.col("status")))
        # Each adjustment reads its input several times: written once, the plan of the next one stays small.
        return materialise(small, "small")

    @cached_property
    def slotted(self) -> DataFrame:
        """These grades, and private candidates slotted in."""
        return materialise(slot_private_candidates(self.small, self.private, self.profile), "slotted")

    @cached_property
    def final(self) -> DataFrame:
        """Grades after private slotting and, where the profile asks, large cohorts."""
        final = adjust_large_centres(self.slotted, self.feeds.large_cohorts, self.profile) if self.profile.large_centre_step else self.slotted
        return final.withColumn("final_grade", grade_label("imputed", self.profile.scale)).withColumn("unadjusted_grade", grade_label("g", self.profile.scale))

    @cached_property
    def set_aside(self) -> DataFrame:
        """Entries of subjects without history or below the minimum size."""
        return one_row_per_entry(set_aside(self.prepared.current, self.prepared.sizes))


def standardise(feeds: Feeds, profile: Profile | str, min_subject_size: int | None = None) -> Run:
    """A run of all stages for one profile."""
    return Run(prepare(feeds, profile, min_subject_size), feeds)


COHORT = ["subject", "centre_no"]


def regrade(run: Run, feeds: Feeds, corrected: DataFrame) -> DataFrame:
    """Grade again the cohorts touched by corrections, against the boundaries of ``run``.

    ``feeds.grades`` holds the latest teacher grades now; ``corrected`` has
    the ``entry_id`` of every submission that is new since the run or has
    been replaced. Touched cohorts are predicted, ranked and graded anew from
    the run's history; subjects set aside then stay aside. Returns the run's
    final grades with those of touched cohorts replaced, and ``regraded``.
    """
    prep, profile = run.prepared, run.profile
    current = feeds.current(profile)
    rows = current.select("entry_id", *COHORT).unionByName(prep.current.select("entry_id", *COHORT))
    touched = materialise(rows.join(corrected.select("entry_id"), "entry_id", "left_semi").select(*COHORT).distinct(), "touched")
    kept = kept_current(current, prep.sizes).join(touched, COHORT, "left_semi")
    model_rows = kept.where(F.col("role") == "modelled")
    pred = M.predict_cohorts(model_rows, prep.inner, prep.matrix, prep.centre_history, prep.history_expected, profile)
    again = replace(prep, current=current, model_rows=model_rows, private_rows=kept.where(F.col("role") == "private"), predictions=materialise(pred, "predictions"))
    final = Run(again, feeds, run.boundaries).final
    unchanged = run.final.join(touched, COHORT, "left_anti")
    return final.select(*FINAL_COLUMNS, F.lit(True).alias("regraded")).unionByName(
        unchanged.select(*FINAL_COLUMNS, F.lit(False).alias("regraded"))
    )


FINAL_COLUMNS = (
    "entry_id", "matched_on", "link_no", "candidate_id", "centre_no", "subject", "qual_type", "cert_code", "spec_code",
    "cag", "centre_rank", "private_flag", "centre_type", "mark", "unadjusted_grade", "final_grade", "status",
)


def final_grades(run: Run, include_set_aside: bool = True) -> DataFrame:
    """Each entry with its mark, unadjusted grade, final grade and status.

    Entries set aside (subjects without history or below the minimum size)
    are included with null grades and the reason as their status, so every
    current entry of the level is accounted for.
    """
    graded = run.final.select(*FINAL_COLUMNS)
    if not include_set_aside:
        return graded
    aside = run.set_aside.withColumn("status", F.col("reason"))
    return graded.unionByName(aside.select(*[c for c in FINAL_COLUMNS if c in aside.columns]), allowMissingColumns=True)
