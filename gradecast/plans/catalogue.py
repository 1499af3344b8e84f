"""Every job of the library as a function of (spark, folder of Parquet feeds).

Each function reads the feeds it needs from ``folder``, runs the job on
Spark and returns a DataFrame; jobs that keep tables write them under the
library's table root (see ``gradecast.session``), in a sub-folder tagged by
``folder`` so the tables of different inputs never mix. Jobs parameterised
by a qualification level take ``level`` (default "A level").
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.columns import grade_points
from gradecast.operators import audits as AU
from gradecast.operators import model as M
from gradecast.operators.adjust import large_cohort_list, small_cohort_cdfs, tie_block_best
from gradecast.operators.allocate import (
    apply_boundaries as grade_by_boundaries,
    calibrated_subjects,
    centre_rank_order as rank_order,
    co_entered_candidates,
    nearest_rank_boundaries,
    points_by_level,
    standin_marks,
    target_shares as shares_of_targets,
)
from gradecast.operators.centres import (
    centre_number_texts,
    centre_type_lookup as type_lookup,
    remap_summary,
    renumber_closure,
    split_private as role_split,
)
from gradecast.operators.linking import (
    assessment_link as link_table,
    attach_subject_by_spec,
    duplicate_entry_audit as duplicates,
    entry_link_audit as link_audit,
    grades_for_link,
    link_assessments,
    map_subjects as attach_subjects,
    suggest_links,
)
from gradecast.operators.prepare import (
    PREPARED_HISTORY_COLUMNS,
    current_rows,
    history_subject_counts,
    one_score_per_candidate as first_scores,
    prepare_history as usable_history,
    subject_sizes,
    subjects_without_history as history_presence,
)
from gradecast.operators import evidence as EV, newcomers, reviews as RV
from gradecast.operators.ranking import rank_rows
from gradecast.plans import reports as R, targets as TG
from gradecast.plans.standardise import Feeds, Prepared, Run, final_grades, history_rows, load_feeds, prepare, regrade, standardise
from gradecast.profiles import A_LEVEL, GCSE, PROFILES, Profile, profile_for
from gradecast.session import materialise, table_path
from gradecast.sources import feeds as FD, ingest as IN
from gradecast.sources.store import AssessmentTable, conform_submissions, is_folder, latest_per_key
from gradecast.streaming import assessments as ST

DEFAULT_LEVEL = A_LEVEL.level


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return FD.read_table(spark, folder, name)


def _history(spark, folder):
    return FD.conform_history(_t(spark, folder, "results_history"))


def _entries(spark, folder):
    return FD.conform_entries(_t(spark, folder, "exam_entries"))


def _prepared(spark, folder, prof: Profile, grade_rules: bool = True) -> DataFrame:
    return usable_history(
        _history(spark, folder), _t(spark, folder, "centre_renumbers"), _t(spark, folder, "subject_codes"),
        _t(spark, folder, "dlp_centres"), prof, apply_grade_rules=grade_rules,
    )


def _cut_rows(spark, folder, prof: Profile) -> DataFrame:
    return _prepared(spark, folder, prof, grade_rules=not prof.cuts_before_grade_rules)


def _cuts(spark, folder, prof: Profile) -> DataFrame:
    return M.hazen_cuts(first_scores(_cut_rows(spark, folder, prof), prof), prof.level)


def _matrix(spark, folder, prof: Profile, hist: DataFrame | None = None):
    hist = hist if hist is not None else _prepared(spark, folder, prof)
    inner = M.inner_cuts(_cuts(spark, folder, prof))
    return M.matrix_wide(hist, inner, prof), inner


def _run(spark, folder, level) -> tuple[Feeds, Run]:
    """A full run on the latest submission of each grade."""
    feeds = load_feeds(spark, folder, _latest_grades(spark, folder))
    return feeds, standardise(feeds, level)


def _all_feeds(spark, folder, latest: DataFrame | None = None) -> Feeds:
    """Feeds for full runs of every level on the latest submission of each grade."""
    return load_feeds(spark, folder, latest if latest is not None else _latest_grades(spark, folder), tuple(PROFILES.values()))


def _prepare(spark, folder, level) -> tuple[Feeds, Prepared]:
    """The first stages of a full run: history, current rows and predictions."""
    feeds = load_feeds(spark, folder, _latest_grades(spark, folder))
    return feeds, prepare(feeds, level)


def _latest_grades(spark, folder) -> DataFrame:
    """Latest submission per key, computed directly from the feed."""
    return latest_per_key(conform_submissions(_t(spark, folder, "centre_grades")))


# --- feeds and tables -----------------------------------------------------------------

def ingest_results_history(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed past results, written and read back."""
    out = IN.ingest_results_history(spark, folder, table_path(spark, folder, "results_history"))
    return out.select(
        "entry_id", "candidate_id", "centre_no", "spec_code", "cert_code", "level", "grade", "series", "private_flag",
        "partial_absence", "age", "n_gcses", "mean_gcse_uk", "ks2_score",
    )


def ingest_exam_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed current entries, written and read back."""
    return IN.ingest_exam_entries(spark, folder, table_path(spark, folder, "exam_entries"))


def merge_centre_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all teacher-grade submissions into the assessment table; latest row per key."""
    table = AssessmentTable(spark, table_path(spark, folder, "assessments"))
    table.merge(_t(spark, folder, "centre_grades"))
    return table.read()


def normalise_centre_no(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw centre-number text across feeds with its normalised form and row count."""
    h, e, g = _t(spark, folder, "results_history"), _t(spark, folder, "exam_entries"), _t(spark, folder, "centre_grades")
    r, lc, d = _t(spark, folder, "centre_renumbers"), _t(spark, folder, "large_cohorts"), _t(spark, folder, "dlp_centres")
    return centre_number_texts([(h, "centre_no"), (e, "centre_no"), (g, "centre_no"), (lc, "centre_no"), (d, "centre_no"), (r, "old_centre_no"), (r, "new_centre_no")])


def remap_centres(spark: SparkSession, folder: str) -> DataFrame:
    """History centre numbers and the numbers one renumbering step maps them to."""
    return remap_summary(_history(spark, folder), _t(spark, folder, "centre_renumbers"))


def centre_renumber_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Each old centre number followed through every renumbering to its current number."""
    return renumber_closure(_t(spark, folder, "centre_renumbers"))


def map_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """History rows with subjects by spec code and, separately, by certification code."""
    h = _t(spark, folder, "results_history").select("entry_id", "spec_code", "cert_code")
    out = attach_subjects(h, _t(spark, folder, "subject_codes"))
    return out.select("entry_id", "matched_on", "subject", "level", "qual_type", "reform_phase")


def prepare_history(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Usable history of one level, written and read back."""
    prof = profile_for(level)
    written = FD.write_table(_prepared(spark, folder, prof), table_path(spark, folder, f"prepared_history/level={prof.level}"))
    return written.select(*PREPARED_HISTORY_COLUMNS)


def prepare_current_entries(spark: SparkSession, folder: str) -> DataFrame:
    """This year's linked grades of every level with subject, role and why any are set aside."""
    feeds = load_feeds(spark, folder)
    out = None
    for prof in PROFILES.values():
        cur = current_rows(feeds.grades, feeds.entries, feeds.subject_codes, feeds.dlp, prof)
        sizes = subject_sizes(cur, usable_history(feeds.history, feeds.renumbers, feeds.subject_codes, feeds.dlp, prof), prof)
        x = cur.join(F.broadcast(sizes.select("subject", "kept")), "subject", "left")
        status = F.when(F.col("kept").isNull(), F.lit("no history")).when(~F.col("kept"), F.lit("small subject")).otherwise(F.col("role"))
        part = x.select(
            F.lit(prof.level).alias("level"), "entry_id", "matched_on", "candidate_id", "centre_no", "subject", "qual_type",
            "cag", "points", "centre_rank", "link_tier", "private_flag", "is_dlp", "role", status.alias("status"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def assessment_link(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Teacher grades of a level linked to entries by certification, then specification code."""
    prof = profile_for(level)
    return link_table(_t(spark, folder, "centre_grades"), _entries(spark, folder), prof.level if prof.filter_grades_by_level else None)


def entry_link_audit(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Grades linked by each code, unlinked, linked twice, and entries without grades."""
    prof = profile_for(level)
    return link_audit(_t(spark, folder, "centre_grades"), _entries(spark, folder), prof.level if prof.filter_grades_by_level else None, prof.level, prof.level)


def duplicate_entry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Entry keys seen more than once, with their distinct rows."""
    return duplicates(_t(spark, folder, "exam_entries"))


def split_private(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry with its role: modelled, private or dropped."""
    return role_split(_entries(spark, folder), _t(spark, folder, "dlp_centres"))


def valid_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Each teacher grade checked against its level's scale, with points."""
    g = _t(spark, folder, "centre_grades")
    pts = points_by_level("qualification_level", "cag")
    return g.select("entry_id", "qualification_level", "cag", pts.alias("points"), pts.isNotNull().alias("valid"))


def invalid_grade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Off-scale grade values in past results and teacher grades."""
    return AU.invalid_grade_counts(_t(spark, folder, "results_history"), _t(spark, folder, "centre_grades"))


def submission_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per centre: submissions, late submissions and the first and last times."""
    return AU.submission_lateness(_t(spark, folder, "centre_grades"))


def centre_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per level and centre: share of entries with usable prior attainment."""
    return AU.centre_match_rates(_entries(spark, folder))


def centre_type_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One centre type per centre."""
    return type_lookup(_entries(spark, folder))


def approx_distinct_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per centre: rows and an estimate of distinct candidates."""
    return AU.approx_distinct_candidates(_history(spark, folder))


# --- subjects and sizes ---------------------------------------------------------------

def subjects_without_history(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """This year's subjects of a level, their history rows and whether any exist."""
    prof = profile_for(level)
    linked = assessment_link(spark, folder, prof.level)
    return history_presence(linked, _t(spark, folder, "subject_codes"), _prepared(spark, folder, prof), prof.level)


def min_subject_size(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL, min_size: int | None = None) -> DataFrame:
    """Current rows per subject with history, and whether the subject reaches the minimum size."""
    prof = profile_for(level)
    feeds = load_feeds(spark, folder)
    cur = current_rows(feeds.grades, feeds.entries, feeds.subject_codes, feeds.dlp, prof)
    return subject_sizes(cur, _prepared(spark, folder, prof), prof, min_size)


def exclude_co_entered(spark: SparkSession, folder: str) -> DataFrame:
    """A level candidates entered for both Mathematics and Further Mathematics."""
    linked = assessment_link(spark, folder, A_LEVEL.level)
    rows = attach_subjects(linked, _t(spark, folder, "subject_codes"), level=A_LEVEL.level, map_cols=("subject",))
    main, co = A_LEVEL.co_entry_exclusion
    out = co_entered_candidates(rows, main, co)
    return out.select("candidate_id", F.col("n_main").cast("bigint").alias("n_maths"), F.col("n_co").cast("bigint").alias("n_further_maths"))


def target_shares(spark: SparkSession, folder: str) -> DataFrame:
    """National cumulative targets as shares per level, subject and grade."""
    return shares_of_targets(_t(spark, folder, "grade_targets"))


def uncalibrated_subjects(spark: SparkSession, folder: str, min_matched: int = 500) -> DataFrame:
    """Per level and subject: the target matched total and whether it is calibrated."""
    return calibrated_subjects(_t(spark, folder, "grade_targets"), min_matched)


# --- the model --------------------------------------------------------------------------

def one_score_per_candidate(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """One prior-attainment score per matched historical candidate."""
    prof = profile_for(level)
    return first_scores(_cut_rows(spark, folder, prof), prof)


def prior_decile_cuts(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Exact Hazen decile cuts of prior attainment."""
    return _cuts(spark, folder, profile_for(level))


def prior_decile_cuts_approx(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Approximate decile cuts from one sketch pass."""
    prof = profile_for(level)
    return M.approx_cuts(first_scores(_cut_rows(spark, folder, prof), prof), prof.level)


def report_prior_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """The nine inner cuts of every level, highest first."""
    return R.report_prior_cuts([(prof, _cuts(spark, folder, prof)) for prof in PROFILES.values()])


def prediction_matrix(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """National CDF of matched history per subject and decile."""
    prof = profile_for(level)
    m, _ = _matrix(spark, folder, prof)
    return M.matrix_long(m, prof)


def centre_history(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Historical cohorts: rows, matched rows, match rate and CDF."""
    prof = profile_for(level)
    h = M.centre_history(_prepared(spark, folder, prof), prof)
    out = M.to_long(h, ["subject", "centre_no"], "c", "cum_share", prof, extra=["n_hist", "n_matched", "match_rate"])
    return out.select("subject", "centre_no", "grade", F.col("n_hist").cast("bigint"), F.col("n_matched").cast("bigint"), "match_rate", "cum_share")


def centre_history_expected(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Expected CDF of historical cohorts from the national matrix."""
    prof = profile_for(level)
    hist = _prepared(spark, folder, prof)
    m, inner = _matrix(spark, folder, prof, hist)
    e = M.centre_history_expected(hist, m, inner, prof)
    out = M.to_long(e, ["subject", "centre_no"], "p", "p", prof, extra=["n_with_cell"])
    return out.select("subject", "centre_no", "grade", "p", "n_with_cell")


def _model_rows(feeds: Feeds, prof: Profile, hist: DataFrame) -> DataFrame:
    cur = current_rows(feeds.grades, feeds.entries, feeds.subject_codes, feeds.dlp, prof)
    sizes = subject_sizes(cur, hist, prof)
    kept = cur.join(F.broadcast(sizes.where("kept").select("subject")), "subject", "left_semi")
    return kept.where(F.col("role") == "modelled")


def centre_current_expected(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Current cohorts: entries, matched entries, match rate and expected CDF."""
    prof = profile_for(level)
    feeds = load_feeds(spark, folder)
    hist = _prepared(spark, folder, prof)
    m, inner = _matrix(spark, folder, prof, hist)
    e = M.centre_current_expected(_model_rows(feeds, prof, hist), m, inner, prof)
    out = M.to_long(e, ["subject", "centre_no"], "q", "q", prof, extra=["n_current", "n_matched", "match_rate"])
    return out.select("subject", "centre_no", "grade", F.col("n_current").cast("bigint"), F.col("n_matched").cast("bigint"), "match_rate", "q")


def cohort_weights(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Harmonic size and small-cohort weight of every current cohort."""
    prof = profile_for(level)
    feeds = load_feeds(spark, folder)
    hist = _prepared(spark, folder, prof)
    return M.cohort_weights(_model_rows(feeds, prof, hist), M.centre_history(hist, prof), prof)


def predict_centres(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Predicted CDF of every current cohort, written per level; one row per cohort and grade."""
    prof = profile_for(level)
    prep = prepare(load_feeds(spark, folder), prof)
    long = M.predictions_long(prep.predictions, prof)
    return FD.write_table(long, table_path(spark, folder, f"predictions/level={prof.level}"))


def report_matrix(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """The matrix report: shares in percent to 4 dp, one column per grade."""
    return R.report_matrix(_prepare(spark, folder, level)[1])


# --- ranks, marks, boundaries -------------------------------------------------------

def centre_rank_order(spark: SparkSession, folder: str) -> DataFrame:
    """One rank order per cohort across teacher grades, with mid-rank shares."""
    return rank_order(_t(spark, folder, "centre_grades")).select(
        "entry_id", "qualification_level", "centre_no", "spec_code", "cag", "points", "centre_rank", "cohort_rank", "cohort_size", "rho"
    )


def cag_vs_history_by_centre(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Each current cohort's teacher-grade CDF against its own historical CDF."""
    prof = profile_for(level)
    ranked = rank_order(_t(spark, folder, "centre_grades"))
    h = M.centre_history(_prepared(spark, folder, prof), prof)
    hl = M.to_long(h, ["subject", "centre_no"], "c", "cum_share", prof, extra=["n_hist"])
    return AU.cag_vs_history(ranked, _t(spark, folder, "subject_codes"), hl, prof)


def impute_marks(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Marks and unadjusted grades with each cohort's own history standing in for its prediction."""
    prof = profile_for(level)
    ranked = rank_order(_t(spark, folder, "centre_grades")).where(F.col("qualification_level") == F.lit(prof.level))
    ranked = attach_subject_by_spec(ranked, _t(spark, folder, "subject_codes"), prof.level)
    h = M.centre_history(_prepared(spark, folder, prof), prof)
    marked = standin_marks(ranked, h, prof)
    return marked.select("entry_id", "subject", "centre_no", "rho", F.col("unadjusted").alias("grade"), "mark")


def _standin_national_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Calibration-score marks of English A level entries at the standard age."""
    e = _entries(spark, folder).where(
        (F.col("country") == F.lit("England")) & (F.col("age") == F.lit(A_LEVEL.standard_age)) & F.col("mean_gcse_england").isNotNull()
    )
    codes = F.broadcast(_t(spark, folder, "subject_codes").where(F.col("level") == F.lit(A_LEVEL.level)).select(
        F.col("entry_code").alias("_code"), "subject"
    ).where(F.col("_code").isNotNull()).distinct())
    x = e.join(codes, e["entry_code"] == codes["_code"], "inner")
    return x.select("subject", (F.lit(10.0) * F.col("mean_gcse_england")).alias("mark"), "candidate_id", "centre_no", "entry_code")


def national_rank_share(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in marks ranked nationally within each subject, highest first, as shares."""
    marks = _standin_national_marks(spark, folder)
    ranked = rank_rows(marks, ["subject"], "mark", ["candidate_id", "centre_no", "entry_code"], descending=True)
    return ranked.select("subject", "rank", "mark", "n", (F.col("rank") / F.col("n")).alias("rank_share"))


def _standin_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    marks = _standin_national_marks(spark, folder).select("subject", "mark")
    t = shares_of_targets(_t(spark, folder, "grade_targets")).where(F.col("level") == F.lit(A_LEVEL.target_label))
    t = t.where(grade_points("grade", A_LEVEL.scale) > 0).select("subject", "grade", "share")
    return nearest_rank_boundaries(marks, t)


def nearest_rank_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """Boundaries at the stand-in marks whose rank share is nearest each target share."""
    return _standin_boundaries(spark, folder)


def apply_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in marks graded against their subject's stand-in boundaries."""
    ranked = national_rank_share(spark, folder).select("subject", "rank", "mark")
    out = grade_by_boundaries(ranked, _standin_boundaries(spark, folder), A_LEVEL.scale)
    return out.select("subject", "rank", "mark", F.col("points").cast("int"), "grade")


def calibration_population(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Entries that set a level's national boundaries."""
    _, run = _run(spark, folder, level)
    return run.calibration.select(*R.ENTRY_REPORT_COLUMNS, "mark")


def set_boundaries(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Each calibrated subject's boundaries from the calibration population."""
    _, run = _run(spark, folder, level)
    return run.boundaries


# --- adjustments -------------------------------------------------------------------------

def small_centre_distributions(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """CAG and model-grade CDFs of cohorts with harmonic size at most 15."""
    prof = profile_for(level)
    _, run = _run(spark, folder, prof)
    x = small_cohort_cdfs(run.initial, prof).where(F.col("h") <= F.lit(prof.small_no_weight))
    pts = prof.scale.points_best_first()
    per = x.groupBy("subject", "centre_no").agg(
        F.first("h").alias("h"), F.first("w").alias("w"), F.first("_n").cast("bigint").alias("n"),
        *[F.first(f"cag{p}").alias(f"cag{p}") for p in pts], *[F.first(f"mod{p}").alias(f"mod{p}") for p in pts],
    )
    arr = F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"cag{p}").alias("cag_share"), F.col(f"mod{p}").alias("model_share")) for p in pts])
    from gradecast.functions.columns import grade_label

    e = per.select("subject", "centre_no", "h", "w", "n", F.explode(arr).alias("_x"))
    return e.select("subject", "centre_no", grade_label(F.col("_x.p"), prof.scale).alias("grade"), "h", "w", "n", "_x.cag_share", "_x.model_share")


def adjust_small_centres(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Entries of small cohorts regraded from the blended distribution."""
    prof = profile_for(level)
    _, run = _run(spark, folder, prof)
    from gradecast.functions.columns import grade_label

    x = run.small.where(F.col("h") <= F.lit(prof.small_no_weight))
    return x.select(*R.ENTRY_REPORT_COLUMNS, "h", "rank", "mark", grade_label("g", prof.scale).alias("unadjusted_grade"), grade_label("imputed", prof.scale).alias("small_cohort_grade"))


def slot_private_candidates(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Private candidates graded between their nearest graded neighbours."""
    prof = profile_for(level)
    _, run = _run(spark, folder, prof)
    from gradecast.functions.columns import grade_label

    x = run.final.where(F.col("is_private"))
    return x.select(
        *R.ENTRY_REPORT_COLUMNS, "full_rank", grade_label("above", prof.scale).alias("above_grade"),
        grade_label("below", prof.scale).alias("below_grade"), "final_grade",
    )


def adjust_large_centres(spark: SparkSession, folder: str) -> DataFrame:
    """GCSE entries in listed large cohorts after tie blocks are levelled."""
    feeds, run = _run(spark, folder, GCSE)
    listed = large_cohort_list(feeds.large_cohorts, GCSE.large_centre_subjects)
    x = run.final.join(listed, ["subject", "centre_no"], "left_semi").where(F.col("cag").isin(*GCSE.large_centre_grades))
    return x.select(*R.ENTRY_REPORT_COLUMNS, "mark", "unadjusted_grade", "final_grade")


def large_centre_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Listed large GCSE cohorts with their teacher grades 4 to 1."""
    return AU.large_centre_entries(_t(spark, folder, "centre_grades"), _t(spark, folder, "subject_codes"), _t(spark, folder, "large_cohorts"), GCSE)


def tie_block_best_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Tie blocks of listed large GCSE cohorts levelled to their best stand-in grade."""
    g = AU.large_centre_grades(_t(spark, folder, "centre_grades"), _t(spark, folder, "subject_codes"), GCSE)
    listed = large_cohort_list(_t(spark, folder, "large_cohorts"), GCSE.large_centre_subjects)
    g = g.join(listed, ["subject", "centre_no"], "left_semi")
    pts = grade_points("cag", GCSE.scale)
    m = F.when(F.col("centre_rank").isNull(), F.lit(None).cast("int")).when(F.col("centre_rank") % 2 == 0, pts - 1).otherwise(pts)
    x = tie_block_best(g.withColumn("m", m.cast("int")), "m", GCSE.block_size)
    return x.select("entry_id", "subject", "centre_no", "cag", "centre_rank", "block", "m", F.col("best").cast("int").alias("final"))


def neighbour_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in private entries slotted between their graded neighbours."""
    ranked = rank_order(_t(spark, folder, "centre_grades"))
    return AU.neighbour_slots(ranked, F.col("entry_id") % 10 == 0, F.col("points"))


# --- full runs and reports --------------------------------------------------------------

def standardise_a_level(spark: SparkSession, folder: str) -> DataFrame:
    """Full A level run: final grades of every graded entry."""
    return final_grades(_run(spark, folder, "A level")[1])


def standardise_as(spark: SparkSession, folder: str) -> DataFrame:
    """Full AS run: final grades of every graded entry."""
    return final_grades(_run(spark, folder, "AS")[1])


def standardise_gcse(spark: SparkSession, folder: str) -> DataFrame:
    """Full GCSE run, including large-cohort levelling: final grades."""
    return final_grades(_run(spark, folder, "GCSE")[1])


def report_centre_history(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Historical cohorts with labels, counts and actual shares, one column per grade."""
    return R.report_centre_history(_prepare(spark, folder, level)[1])


def report_centre_prediction(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Current cohorts with labels, counts and predicted shares, one column per grade."""
    feeds, prep = _prepare(spark, folder, level)
    return R.report_centre_prediction(prep, feeds.entries)


def report_marks(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    _, run = _run(spark, folder, level)
    return R.report_marks(run)


def report_boundaries(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    _, run = _run(spark, folder, level)
    return R.report_boundaries(run)


def report_final_grades(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    _, run = _run(spark, folder, level)
    return R.report_final_grades(run)


def publish_reports(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Write a run's seven reports as headed CSV; returns what was written."""
    prof = profile_for(level)
    feeds, run = _run(spark, folder, prof)
    reports = {
        "D24": R.report_prior_cuts([(prof, run.prepared.cuts)]),
        "D25": R.report_matrix(run.prepared),
        "D4": R.report_centre_history(run.prepared),
        "D6": R.report_centre_prediction(run.prepared, feeds.entries),
        "D11a": R.report_marks(run),
        "D12a": R.report_boundaries(run),
        "D17": R.report_final_grades(run),
    }
    return R.publish(reports, table_path(spark, folder, f"reports/level={prof.level}"), prof)


def centre_outcome_change(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Per centre and subject: final grades below, equal to and above the teacher grades."""
    prof = profile_for(level)
    _, run = _run(spark, folder, prof)
    return AU.outcome_change(run.final, prof)


def downgrade_by_centre_type(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Share of entries graded below their teacher grade, by centre type."""
    prof = profile_for(level)
    feeds, run = _run(spark, folder, prof)
    return AU.downgrades_by_centre_type(run.final, type_lookup(feeds.entries), prof)


def history_grade_trend(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """National CDF per subject and series of the usable history."""
    prof = profile_for(level)
    return AU.history_grade_trend(_prepared(spark, folder, prof), prof)


def cag_national_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """National CDF of latest teacher grades beside the target shares."""
    targets = _t(spark, folder, "grade_targets")
    return AU.cag_national_distribution(_latest_grades(spark, folder), _t(spark, folder, "subject_codes"), targets, shares_of_targets(targets))


# --- streams -----------------------------------------------------------------------------

def _stream_source(spark: SparkSession, folder: str) -> str | tuple[str, str]:
    """The submission table: its own folder of part files, or one file of the feed folder."""
    name = "centre_grades.parquet"
    path = f"{folder.rstrip('/')}/{name}"
    return path if is_folder(spark, path) else (folder.rstrip("/"), name)


def stream_latest_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Latest teacher grade per entry, kept batch by batch from a stream."""
    return ST.stream_latest_assessments(
        spark, _stream_source(spark, folder), table_path(spark, folder, "stream/latest"), table_path(spark, folder, "stream/latest_progress")
    )


def stream_submission_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions and distinct candidates per level and day, from a stream."""
    return ST.stream_submission_counts(
        spark, _stream_source(spark, folder), table_path(spark, folder, "stream/day_partials"), table_path(spark, folder, "stream/day_progress")
    )


def stream_cohort_cag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live counts of latest valid teacher grades per cohort and grade."""
    return ST.stream_cohort_cag_counts(
        spark, _stream_source(spark, folder), table_path(spark, folder, "stream/cohort_latest"), table_path(spark, folder, "stream/cohort_progress")
    )


def stream_missing_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per level and centre that still lack a teacher grade, from a stream of grades."""
    return ST.stream_missing_grades(
        spark, _stream_source(spark, folder), _entries(spark, folder), table_path(spark, folder, "stream/graded_entries"),
        table_path(spark, folder, "stream/graded_progress"),
    )


# --- run reviews -------------------------------------------------------------------------

def final_grade_distribution(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """National CDF of final grades per subject beside teacher grades and targets."""
    prof = profile_for(level)
    feeds, run = _run(spark, folder, prof)
    return AU.final_grade_distribution(run.final, shares_of_targets(feeds.targets), prof)


def centre_grade_shift(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Per centre: how far final grades moved from teacher grades on average."""
    prof = profile_for(level)
    _, run = _run(spark, folder, prof)
    return AU.centre_grade_shift(run.final, prof)


def rank_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Teacher rank orders with missing, tied or skipped ranks."""
    return RV.rank_order_audit(_latest_grades(spark, folder))


def _written_by_level(grades: DataFrame, name: str) -> DataFrame:
    """Teacher grades written once, with ``level`` for the files of each known level; other rows have null there."""
    known = F.when(F.col("qualification_level").isin(*PROFILES), F.col("qualification_level"))
    return materialise(grades.withColumn("level", known), name, by="level")


def _written_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest submissions, without their number of submissions: counting those takes a second shuffle."""
    return _written_by_level(_latest_grades(spark, folder).drop("n_submissions"), "latest")


def _statuses(spark: SparkSession, folder: str, written_latest: DataFrame) -> dict[str, DataFrame]:
    """Per level: every latest teacher grade once, and how it is treated. Submissions and past results are read once for all levels."""
    codes, dlp = _t(spark, folder, "subject_codes"), _t(spark, folder, "dlp_centres")
    linked = link_assessments(grades_for_link(_t(spark, folder, "centre_grades"), None), _entries(spark, folder))
    linked = _written_by_level(linked.select("entry_id", "qualification_level", "centre_no", "cert_code", "spec_code", "cag", "private_flag"), "linked")
    subjects = materialise(history_subject_counts(_prepared(spark, folder, tuple(PROFILES.values()))), "subjects")
    out = {}
    for prof in PROFILES.values():
        of_level = F.col("level") == F.lit(prof.level)
        latest, past = written_latest.where(of_level).drop("level"), subjects.where(of_level).drop("level")
        own = (linked.where(of_level) if prof.filter_grades_by_level else linked).drop("level")
        counted = attach_subjects(own.where(grade_points("cag", prof.scale).isNotNull()), codes, level=prof.level, map_cols=("subject",))
        counted = counted.where(~F.coalesce(F.col("subject").isin(*prof.excluded_subjects), F.lit(False)))
        out[prof.level] = RV.entry_statuses(latest, own, codes, history_presence(own, codes, past, prof.level), subject_sizes(counted, past, prof), dlp, prof)
    return out


def entry_status_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every latest teacher grade once: modelled, private, dropped or set aside, and why."""
    statuses = _statuses(spark, folder, _written_latest(spark, folder))
    return _all_levels(lambda prof: statuses[prof.level])


def boundary_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Mark width of each grade band between the national boundaries of every level."""
    feeds = _all_feeds(spark, folder)
    return _all_levels(lambda prof: RV.boundary_gaps(standardise(feeds, prof).boundaries, prof))


def grade_stage_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write the grades of every level after each stage of a full run; returns what was written."""
    feeds = _all_feeds(spark, folder)
    return _all_levels(lambda prof: R.publish_stages(standardise(feeds, prof), table_path(spark, folder, f"reports/level={prof.level}")))


def regrade_corrected_cohorts(spark: SparkSession, folder: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """A full run on the grades in by the close, then late and corrected grades: only their cohorts are graded again."""
    prof = profile_for(level)
    grades = conform_submissions(_t(spark, folder, "centre_grades"))
    if prof.filter_grades_by_level:
        grades = grades.where(F.col("qualification_level") == F.lit(prof.level))
    # Written once: the runs and the comparison below read them several times.
    in_time, latest = (materialise(latest_per_key(rows).drop("n_submissions"), "latest") for rows in (grades.where(~AU.is_late()), grades))
    run = standardise(load_feeds(spark, folder, in_time), prof)
    before, now = in_time.select("entry_id"), latest.select("entry_id")
    corrected = now.join(before, "entry_id", "left_anti").unionByName(before.join(now, "entry_id", "left_anti"))
    return regrade(run, load_feeds(spark, folder, latest), corrected)


def backtest_centre_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each level's newest past series predicted from the earlier ones, beside the actual results."""
    out = None
    for prof in PROFILES.values():
        part = M.backtest(*history_rows(load_feeds(spark, folder), prof), prof.history_series[-1], prof)
        out = part if out is None else out.unionByName(part)
    return out


def _all_levels(job) -> DataFrame:
    """The results of a job for every qualification level, stacked."""
    return reduce(DataFrame.unionByName, [job(prof) for prof in PROFILES.values()])


def meet_final_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Boundaries of every level moved until the adjusted grades meet the national targets."""
    feeds = _all_feeds(spark, folder)
    return _all_levels(lambda prof: TG.meet_final_targets(standardise(feeds, prof)))


def suggest_entry_links(spark: SparkSession, folder: str) -> DataFrame:
    """Likely entries for teacher grades that link to none by their codes."""
    entries = _t(spark, folder, "exam_entries")
    return suggest_links(_latest_grades(spark, folder), entries, FD.conform_entries(entries), _t(spark, folder, "subject_codes"), tuple(PROFILES))


def predict_new_cohorts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Predicted grades of cohorts without history, from past cohorts with a similar intake."""
    feeds = load_feeds(spark, folder, profiles=tuple(PROFILES.values()))

    def job(prof: Profile) -> DataFrame:
        prep = prepare(feeds, prof)
        current = M.cohort_decile_counts(prep.model_rows, prep.inner, prof, grade_col=None)
        return newcomers.predict_new_cohorts(current, prep.history_counts, prep.centre_history, prof, k)

    return _all_levels(job)


def boundary_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in boundaries with the interval that each would stay in if the marks were drawn again."""
    return EV.boundary_intervals(_standin_boundaries(spark, folder), _standin_national_marks(spark, folder).select("subject", "mark"))


def flag_unusual_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Cohorts whose teacher grades depart from their past results by more than chance."""
    latest, codes = _latest_grades(spark, folder), _t(spark, folder, "subject_codes")

    def job(prof: Profile) -> DataFrame:
        current = attach_subject_by_spec(latest.where(F.col("qualification_level") == prof.level), codes, prof.level).withColumnRenamed("cag", "grade")
        return EV.unusual_cohorts(current, _prepared(spark, folder, prof), prof)

    return _all_levels(job)


def fit_history_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject, how far a cohort's past should lean towards the national results to predict the newest series best."""
    return _all_levels(lambda prof: EV.fit_shrinkage(_prepared(spark, folder, prof), prof.history_series[-1], prof))


def assessment_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every submitted teacher grade with the time it held."""
    table = AssessmentTable(spark, table_path(spark, folder, "assessments"))
    table.merge(_t(spark, folder, "centre_grades"))
    return table.versions()


def stream_submission_sittings(spark: SparkSession, folder: str, gap_minutes: int = 60) -> DataFrame:
    """Each centre's submission sittings, from a stream."""
    return ST.stream_sittings(
        spark, _stream_source(spark, folder), table_path(spark, folder, "stream/sitting_rows"), table_path(spark, folder, "stream/sitting_progress"), gap_minutes
    )


def award_results(spark: SparkSession, folder: str) -> DataFrame:
    """The better of teacher grade and calculated grade for every latest teacher grade."""
    latest = _written_latest(spark, folder)
    ledger, feeds = _statuses(spark, folder, latest), _all_feeds(spark, folder, latest.drop("level"))
    return _all_levels(lambda prof: RV.awards(ledger[prof.level], standardise(feeds, prof).final, prof))


def prediction_year_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each cohort's prediction with and without each past series."""
    feeds = load_feeds(spark, folder, profiles=tuple(PROFILES.values()))

    def job(prof: Profile) -> DataFrame:
        prep = prepare(feeds, prof, by_series=True)
        return M.year_effects(prep.history_counts, prep.current_counts, prep.matrix, prep.predictions, prof)

    return _all_levels(job)
