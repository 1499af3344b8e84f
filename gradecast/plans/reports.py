"""Reports of a run, in the layout analysts read, and writing them as headed CSV.

Shares are reported as percentages rounded half away from zero; U is left
out because its cumulative share is 100 by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.functions.columns import grade_label, round_half_away
from gradecast.operators.centres import centre_type_lookup
from gradecast.plans.standardise import Prepared, Run
from gradecast.profiles import Profile


def grade_name(label: str) -> str:
    """Column-safe grade name: "A*" -> "AStar"."""
    return label.replace("*", "Star")


def _pct(col: str, digits: int) -> F.Column:
    return round_half_away(F.col(col) * F.lit(100.0), digits)


def qual_types(prep: Prepared) -> DataFrame:
    """One qualification type per subject (the first in text order)."""
    return prep.current.groupBy("subject").agg(F.min("qual_type").alias("Type"))


def report_prior_cuts(cuts_by_level: list[tuple[Profile, DataFrame]]) -> DataFrame:
    """One row per level: PriorCut1 is the 90th percentile cut, down to PriorCut9, the 10th."""
    out = None
    for prof, cuts in cuts_by_level:
        row = cuts.groupBy().agg(*[
            F.max(F.when(F.col("cut_no") == F.lit(10 - i), F.col("cut"))).alias(f"PriorCut{i}") for i in range(1, 10)
        ]).select(F.lit(prof.report_label).alias("QualificationLevel"), *[f"PriorCut{i}" for i in range(1, 10)])
        out = row if out is None else out.unionByName(row)
    return out


def report_matrix(prep: Prepared) -> DataFrame:
    """The matrix with qualification type, subject-wide matched count and shares in percent to 4 dp."""
    prof = prep.profile
    m = prep.matrix
    total = m.groupBy("subject").agg(F.sum("n").alias("_total"))
    x = m.join(total, "subject").join(F.broadcast(qual_types(prep)), "subject", "left")
    pts = [p for p in prof.scale.points_best_first() if p > 0]
    return x.select(
        F.lit(prof.report_label).alias("QualificationLevel"), "Type", F.col("subject").alias("SubjectGroup"),
        F.col("_total").cast("bigint").alias("NMatchHistoricalCandidates"), F.col("decile").alias("Decile"),
        *[_pct(f"m{p}", 4).alias(f"Grade{grade_name(prof.scale.label(p))}") for p in pts],
    )


def report_centre_history(prep: Prepared) -> DataFrame:
    """Historical cohorts: labels, counts and actual shares in percent to 2 dp."""
    prof = prep.profile
    h = prep.centre_history.join(F.broadcast(qual_types(prep)), "subject", "left")
    pts = [p for p in prof.scale.points_best_first() if p > 0]
    return h.select(
        F.lit(prof.report_label).alias("QualificationLevel"), "Type", F.lit(prof.organisation).alias("AwardingOrganisation"),
        F.col("subject").alias("SubjectGroup"), F.col("centre_no").alias("CentreNo"),
        F.col("n_hist").cast("bigint").alias("NHistoricalCandidates"),
        F.col("n_matched").cast("bigint").alias("NMatchHistoricalCandidates"),
        *[_pct(f"c{p}", 2).alias(f"ActualHist{grade_name(prof.scale.label(p))}") for p in pts],
    )


def report_centre_prediction(prep: Prepared, entries: DataFrame) -> DataFrame:
    """Current cohorts: labels, centre type, counts and predicted shares in percent to 2 dp."""
    prof = prep.profile
    ct = centre_type_lookup(entries).select(F.col("centre_no"), F.col("centre_type").alias("CentreType"))
    p = prep.predictions.join(ct, "centre_no", "left").join(F.broadcast(qual_types(prep)), "subject", "left")
    pts = [q for q in prof.scale.points_best_first() if q > 0]
    return p.select(
        F.lit(prof.report_label).alias("QualificationLevel"), "Type", F.lit(prof.organisation).alias("AwardingOrganisation"),
        F.col("subject").alias("SubjectGroup"), F.col("centre_no").alias("CentreNo"), "CentreType",
        F.col("n_current").alias("NCurrentCandidates"), F.col("n_matched_current").cast("bigint").alias("NMatchedCandidates"),
        *[_pct(f"pred{q}", 2).alias(f"Pred{grade_name(prof.scale.label(q))}") for q in pts],
    )


ENTRY_REPORT_COLUMNS = (
    "entry_id", "matched_on", "link_no", "candidate_id", "centre_no", "subject", "qual_type", "cert_code", "spec_code",
    "cag", "centre_rank", "private_flag", "centre_type", "age", "n_gcses", "country",
)


def report_marks(run: Run) -> DataFrame:
    """Marked modelled entries with harmonic size and rank, plus private entries with null marks."""
    prof = run.prepared.profile
    m = run.marks.select(
        *ENTRY_REPORT_COLUMNS, F.col("h").alias("Harmoniccands"), F.col("rank").alias("rank_noprivate"),
        F.col("mark").alias("CandidateMark"), grade_label("g", prof.scale).alias("UnadjustedGrade"),
    )
    return m.unionByName(run.private.select(*ENTRY_REPORT_COLUMNS), allowMissingColumns=True)


def report_boundaries(run: Run) -> DataFrame:
    """Per calibrated subject: calibration entries and mark cuts from the lowest grade up."""
    prof = run.prepared.profile
    b = run.boundaries
    pts = sorted(p for p in prof.scale.points_best_first() if p > 0)
    wide = b.groupBy("subject").agg(
        F.max("n").alias("NMatchedCands"),
        *[F.max(F.when(F.col("grade") == F.lit(prof.scale.label(p)), F.col("boundary"))).alias(f"MarkCut{grade_name(prof.scale.label(p))}") for p in pts],
    )
    return wide.withColumnRenamed("subject", "SubjectGroup")


def report_final_grades(run: Run) -> DataFrame:
    """Each graded entry with its mark, unadjusted grade and final imputed grade."""
    return run.final.select(
        *ENTRY_REPORT_COLUMNS, F.col("mark").alias("CandidateMark"), F.col("unadjusted_grade").alias("UnadjustedGrade"),
        F.col("final_grade").alias("ImputedGrade"), "status",
    )


def report_file_name(organisation: str, level_label: str, code: str) -> str:
    """``<organisation>_<level>_output<code>.csv``."""
    return f"{organisation}_{level_label}_output{code}.csv"


def publish(reports: dict[str, DataFrame], folder: str, profile: Profile) -> DataFrame:
    """Write each report as a headed CSV folder named by organisation, level and code.

    Missing values are written as NA. Each report is written in parallel
    parts; returns (report, path, n_rows) read back from what was written.
    """
    out = None
    for code, df in reports.items():
        path = f"{folder.rstrip('/')}/{report_file_name(profile.organisation, profile.report_label, code)}"
        df.write.mode("overwrite").option("header", True).option("nullValue", "NA").option("escape", '"').csv(path)
        back = df.sparkSession.read.option("header", True).csv(path).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        row = back.select(F.lit(code).alias("report"), F.lit(path).alias("path"), "n_rows")
        out = row if out is None else out.unionByName(row)
    return out


def publish_stages(run: Run, folder: str) -> DataFrame:
    """Write each entry's grade after every stage of a run; returns (report, path, n_rows).

    The first snapshot lists private candidates still without a grade, the
    second only the modelled entries that it adjusts, later ones all entries.
    """
    prof = run.profile
    initial = run.initial.unionByName(run.private, allowMissingColumns=True)
    stages = {"initial": initial, "small": run.small, "independent": run.slotted, "final": run.final}
    graded = {
        name: rows.select("entry_id", "subject", "centre_no", "cag", "mark", grade_label("imputed", prof.scale).alias("grade"), "status")
        for name, rows in stages.items()
    }
    return publish(graded, folder, prof)
