"""Grade counts of historical cohorts, kept up to date as past results are corrected, withdrawn or delivered late."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.columns import grade_label, grade_points, masked_score
from gradecast.profiles import PROFILES, Profile
from gradecast.sources.store import read_once_written, write_once

COHORT_GRADE = ["level", "subject", "centre_no", "grade"]
COUNTS = "level string, subject string, centre_no string, grade string, n long, n_matched long"


def grade_counts(history: DataFrame, profile: Profile, *more: str) -> DataFrame:
    """Rows and matched rows per cohort and grade of a level's usable history."""
    keys = [F.lit(profile.level).alias("level"), "subject", "centre_no", "grade", *more]
    return history.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count(masked_score(profile, profile.model_score)).alias("n_matched"))


class HistoryCounts:
    """Stored counts of a first delivery, and signed changes by later ones.

    A change belongs to one entry of one named delivery and is stored once,
    however often, in whatever order and in however many parts the delivery
    is applied: only entries new to the table are written, and a write that
    stopped half-way is ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def store_first(self, history: dict[str, DataFrame]) -> None:
        """Counts of the first delivery, from each level's usable history; done once."""
        for level, rows in history.items():
            write_once(grade_counts(rows, PROFILES[level]), f"{self.path}/first", level.replace(" ", "_"))

    def changes(self) -> DataFrame:
        return read_once_written(self.spark, f"{self.path}/changes", f"delivery string, entry_id long, {COUNTS}")

    def apply(self, delivery: str, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> None:
        """Take away the usable history of some entries as it was ``before``, and add it as it is ``after``."""
        signed = None
        for sign, side in ((-1, before), (1, after)):
            for level, rows in side.items():
                part = grade_counts(rows, PROFILES[level], "entry_id").withColumns({c: F.col(c) * sign for c in ("n", "n_matched")})
                signed = part if signed is None else signed.unionByName(part)
        known = self.changes().where(F.col("delivery") == delivery).select("entry_id")
        new = signed.join(known, "entry_id", "left_anti").select(F.lit(delivery).alias("delivery"), "entry_id", *COHORT_GRADE, "n", "n_matched")
        write_once(new, f"{self.path}/changes", uuid.uuid4().hex)

    def read(self) -> DataFrame:
        """Cumulative grade shares of every cohort that has rows now, and its size after the first delivery."""
        first = read_once_written(self.spark, f"{self.path}/first", COUNTS).withColumn("n_first", F.col("n"))
        rows = first.unionByName(self.changes().select(*COHORT_GRADE, "n", "n_matched").withColumn("n_first", F.lit(0).cast("long")))
        out = None
        for profile in PROFILES.values():
            pts, points = profile.scale.points_best_first(), grade_points("grade", profile.scale)
            own = rows.where(F.col("level") == profile.level).groupBy("level", "subject", "centre_no").agg(
                *(F.sum(c).alias(to) for c, to in (("n", "n_hist"), ("n_matched", "n_matched"), ("n_first", "n_first"))),
                F.array(*(F.struct(F.lit(p).alias("p"), F.sum(F.when(points >= p, F.col("n")).otherwise(0)).alias("n")) for p in pts)).alias("grades"),
            ).where("n_hist > 0")
            part = own.select("*", F.inline("grades")).select(
                "level", "subject", "centre_no", grade_label("p", profile.scale).alias("grade"), "n_hist", "n_matched",
                (F.col("n_matched") / F.col("n_hist")).alias("match_rate"), (F.col("n") / F.col("n_hist")).alias("cum_share"), "n_first",
            )
            out = part if out is None else out.unionByName(part)
        return out
