"""How much the results rest on: intervals of boundaries, unusual cohorts, and the weight of a cohort's own past."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradecast.functions.columns import grade_points, round_half_away
from gradecast.operators.allocate import UNREACHABLE_BOUNDARY
from gradecast.operators.model import COHORT
from gradecast.operators.ranking import join_back, rank_in_groups, values_at_ranks
from gradecast.profiles import Profile
from gradecast.session import materialise

MIDDLE_95 = 1.96  # standard deviations on either side


def boundary_intervals(boundaries: DataFrame, marks: DataFrame, digits: int = 10) -> DataFrame:
    """Add to each boundary the interval ``low`` to ``high`` it would stay in if the marks were drawn again.

    ``boundaries`` has subject, grade, n, share and boundary. When n marks are
    drawn with replacement, the number drawn from the best r of them is
    binomial. The boundary at share f therefore moves by ``sqrt(n f (1 - f))``
    ranks, and the interval's ends are two marks of the subject: one lookup
    takes the place of thousands of redrawn samples.
    """
    f = F.greatest(F.least("share", F.lit(1.0)), F.lit(0.0))
    reach = MIDDLE_95 * F.sqrt(F.col("n") * f * (1 - f))
    ends = F.array(F.struct(F.lit("high").alias("end"), (F.col("n") * f - reach).alias("at")), F.struct(F.lit("low").alias("end"), (F.col("n") * f + reach).alias("at")))
    wanted = boundaries.where("share != 0").select("subject", "grade", "n", F.inline(ends))
    wanted = wanted.select("subject", "grade", "end", F.least(F.greatest(F.floor(F.col("at") + 0.5), F.lit(1)), F.col("n")).alias("rank"))
    found = values_at_ranks(marks, ["subject"], "mark", wanted, descending=True, out_col="_m").groupBy("subject", "grade").agg(
        *(F.max(F.when(F.col("end") == e, round_half_away("_m", digits))).alias(f"_{e}") for e in ("low", "high"))
    )
    end = lambda e: F.when(F.col("share") == 0, F.lit(UNREACHABLE_BOUNDARY)).otherwise(F.col(f"_{e}")).alias(e)
    return boundaries.join(found, ["subject", "grade"], "left").select("subject", "grade", "n", "share", "boundary", end("low"), end("high"))


@F.pandas_udf(T.DoubleType())
def two_sided(z: pd.Series) -> pd.Series:
    """Chance that a standard normal value lies at least as far from 0. One row per cohort: SQL has no error function."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2.0)))


def adjusted(tests: DataFrame, level: str = "level", width: float = 1e-3) -> DataFrame:
    """Add ``q`` to p-values ``p``: the share of false discoveries if all tests up to this one were believed.

    The smallest p * M / rank over all tests from a test's own place on.
    Ranks and running minima are taken in buckets of p, so no task sorts all tests.
    """
    bucket = F.floor(F.col("p") / width).cast("int")
    ranked = rank_in_groups(tests, [level], [F.col("p")], [bucket], rank_col="_rank", size_col="_tests").withColumn("_bucket", bucket)
    ranked = ranked.withColumn("_ratio", F.col("p") * F.col("_tests") / F.col("_rank"))
    onwards = Window.partitionBy(level, "_bucket").orderBy(F.desc("_rank"))
    later = Window.partitionBy(level).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carried = ranked.groupBy(level, "_bucket").agg(F.min("_ratio").alias("_least")).select(level, "_bucket", F.min("_least").over(later).alias("_later"))
    joined = join_back(ranked.withColumn("_own", F.min("_ratio").over(onwards)), carried, [level, "_bucket"])
    return joined.withColumn("q", F.least("_own", "_later")).drop("_rank", "_tests", "_bucket", "_ratio", "_own", "_later")


def unusual_cohorts(current: DataFrame, past: DataFrame, profile: Profile, most_false: float = 0.05) -> DataFrame:
    """Compare each cohort's teacher grades with its past results by a rank-sum test.

    ``current`` and ``past`` have entry_id, subject, centre_no and grade; an
    entry counts once per cohort. ``win_share`` is the chance that a current
    grade beats a past one, ties counting half. Only counts per grade are
    compared, whatever a cohort's size.
    """
    pts = profile.scale.points_best_first()

    def counts(rows: DataFrame, prefix: str) -> DataFrame:
        once = rows.select("entry_id", *COHORT, grade_points("grade", profile.scale).alias("_p")).where("_p is not null").distinct()
        return once.groupBy(*COHORT).agg(*(F.count_if(F.col("_p") == p).alias(f"{prefix}{p}") for p in pts))

    x = counts(current, "_c").join(counts(past, "_h"), COHORT)
    total = lambda cols: sum(cols, F.lit(0))
    m, n = total(F.col(f"_c{p}") for p in pts), total(F.col(f"_h{p}") for p in pts)
    wins = total(F.col(f"_c{p}") * (total(F.col(f"_h{q}") for q in pts if q < p) + F.col(f"_h{p}") * 0.5) for p in pts)
    sizes = [(F.col(f"_c{p}") + F.col(f"_h{p}")).cast("double") for p in pts]
    tied = total(t * t * t - t for t in sizes)
    x = x.select(*COHORT, m.alias("n_current"), n.alias("n_hist"), wins.cast("double").alias("_w"), tied.alias("_t"))
    mn, both = F.col("n_current").cast("double") * F.col("n_hist"), (F.col("n_current") + F.col("n_hist")).cast("double")
    variance = mn / 12 * (both + 1 - F.col("_t") / (both * (both - 1)))
    all_equal = F.col("_t") == both * both * both - both
    z = F.when(all_equal, F.lit(0.0)).otherwise((F.col("_w") - mn / 2) / F.sqrt(variance))
    tests = x.select(F.lit(profile.level).alias("level"), *COHORT, "n_current", "n_hist", (F.col("_w") / mn).alias("win_share"), z.alias("z")).withColumn("p", two_sided("z"))
    found = adjusted(tests)
    return found.select("level", *COHORT, "n_current", "n_hist", "win_share", "z", "p", "q", (F.col("q") <= most_false).alias("flagged"))


STEP = 1.02
#: Strengths that are tried first: 0, then 0.01 to 10,000 in steps of two percent.
STRENGTHS = [0.0, *(min(0.01 * STEP**i, 10_000.0) for i in range(699))]


def fit_shrinkage(history: DataFrame, series: str, profile: Profile) -> DataFrame:
    """Per subject, how strongly a cohort's past shares should lean towards the national ones to predict ``series`` best.

    With strength k a cohort with n past rows is forecast as ``(n * own + k *
    national) / (n + k)``. A cohort's squared error is a quadratic in its own
    weight ``n / (n + k)``, so three sums per subject and cohort size are
    enough to try every strength.
    """
    pts = [p for p in profile.scale.points_best_first() if p > 0]
    points, tested = grade_points("grade", profile.scale), F.col("series").eqNullSafe(F.lit(series))
    shares = lambda rows, keys, prefix: rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{prefix}n"), *((F.count_if(points >= p) / F.count(F.lit(1))).alias(f"{prefix}{p}") for p in pts))
    test, own, national = shares(history.where(tested), COHORT, "a"), shares(history.where(~tested), COHORT, "o"), shares(history.where(~tested), ["subject"], "s")
    x = test.join(own, COHORT, "left").join(F.broadcast(national), "subject")  # one row per subject
    gap = lambda p: F.col(f"a{p}") - F.col(f"s{p}")
    lean = lambda p: F.coalesce(F.col(f"o{p}") - F.col(f"s{p}"), F.lit(0.0))
    total = lambda f: F.sum(F.col("an") * sum((f(p) for p in pts), F.lit(0.0)))
    sums = x.groupBy("subject", F.coalesce("on", F.lit(0)).alias("n")).agg(
        F.count(F.lit(1)).alias("cohorts"), F.sum("an").alias("rows"), total(lambda p: gap(p) * gap(p)).alias("pp"), total(lambda p: gap(p) * lean(p)).alias("pq"), total(lambda p: lean(p) * lean(p)).alias("qq")
    )
    sums = materialise(sums, "errors_by_size")
    weight = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("n") / (F.col("n") + F.col("k")))
    mean = lambda part: F.sum(part) / (F.sum("rows") * len(pts))
    errors = lambda tried: tried.groupBy("subject", "k").agg(
        F.sum("cohorts").alias("n_cohorts"), F.greatest(mean(F.col("pp") - 2 * weight * F.col("pq") + weight * weight * F.col("qq")), F.lit(0.0)).alias("error"), mean(F.col("pp")).alias("error_national")
    )
    least = F.min(F.struct("error", "k")).alias("_b")
    coarse = errors(sums.withColumn("k", F.explode(F.array(*map(F.lit, STRENGTHS))))).groupBy("subject").agg(
        F.first("n_cohorts").alias("n_cohorts"), least, F.max(F.when(F.col("k") == 0, F.col("error"))).alias("error_own"), F.max("error_national").alias("error_national")
    )
    # A second look between the neighbours of the best: where one strength fits exactly, its neighbours still miss.
    k = F.col("_b.k")
    low, high = F.when(k > STRENGTHS[1], k / STEP).otherwise(0.0), F.least(F.greatest(k * STEP, F.lit(STRENGTHS[1])), F.lit(STRENGTHS[-1]))
    between = coarse.select("subject", F.explode(F.transform(F.sequence(F.lit(0), F.lit(400)), lambda i: low + (high - low) * i / 400)).alias("k"))
    fine = errors(sums.join(F.broadcast(between), "subject")).groupBy("subject").agg(least.alias("_f"))  # 401 strengths a subject
    best = coarse.join(fine, "subject").withColumn("_b", F.least("_b", "_f"))
    return best.select(F.lit(profile.level).alias("level"), "subject", "n_cohorts", "_b.k", "_b.error", "error_own", "error_national")
