"""The centre-level prediction model.

From matched history the national matrix gives, for every subject and
prior-attainment decile, the share of entries at or above each grade. Each
cohort (subject, centre) is then predicted as its own historical CDF ``c``,
shifted by the change in expected outcome between its historical intake
``p`` and this year's intake ``q``, weighted by the lower match rate ``r``:
``P = c + r * (q - p)``, limited to 0..1 and made monotone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.functions.columns import (
    cdf_names,
    clamp_unit,
    grade_label,
    grade_points,
    harmonic_size,
    is_matched,
    masked_score,
    prior_decile,
    round_half_away,
    running_max_best_first,
    taper_weight,
)
from gradecast.operators.prepare import one_score_per_candidate
from gradecast.operators.ranking import values_at_ranks
from gradecast.profiles import Profile
from gradecast.session import materialise

COHORT = ["subject", "centre_no"]
CUT_NUMBERS = list(range(11))
DECILES = range(1, 11)


def hazen_cuts(scores: DataFrame, level: str, score_col: str = "prior_score") -> DataFrame:
    """Exact Hazen (type 5) decile cuts; cut 0 is 0, cut 10 is 101; 2 dp half away.

    For k = 1..9, ``h = n*k/10 + 0.5``, ``j = floor(h)``, ``f = h - j`` and the
    cut is ``(1-f) x_j + f x_(j+1)`` with indices clamped to 1..n. The two
    order statistics per cut come from ``values_at_ranks``, so no task sorts
    all candidates. Returns (level, cut_no, cut), eleven rows.
    """
    present = scores.where(F.col(score_col).isNotNull()).select(F.col(score_col).alias("_v"), F.lit(1).alias("_g"))
    n = present.groupBy("_g").agg(F.count(F.lit(1)).alias("n"))
    spec = n.select(
        "_g", "n", F.explode(F.array(*[F.lit(k) for k in range(1, 10)])).alias("cut_no")
    ).withColumn("h", F.col("n") * F.col("cut_no") / F.lit(10.0) + F.lit(0.5))
    spec = spec.withColumn("j", F.floor("h")).withColumn("f", F.col("h") - F.col("j"))
    lo_rank = F.least(F.greatest(F.col("j"), F.lit(1)), F.col("n"))
    hi_rank = F.least(F.greatest(F.col("j") + 1, F.lit(1)), F.col("n"))
    wanted = spec.select(
        "_g", "cut_no", "f",
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), lo_rank.alias("rank")),
            F.struct(F.lit(1).alias("side"), hi_rank.alias("rank")),
        )).alias("w"),
    ).select("_g", "cut_no", "f", "w.side", "w.rank")
    at = values_at_ranks(present, ["_g"], "_v", wanted, width=1.0)
    inner = at.groupBy("cut_no").agg(
        F.first("f").alias("f"),
        F.max(F.when(F.col("side") == 0, F.col("value"))).alias("xj"),
        F.max(F.when(F.col("side") == 1, F.col("value"))).alias("xj1"),
    ).select("cut_no", round_half_away((F.lit(1.0) - F.col("f")) * F.col("xj") + F.col("f") * F.col("xj1"), 2).alias("v"))
    frame = scores.sparkSession.range(0, 11).select(F.col("id").cast("int").alias("cut_no"))
    out = frame.join(F.broadcast(inner), "cut_no", "left")
    cut = F.when(F.col("cut_no") == 0, F.lit(0.0)).when(F.col("cut_no") == 10, F.lit(101.0)).otherwise(F.col("v"))
    return out.select(F.lit(level).alias("level"), "cut_no", cut.cast("double").alias("cut"))


def approx_cuts(scores: DataFrame, level: str, score_col: str = "prior_score", accuracy: int = 10000) -> DataFrame:
    """Approximate decile cuts 1..9 from one ``percentile_approx`` pass.

    With ``accuracy`` A the rank error is at most n / A, far inside 1% of n
    for the default. Each cut is a value of the data; ``n`` is exact.
    """
    present = scores.where(F.col(score_col).isNotNull())
    qs = [k / 10.0 for k in range(1, 10)]
    agg = present.agg(
        F.percentile_approx(score_col, qs, accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        F.lit(level).alias("level"),
        F.posexplode("q").alias("i", "cut"),
        F.col("n").cast("bigint").alias("n"),
    ).select("level", (F.col("i") + 1).cast("int").alias("cut_no"), F.col("cut").cast("double"), "n")


def inner_cuts(cuts: DataFrame) -> list[float | None]:
    """The nine inner cuts as numbers, lowest first.

    This collects eleven numbers - a bounded result - so deciles become a
    literal expression that whole-stage code generation inlines.
    """
    rows = {r["cut_no"]: r["cut"] for r in cuts.where(F.col("cut_no").between(1, 9)).collect()}
    return [rows.get(k) for k in range(1, 10)]


def matrix_wide(prepared_history: DataFrame, cuts: list[float | None], profile: Profile) -> DataFrame:
    """National CDF of matched history per (subject, decile): ``n`` and ``m<points>`` columns.

    One row per subject and decile, so the result is bounded by the subject
    map and is broadcast wherever it is joined.
    """
    score = profile.model_score
    rows = prepared_history.where(is_matched(profile, score)).withColumn("decile", prior_decile(score, cuts))
    rows = rows.where(F.col("decile").isNotNull()).withColumn("_pts", grade_points("grade", profile.scale))
    n = F.count(F.lit(1))
    aggs = [n.alias("n")] + [
        (F.count_if(F.col("_pts") >= F.lit(p)) / n).alias(f"m{p}") for p in profile.scale.points_best_first()
    ]
    return rows.groupBy("subject", "decile").agg(*aggs).withColumn("decile", F.col("decile").cast("int"))


def to_long(df: DataFrame, keys: list[str], prefix: str, value: str, profile: Profile, extra: list[str] | None = None) -> DataFrame:
    """One row per key and grade from CDF columns ``<prefix><points>``."""
    extra = extra or []
    pts = profile.scale.points_best_first()
    arr = F.array(*[F.struct(F.lit(p).alias("_p"), F.col(f"{prefix}{p}").alias("_v")) for p in pts])
    exploded = df.select(*keys, *extra, F.explode(arr).alias("_x"))
    return exploded.select(
        *keys, grade_label(F.col("_x._p"), profile.scale).alias("grade"), *extra, F.col("_x._v").alias(value)
    )


def matrix_long(matrix: DataFrame, profile: Profile) -> DataFrame:
    out = to_long(matrix, ["subject", "decile"], "m", "cum_share", profile, extra=["n"])
    return out.select("subject", "decile", "grade", F.col("n").cast("bigint"), "cum_share")


def centre_history(prepared_history: DataFrame, profile: Profile) -> DataFrame:
    """Per historical cohort: rows, matched rows, match rate and actual CDF ``c<points>``."""
    ms = masked_score(profile, profile.model_score)
    pts = grade_points("grade", profile.scale)
    n = F.count(F.lit(1))
    aggs = [
        n.alias("n_hist"),
        F.count(ms).alias("n_matched"),
    ] + [(F.count_if(pts >= F.lit(p)) / n).alias(f"c{p}") for p in profile.scale.points_best_first()]
    return prepared_history.groupBy(*COHORT).agg(*aggs).withColumn(
        "match_rate", F.col("n_matched") / F.col("n_hist")
    )


def expected_shares(rows: DataFrame, matrix: DataFrame, cuts: list[float | None], profile: Profile, prefix: str) -> DataFrame:
    """Mean matrix CDF over each cohort's rows that have a matrix cell.

    Rows are first counted per (cohort, decile), then joined to the
    broadcast matrix, so the join touches cohort-decile counts rather than
    entries. Returns cohort, ``n_with_cell`` and ``<prefix><points>``.
    """
    dec = prior_decile(masked_score(profile, profile.model_score), cuts)
    counts = rows.withColumn("_d", dec).where(F.col("_d").isNotNull()).groupBy(*COHORT, "_d").agg(
        F.count(F.lit(1)).alias("_k")
    )
    pts = profile.scale.points_best_first()
    cells = F.broadcast(matrix.select("subject", F.col("decile").alias("_d"), *[f"m{p}" for p in pts]))
    joined = counts.join(cells, ["subject", "_d"], "inner")
    aggs = [F.sum("_k").alias("n_with_cell")] + [
        (ordered_sum(F.col("_k") * F.col(f"m{p}"), F.col("_d")) / F.sum("_k")).alias(f"{prefix}{p}") for p in pts
    ]
    return joined.groupBy(*COHORT).agg(*aggs)


def cohort_decile_counts(rows: DataFrame, cuts: list[float | None], profile: Profile, grade_col: str | None = "grade", parts: tuple[str, ...] = ()) -> DataFrame:
    """One pass over entry rows: counts per (cohort, decile of the masked score).

    Holds rows ``n``, matched rows ``n_matched`` and, when ``grade_col`` is
    given, rows at or above each grade ``a<points>``. The decile is null for
    rows without a usable score. Cohort CDFs and expected shares are both
    derived from this table, which has at most eleven rows per cohort, so
    the entries are scanned and shuffled once. ``parts`` names columns, such
    as the series, by which a cohort's counts are also told apart; what is
    derived from them stays the same.
    """
    ms = masked_score(profile, profile.model_score)
    x = rows.withColumn("_ms", ms).withColumn("_d", prior_decile("_ms", cuts))
    aggs = [F.count(F.lit(1)).alias("n"), F.count("_ms").alias("n_matched")]
    if grade_col is not None:
        pts = grade_points(grade_col, profile.scale)
        aggs += [F.count_if(pts >= F.lit(p)).alias(f"a{p}") for p in profile.scale.points_best_first()]
    return x.groupBy(*COHORT, *parts, "_d").agg(*aggs)


def history_from_counts(counts: DataFrame, profile: Profile) -> DataFrame:
    """``centre_history`` from cohort-decile counts."""
    pts = profile.scale.points_best_first()
    n = F.sum("n")
    out = counts.groupBy(*COHORT).agg(
        n.alias("n_hist"), F.sum("n_matched").alias("n_matched"), *[(F.sum(f"a{p}") / n).alias(f"c{p}") for p in pts]
    )
    return out.withColumn("match_rate", F.col("n_matched") / F.col("n_hist"))


def ordered_sum(values: F.Column, order: F.Column) -> F.Column:
    """Sum of a group's doubles added in ``order``, so the result never depends on partitioning.

    Only for small groups (here at most ten deciles per cohort): the values
    are collected per group, sorted and folded left.
    """
    items = F.array_sort(F.collect_list(F.struct(order.alias("k"), values.alias("v"))))
    return F.aggregate(items, F.lit(0.0), lambda acc, x: acc + x["v"])


def decile_sums() -> list[F.Column]:
    """Rows of a cohort in each prior-attainment decile, ``_d1`` to ``_d10``, from cohort-decile counts."""
    return [F.sum(F.when(F.col("_d") == F.lit(d), F.col("n"))).alias(f"_d{d}") for d in DECILES]


def with_expected(cohorts: DataFrame, matrix: DataFrame, profile: Profile, prefix: str) -> DataFrame:
    """Replace ``decile_sums`` by the cohort's mean matrix CDF ``<prefix><points>`` and ``n_with_cell``.

    The mean is ``sum(n_d * share_d) / sum(n_d)`` over the cohort's deciles
    with a cell, added in decile order, so it never depends on partitioning.
    """
    pts = profile.scale.points_best_first()
    cell = F.struct(*[f"m{p}" for p in pts])
    # Arrays over the deciles: one column for each pair of grade and decile would make code too long to be compiled.
    cells = matrix.groupBy("subject").agg(F.array(*[F.max(F.when(F.col("decile") == F.lit(d), cell)) for d in DECILES]).alias("_cells"))
    j = cohorts.join(F.broadcast(cells), "subject", "left")
    counts = F.zip_with(F.array(*[f"_d{d}" for d in DECILES]), "_cells", lambda n, m: F.when(m.isNotNull(), n))
    total = lambda terms, zero: F.aggregate(terms, zero, lambda acc, x: acc + F.coalesce(x, zero))
    j = j.withColumn("_counts", counts).drop(*[f"_d{d}" for d in DECILES])
    j = j.withColumn("n_with_cell", F.coalesce(total(F.col("_counts"), F.lit(0).cast("bigint")), F.lit(0).cast("bigint")))
    # Without a cell the share is null: nothing is divided by zero.
    n = F.when(F.col("n_with_cell") > 0, F.col("n_with_cell"))
    shares = {f"{prefix}{p}": total(F.zip_with("_counts", F.col(f"_cells.m{p}"), lambda k, m: k * m), F.lit(0.0)) / n for p in pts}
    return j.withColumns(shares).drop("_counts", "_cells")


def expected_from_counts(counts: DataFrame, matrix: DataFrame, profile: Profile, prefix: str) -> DataFrame:
    """Mean matrix CDF per cohort from cohort-decile counts; cohorts without a cell get nulls."""
    return with_expected(counts.groupBy(*COHORT).agg(*decile_sums()), matrix, profile, prefix)


def current_from_counts(counts: DataFrame, matrix: DataFrame, profile: Profile) -> DataFrame:
    """``centre_current_expected`` from cohort-decile counts of the modelled rows."""
    tot = counts.groupBy(*COHORT).agg(F.sum("n").alias("n_current"), F.sum("n_matched").alias("n_matched"), *decile_sums())
    tot = tot.withColumn("match_rate", F.col("n_matched") / F.col("n_current"))
    return with_expected(tot, matrix, profile, "q").drop("n_with_cell")


def centre_history_expected(prepared_history: DataFrame, matrix: DataFrame, cuts, profile: Profile, history: DataFrame | None = None) -> DataFrame:
    """Expected CDF ``p`` of every historical cohort (null where no row has a cell)."""
    cohorts = (history if history is not None else centre_history(prepared_history, profile)).select(*COHORT)
    exp = expected_shares(prepared_history, matrix, cuts, profile, "p")
    out = cohorts.join(exp, COHORT, "left")
    return out.withColumn("n_with_cell", F.coalesce(F.col("n_with_cell"), F.lit(0)).cast("bigint"))


def centre_current_expected(model_rows: DataFrame, matrix: DataFrame, cuts, profile: Profile) -> DataFrame:
    """Per current cohort: entries, matched entries, match rate and expected CDF ``q``."""
    ms = masked_score(profile, profile.model_score)
    counts = model_rows.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("n_current"), F.count(ms).alias("n_matched")
    ).withColumn("match_rate", F.col("n_matched") / F.col("n_current"))
    exp = expected_shares(model_rows, matrix, cuts, profile, "q")
    return counts.join(exp, COHORT, "left").drop("n_with_cell")


def cohort_weights(model_rows: DataFrame, history: DataFrame, profile: Profile) -> DataFrame:
    """Harmonic size ``h`` of each current cohort and the small-cohort weight ``w``."""
    cur = model_rows.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("n_current"))
    hist = history.select(*COHORT, F.col("n_hist").alias("n_history"))
    out = cur.join(hist, COHORT, "left").withColumn("n_history", F.coalesce(F.col("n_history"), F.lit(0)))
    h = harmonic_size("n_current", "n_history")
    return out.select(
        *COHORT,
        F.col("n_current").cast("bigint"),
        F.col("n_history").cast("bigint"),
        h.alias("h"),
    ).withColumn("w", taper_weight("h", profile.small_full_weight, profile.small_no_weight))


def predict_centres(weights: DataFrame, history: DataFrame, hist_expected: DataFrame, cur_expected: DataFrame, profile: Profile) -> DataFrame:
    """Predicted CDF of each current cohort, wide: ``r``, ``raw<p>``, ``pred<p>``, ``h``.

    Missing c, p or q count as 0; r is the lower match rate and null when
    either is missing, which nulls the whole prediction (a cohort without
    history). Shares are limited to 0..1 and then made monotone from the
    best grade down.
    """
    pts = profile.scale.points_best_first()
    h = history.select(*COHORT, F.col("match_rate").alias("_hr"), *[f"c{p}" for p in pts])
    pe = hist_expected.select(*COHORT, *[f"p{p}" for p in pts])
    ce = cur_expected.select(*COHORT, F.col("match_rate").alias("_cr"), F.col("n_matched").alias("n_matched_current"), *[f"q{p}" for p in pts])
    return shifted_history(weights.join(h, COHORT, "left").join(pe, COHORT, "left").join(ce, COHORT, "left"), profile)


def shifted_history(j: DataFrame, profile: Profile) -> DataFrame:
    """``predict_centres`` for cohorts that have their weights, history and expected shares in one row."""
    pts = profile.scale.points_best_first()
    r = F.when(F.col("_hr").isNull() | F.col("_cr").isNull(), F.lit(None).cast("double")).otherwise(F.least("_hr", "_cr"))
    j = j.withColumn("r", r)
    z = F.lit(0.0)
    raws = {}
    for p in pts:
        c, pp, q = (F.coalesce(F.col(f"{x}{p}"), z) for x in ("c", "p", "q"))
        raws[f"raw{p}"] = c + F.col("r") * (q - pp)
    j = j.withColumns(raws)
    limited = [clamp_unit(f"raw{p}") for p in pts]
    monotone = running_max_best_first(limited)
    j = j.withColumns({f"pred{p}": m for p, m in zip(pts, monotone)})
    return j.select(
        *COHORT, "n_current", "n_history", "n_matched_current", "h", "w", "r",
        *[f"raw{p}" for p in pts], *[f"pred{p}" for p in pts],
    )


def predict_cohorts(rows: DataFrame, cuts, matrix: DataFrame, history: DataFrame, hist_expected: DataFrame, profile: Profile) -> DataFrame:
    """``predict_centres`` for the cohorts of ``rows``, from national and centre history. Counts made before are taken as they are."""
    counts = rows if "_d" in rows.columns else cohort_decile_counts(rows, cuts, profile, grade_col=None)
    return predict_from_counts(current_from_counts(counts, matrix, profile), history, hist_expected, profile)


def predict_from_counts(current: DataFrame, history: DataFrame, hist_expected: DataFrame, profile: Profile) -> DataFrame:
    """``predict_centres`` from ``current_from_counts``; every table is read and joined once."""
    pts = profile.scale.points_best_first()
    past = history.select(*COHORT, F.col("n_hist"), F.col("match_rate").alias("_hr"), *[f"c{p}" for p in pts])
    j = current.withColumnsRenamed({"match_rate": "_cr", "n_matched": "n_matched_current"}).join(past, COHORT, "left")
    j = j.join(hist_expected.select(*COHORT, *[f"p{p}" for p in pts]), COHORT, "left")
    j = j.withColumn("n_history", F.coalesce(F.col("n_hist"), F.lit(0)).cast("bigint")).withColumn("h", harmonic_size("n_current", "n_history"))
    return shifted_history(j.withColumn("w", taper_weight("h", profile.small_full_weight, profile.small_no_weight)), profile)


def backtest(history: DataFrame, cut_rows: DataFrame, series: str, profile: Profile) -> DataFrame:
    """Predict each cohort's grades in one past series from earlier ones, beside what it got.

    ``history`` is a level's usable history and ``cut_rows`` the rows that
    train its decile cuts; rows of ``series`` count only as the cohorts to
    predict. One row per cohort and grade: ``n_test``, ``n_past``, ``actual``
    and ``pred`` (null without past rows).
    """
    earlier = ~F.col("series").eqNullSafe(F.lit(series))
    cuts = inner_cuts(hazen_cuts(one_score_per_candidate(cut_rows.where(earlier), profile), profile.level))
    test, past = history.where(F.col("series") == F.lit(series)), history.where(earlier)
    matrix = materialise(matrix_wide(past, cuts, profile), "matrix")
    counts = materialise(cohort_decile_counts(past, cuts, profile), "history_counts")
    pred = predict_cohorts(test, cuts, matrix, history_from_counts(counts, profile), expected_from_counts(counts, matrix, profile, "p"), profile)
    pred = pred.join(centre_history(test, profile).select(*COHORT, *cdf_names("c", profile.scale)), COHORT)
    pts = profile.scale.points_best_first()
    grades = F.inline(F.array(*[
        F.struct(F.lit(profile.scale.label(p)).alias("grade"), F.col(f"c{p}").alias("actual"), F.col(f"pred{p}").alias("pred")) for p in pts
    ]))
    long = pred.select(F.lit(profile.level).alias("level"), *COHORT, F.col("n_current").alias("n_test"), F.col("n_history").alias("n_past"), grades)
    return long.select("level", *COHORT, "grade", "n_test", "n_past", "actual", "pred")


def year_effects(series_counts: DataFrame, current_counts: DataFrame, matrix: DataFrame, predictions: DataFrame, profile: Profile) -> DataFrame:
    """Predict each cohort again without each series of its own past, beside its full prediction.

    ``series_counts`` and ``current_counts`` are ``cohort_decile_counts`` of
    the usable history, per series, and of this year's modelled rows; the
    predictions were made from them. A cohort without one series is treated
    as a cohort of its own, named by centre and series left out, so all are
    predicted in one pass from counts. One row per cohort, series and grade:
    n_series and n_left (rows in the series and in the others), pred, and
    pred_without (null without others).
    """
    named = F.struct("centre_no", F.col("left_out").alias("series"))
    own = series_counts.select(*COHORT, F.col("series").alias("left_out")).distinct()
    current = current_from_counts(current_counts, matrix, profile).join(own, COHORT).withColumn("centre_no", named)
    # A series counts wherever another one is left out: a short fixed list, so no join is needed.
    every = F.explode(F.array(*map(F.lit, profile.history_series)))
    others = series_counts.withColumn("left_out", every).where("series != left_out").withColumn("centre_no", named)
    again = predict_from_counts(current, history_from_counts(others, profile), expected_from_counts(others, matrix, profile, "p"), profile)
    pts = profile.scale.points_best_first()
    again = again.select("subject", "centre_no.*", F.col("n_history").alias("n_left"), *(F.col(f"pred{p}").alias(f"without{p}") for p in pts))
    both = again.join(predictions.select(*COHORT, "n_history", *cdf_names("pred", profile.scale)), COHORT)
    grades = F.inline(F.array(*(F.struct(F.lit(profile.scale.label(p)).alias("grade"), F.col(f"pred{p}").alias("pred"), F.col(f"without{p}").alias("pred_without")) for p in pts)))
    return both.select(F.lit(profile.level).alias("level"), *COHORT, "series", (F.col("n_history") - F.col("n_left")).alias("n_series"), "n_left", grades).select(
        "level", *COHORT, "series", "grade", "n_series", "n_left", "pred", "pred_without"
    )


def predictions_long(pred: DataFrame, profile: Profile) -> DataFrame:
    """One row per cohort and grade: r, raw, pred and h."""
    pts = profile.scale.points_best_first()
    arr = F.array(*[F.struct(F.lit(p).alias("_p"), F.col(f"raw{p}").alias("raw"), F.col(f"pred{p}").alias("pred")) for p in pts])
    x = pred.select(*COHORT, "r", "h", F.explode(arr).alias("_x"))
    return x.select(*COHORT, grade_label(F.col("_x._p"), profile.scale).alias("grade"), "r", "_x.raw", "_x.pred", "h")


__all__ = [
    "hazen_cuts", "approx_cuts", "inner_cuts", "matrix_wide", "matrix_long", "centre_history",
    "centre_history_expected", "centre_current_expected", "cohort_weights", "predict_centres",
    "predictions_long", "to_long", "cdf_names",
]
