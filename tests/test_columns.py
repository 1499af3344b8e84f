"""Column expressions against worked examples."""

import math

from pyspark.sql import functions as F

from gradecast.functions.columns import (
    clamp_between_neighbours,
    clamp_unit,
    grade_label,
    grade_points,
    harmonic_size,
    normalise_centre_no,
    prior_decile,
    round_half_away,
    running_max_best_first,
    taper_weight,
)
from gradecast.profiles import A_LEVEL, GCSE


def test_normalise_centre_no(spark):
    texts = ["00123", "10023", "A0012", "AB-007", "00000", "0010005", "10005", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalise_centre_no("t")).collect()]
    assert got == ["123", "10023", "12", "AB7", "", "10005", "10005", None]
    again = [r[0] for r in df.select(normalise_centre_no(normalise_centre_no("t"))).collect()]
    assert again == got


def test_round_half_away_in_binary(spark):
    rows = [(2.5, 0), (-2.5, 0), (0.125, 2), (1.005, 2), (0.0, 2), (None, 2)]
    df = spark.createDataFrame(rows, "x double, d int")
    got = [df.where(F.col("d") == d).select(round_half_away("x", d)).collect() for _, d in rows[:1]]
    assert got
    out = []
    for x, d in rows:
        v = spark.createDataFrame([(x,)], "x double").select(round_half_away("x", d).alias("v")).first()["v"]
        out.append(v)
    assert out[:5] == [3.0, -3.0, 0.13, 1.0, 0.0]
    assert out[5] is None


def test_grade_points_and_labels(spark):
    df = spark.createDataFrame([("A*",), ("U",), ("a",), (" A",), ("X",), (None,)], "g string")
    pts = [r[0] for r in df.select(grade_points("g", A_LEVEL.scale)).collect()]
    assert pts == [6, 0, None, None, None, None]
    back = spark.createDataFrame([(9,), (0,), (10,)], "p int").select(grade_label("p", GCSE.scale)).collect()
    assert [r[0] for r in back] == ["9", "U", None]


def test_prior_decile_bins(spark):
    cuts = [15.0, 25.0, 35.0, 45.0, 55.0, 65.0, 75.0, 85.0, 95.0]
    scores = [0.0, 14.99, 15.0, 95.0, 101.0, 101.5, None, -0.1]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = [r[0] for r in df.select(prior_decile("s", cuts)).collect()]
    assert got == [10, 10, 9, 1, 1, None, None, None]


def test_clamp_and_running_max(spark):
    shares = [-0.05, 0.3, 0.2, 0.6, 1.1, 1.0, 1.0]
    df = spark.createDataFrame([tuple(shares)], ",".join(f"s{i} double" for i in range(7)))
    limited = [clamp_unit(f"s{i}") for i in range(7)]
    out = df.select(*[c.alias(f"m{i}") for i, c in enumerate(running_max_best_first(limited))]).first()
    assert [out[f"m{i}"] for i in range(7)] == [0.0, 0.3, 0.3, 0.6, 1.0, 1.0, 1.0]
    nulls = spark.createDataFrame([(None,)], "x double").select(clamp_unit("x")).first()[0]
    assert nulls is None


def test_harmonic_size_and_taper(spark):
    rows = [(5, 5), (10, 10), (10, 30), (40, 0)]
    df = spark.createDataFrame(rows, "c long, h long").select(harmonic_size("c", "h").alias("H"))
    hs = [r["H"] for r in df.collect()]
    assert [round(h, 9) for h in hs] == [5.0, 10.0, 15.0, 0.0]
    ws = [r[0] for r in df.select(taper_weight("H")).collect()]
    assert [round(w, 9) for w in ws] == [1.0, 0.5, 0.0, 1.0]


def test_clamp_between_neighbours(spark):
    cases = [
        ((5, 3, 6), 5), ((5, 3, 4), 4), ((5, 3, 1), 3), ((4, 4, 6), 4),
        ((None, 4, 2), 4), ((None, 4, 6), 6), ((3, None, 5), 3), ((None, None, 2), 2),
        ((2, 4, 3), 2), ((2, 4, 1), 4),  # inverted neighbours
    ]
    df = spark.createDataFrame([c for c, _ in cases], "above int, below int, cag int")
    got = [r[0] for r in df.select(clamp_between_neighbours("cag", "above", "below")).collect()]
    assert got == [e for _, e in cases]


def test_mark_interpolation_stays_in_band():
    # 100 * (g + (P[g] - rho) / (P[g] - P[g+1])) lies in [100 g, 100 g + 100) when P[g+1] < rho <= P[g].
    for g, pg, pup, rho in [(5, 0.3, 0.1, 0.125), (6, 0.1, 0.0, 0.1), (0, 1.0, 0.95, 0.99)]:
        m = 100 * (g + (pg - rho) / (pg - pup))
        assert 100 * g <= m < 100 * g + 100 or math.isclose(m, 100 * g)
