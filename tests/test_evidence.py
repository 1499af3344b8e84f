"""Intervals, unusual cohorts, shrinkage and new cohorts against plain computations on made-up rows."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from gradecast.operators.allocate import nearest_rank_boundaries
from gradecast.operators.evidence import boundary_intervals, fit_shrinkage, unusual_cohorts
from gradecast.profiles import AS_LEVEL

SCALE = AS_LEVEL.scale


def test_boundary_intervals_hold_redrawn_boundaries(spark):
    rng = random.Random(1)
    marks = [("x", round(rng.gauss(300, 80), 1)) for _ in range(400)] + [("y", 50.0)] * 30 + [("y", None)]
    shares = [("x", "A", 0.2), ("x", "B", 0.97), ("x", "C", 0.0), ("x", "D", None), ("x", "E", 1.4), ("y", "A", 0.5)]
    table = spark.createDataFrame(marks, "subject string, mark double")
    got = {(r.subject, r.grade): r for r in boundary_intervals(nearest_rank_boundaries(table, spark.createDataFrame(shares, "subject string, grade string, share double")), table).collect()}
    assert len(got) == len(shares)
    assert (got["x", "C"].low, got["x", "C"].high) == (1001.0, 1001.0) and got["x", "D"].low is got["x", "D"].high is None
    assert (got["y", "A"].low, got["y", "A"].high) == (50.0, 50.0)
    own = sorted((m for s, m in marks if s == "x"), reverse=True)
    for grade, share in (("A", 0.2), ("B", 0.97)):
        drawn = sorted(sorted(rng.choices(own, k=400), reverse=True)[round(400 * share) - 1] for _ in range(2000))
        spread = 0.4 * math.sqrt(400 * share * (1 - share)) + 4
        for end, at in (("low", drawn[50]), ("high", drawn[1950])):
            ranks = [i for i, m in enumerate(own) if m == at]
            assert own[min(399, int(ranks[-1] + spread))] <= got["x", grade][end] <= own[max(0, int(ranks[0] - spread))]
        assert got["x", grade].low <= got["x", grade].boundary <= got["x", grade].high


def test_unusual_cohorts(spark):
    rng = random.Random(2)
    now, past = [], []
    for c in range(60):
        better = 3 if c % 12 == 0 else 0  # a few cohorts claim far better grades than they had
        grades = lambda n, lift: [SCALE.label(min(5, max(0, rng.randint(0, 3) + lift))) for _ in range(n)]
        now += [(1000 * c + i, "x", str(c), g) for i, g in enumerate(grades(rng.randint(1, 30), better))]
        past += [(1000 * c + i, "x", str(c), g) for i, g in enumerate(grades(rng.randint(1, 30), 0))]
    now += [now[0], (99_000, "x", "equal", "A"), (99_001, "x", "new", "A"), (99_002, "x", "1", "?")]
    past += [past[5], past[5], (99_000, "x", "equal", "A"), (99_003, "x", "gone", "B")]
    kinds = "entry_id long, subject string, centre_no string, grade string"
    got = unusual_cohorts(spark.createDataFrame(now, kinds).repartition(5), spark.createDataFrame(past, kinds), AS_LEVEL).collect()

    def cohorts(rows):
        out = defaultdict(list)
        for _, _, centre, grade in set(rows):
            out[centre] += [SCALE.points(grade)] if grade in SCALE.labels else []
        return out

    a, b = cohorts(now), cohorts(past)
    want = {}
    for centre in a.keys() & b.keys():
        m, n = len(a[centre]), len(b[centre])
        wins = sum((x > y) + 0.5 * (x == y) for x in a[centre] for y in b[centre])
        ties = sum(t**3 - t for t in Counter(a[centre] + b[centre]).values())
        variance = m * n / 12 * (m + n + 1 - ties / ((m + n) * (m + n - 1)))
        z = (wins - m * n / 2) / math.sqrt(variance) if variance else 0.0
        want[centre] = [m, n, wins / (m * n), z, math.erfc(abs(z) / math.sqrt(2))]
    order = sorted(w[4] for w in want.values())
    assert {r.centre_no for r in got} == want.keys()
    for r in got:
        q = min(p * len(order) / (j + 1) for j, p in enumerate(order) if p >= r.p)
        assert [r.n_current, r.n_hist, r.win_share, r.z, r.p, r.q] == pytest.approx([*want[r.centre_no], q], rel=1e-9)
        assert r.flagged == (r.q <= 0.05)
    assert {r.centre_no for r in got if r.flagged} & {"0", "12", "24", "36", "48"}


def test_fitted_strength_is_the_best(spark):
    rng = random.Random(3)
    rows = []
    for subject, own in (("follows its past", 1.0), ("is noise", 0.0), ("between", 0.4)):
        for centre in range(25):
            lift = own * rng.gauss(0, 1.5)
            for series, n in (("June 2019", rng.randint(1, 25)), ("June 2018", rng.choice([0, 1, 4, 30]))):
                rows += [(subject, str(centre), series, SCALE.label(min(5, max(0, round(2.5 + lift + rng.gauss(0, 1)))))) for _ in range(n)]
    got = {r.subject: r for r in fit_shrinkage(spark.createDataFrame(rows, "subject string, centre_no string, series string, grade string"), "June 2019", AS_LEVEL).collect()}

    def share(grades, p):
        return sum(SCALE.points(g) >= p for g in grades) / len(grades)

    for subject, r in got.items():
        test, past = defaultdict(list), defaultdict(list)
        for s, centre, series, grade in rows:
            if s == subject:
                (test if series == "June 2019" else past)[centre].append(grade)
        nation = [g for own in past.values() for g in own]

        def error(k):
            total = 0.0
            for centre, grades in test.items():
                n = len(past[centre])
                for p in range(1, 6):
                    forecast = (n * share(past[centre], p) + k * share(nation, p)) / (n + k) if n else share(nation, p)
                    total += len(grades) * (share(grades, p) - forecast) ** 2
            return total / 5 / sum(map(len, test.values()))

        least = min(error(k) for k in [0, *(10 ** (i / 50) for i in range(-150, 201))])
        assert r.n_cohorts == len(test)
        assert [r.error, r.error_own, r.error_national] == pytest.approx([error(r.k), error(0), error(1e12)], rel=1e-6)
        assert r.error <= least * 1.001 + 1e-9
    assert got["follows its past"].k < got["is noise"].k


def test_an_exact_fit_is_found(spark):
    cohort = lambda centre, series, better, n: [("x", centre, series, "A")] * better + [("x", centre, series, "U")] * (n - better)
    # Past shares 3/4 and, nationally, 1/2: a strength of 4 gives the 5/8 that was reached.
    rows = cohort("1", "June 2018", 3, 4) + cohort("2", "June 2018", 1, 4) + cohort("1", "June 2019", 5, 8)
    found = fit_shrinkage(spark.createDataFrame(rows, "subject string, centre_no string, series string, grade string"), "June 2019", AS_LEVEL).first()
    assert found.k == pytest.approx(4, rel=1e-3) and found.error <= 1e-9 < found.error_own
