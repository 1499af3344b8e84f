"""Native Column expressions: nothing here runs Python per row.

Each helper returns a ``pyspark.sql.Column`` so that whole-stage code
generation keeps the work on the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradecast.profiles import GradeScale, Profile

# Delete each run of zeros that starts the text or follows a non-digit,
# together with that non-digit.
CENTRE_ZERO_RUNS = r"(^|[^0-9])0+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_centre_no(c: Column | str) -> Column:
    """Centre number as text without leading zero runs ("0010005" -> "10005")."""
    return F.regexp_replace(_col(c), CENTRE_ZERO_RUNS, "")


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero in binary floating point.

    ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d``: 1.005 gives 1.00 because
    1.005 is stored below itself. Spark's ``round`` works in decimal and
    gives 1.01, so it is not used.
    """
    x = _col(c)
    s = float(10.0**digits)
    return F.signum(x) * (F.floor(F.abs(x) * F.lit(s) + F.lit(0.5)).cast("double") / F.lit(s))


def grade_points(c: Column | str, scale: GradeScale) -> Column:
    """Points of an exact grade label on the scale; null for anything else."""
    x = _col(c)
    expr = None
    for label in scale.labels:
        p = scale.points(label)
        expr = F.when(x == F.lit(label), F.lit(p)) if expr is None else expr.when(x == F.lit(label), F.lit(p))
    return expr.otherwise(F.lit(None).cast("int"))


def grade_label(c: Column | str, scale: GradeScale) -> Column:
    """Label of integer points on the scale; null outside it."""
    x = _col(c)
    expr = None
    for p in range(scale.k):
        lbl = scale.label(p)
        expr = F.when(x == F.lit(p), F.lit(lbl)) if expr is None else expr.when(x == F.lit(p), F.lit(lbl))
    return expr.otherwise(F.lit(None).cast("string"))


def series_year(c: Column | str) -> Column:
    """Year of a series label such as "June 2019"."""
    return F.substring_index(_col(c), " ", -1).try_cast("int")


def cdf_names(prefix: str, scale: GradeScale) -> list[str]:
    """Column names of a CDF over the scale, best grade first."""
    return [f"{prefix}{p}" for p in scale.points_best_first()]


def is_matched(profile: Profile, score: Column | str, age: Column | str = "age", n_gcses: Column | str = "n_gcses") -> Column:
    """Strict match rule: standard age, enough GCSEs where the level asks, and a score.

    A null age or GCSE count fails the rule.
    """
    cond = (_col(age) == F.lit(profile.standard_age)) & _col(score).isNotNull()
    if profile.min_gcses is not None:
        cond = cond & (_col(n_gcses) >= F.lit(profile.min_gcses))
    return F.coalesce(cond, F.lit(False))


def masked_score(profile: Profile, score: Column | str, age: Column | str = "age", n_gcses: Column | str = "n_gcses") -> Column:
    """The score, nulled only where a known age or GCSE count rules it out.

    Unlike ``is_matched`` a null age or GCSE count keeps the score, so the
    row still counts as matched for its centre.
    """
    off = _col(age).isNotNull() & (_col(age) != F.lit(profile.standard_age))
    if profile.min_gcses is not None:
        off = off | (_col(n_gcses).isNotNull() & (_col(n_gcses) < F.lit(profile.min_gcses)))
    return F.when(off, F.lit(None).cast("double")).otherwise(_col(score))


def prior_decile(score: Column | str, inner_cuts: Sequence[float]) -> Column:
    """Decile of a score: 10 minus the inner cuts at or below it; 1 is the highest.

    Null outside 0..101. Equal cuts leave an empty band.
    """
    s = _col(score)
    below = None
    for cut in inner_cuts:
        if cut is None:
            term = F.lit(None).cast("int")
        else:
            term = F.when(s >= F.lit(float(cut)), F.lit(1)).otherwise(F.lit(0))
        below = term if below is None else below + term
    decile = F.lit(10) - below
    return F.when((s >= F.lit(0.0)) & (s <= F.lit(101.0)), decile).otherwise(F.lit(None).cast("int"))


def clamp_unit(c: Column | str) -> Column:
    """Limit a share to 0..1, keeping nulls (``least``/``greatest`` would drop them)."""
    x = _col(c)
    return F.when(x < F.lit(0.0), F.lit(0.0)).when(x > F.lit(1.0), F.lit(1.0)).otherwise(x)


def running_max_best_first(cols: Sequence[Column | str]) -> list[Column]:
    """Running maximum down a CDF given best grade first; nulls skipped.

    Each output is ``greatest`` of its own share and every better one, so a
    disordered CDF takes the more generous value.
    """
    out = []
    seen: list[Column] = []
    for c in cols:
        seen.append(_col(c))
        out.append(seen[0] if len(seen) == 1 else F.greatest(*seen))
    return out


def harmonic_size(n_current: Column | str, n_history: Column | str) -> Column:
    """H = 1 / (0.5 / n_current + 0.5 / n_history); 0 without history."""
    nc = _col(n_current).cast("double")
    nh = _col(n_history).cast("double")
    return F.when(F.coalesce(nh, F.lit(0.0)) == F.lit(0.0), F.lit(0.0)).otherwise(
        F.lit(1.0) / (F.lit(0.5) / nc + F.lit(0.5) / nh)
    )


def taper_weight(h: Column | str, full: float = 5.0, none: float = 15.0) -> Column:
    """Weight of the teacher grades: 1 up to ``full``, 0 from ``none``, linear between."""
    x = _col(h)
    return (
        F.when(x <= F.lit(full), F.lit(1.0))
        .when(x < F.lit(none), (F.lit(none) - x) / F.lit(none - full))
        .otherwise(F.lit(0.0))
    )


def blend(w: Column | str, cag: Column | str, model: Column | str) -> Column:
    """``w * cag + (1 - w) * model``, in that order of operations."""
    ww = _col(w)
    return ww * _col(cag) + (F.lit(1.0) - ww) * _col(model)


def grade_from_cdf(rho: Column | str, cdf: Sequence[Column | str], scale: GradeScale) -> tuple[Column, Column, Column]:
    """Best grade whose share reaches ``rho``, and that band's two edges.

    Returns (points, P[g], P[g+1]) where P[g+1] is the share of the next
    better grade, 0 above the best. All null when no share reaches rho.
    """
    r = _col(rho)
    pts = scale.points_best_first()
    cols = [_col(c) for c in cdf]
    g = edge = upper = None
    for i, (p, share) in enumerate(zip(pts, cols)):
        prev = F.lit(0.0) if i == 0 else cols[i - 1]
        cond = r <= share
        if g is None:
            g, edge, upper = F.when(cond, F.lit(p)), F.when(cond, share), F.when(cond, prev)
        else:
            g, edge, upper = g.when(cond, F.lit(p)), edge.when(cond, share), upper.when(cond, prev)
    return g, edge, upper


def interpolated_mark(rho: Column | str, g: Column | str, edge: Column | str, upper: Column | str, digits: int | None) -> Column:
    """``100 * (g + (P[g] - rho) / (P[g] - P[g+1]))``, optionally rounded half away."""
    mark = F.lit(100.0) * (_col(g) + (_col(edge) - _col(rho)) / (_col(edge) - _col(upper)))
    return mark if digits is None else round_half_away(mark, digits)


def clamp_between_neighbours(cag: Column | str, above: Column | str, below: Column | str) -> Column:
    """Teacher grade limited to the range between its graded neighbours.

    ``above`` is the grade of the nearest graded entry ranked higher and
    ``below`` of the nearest ranked lower; a missing neighbour sets no limit.
    If the neighbours are inverted (above < below), the grade takes ``above``
    when it reaches it and ``below`` otherwise.
    """
    c, a, b = _col(cag), _col(above), _col(below)
    return (
        F.when(a.isNull() & b.isNull(), c)
        .when(a.isNull(), F.greatest(c, b))
        .when(b.isNull(), F.least(c, a))
        .when(a >= b, F.least(F.greatest(c, b), a))
        .when(c >= a, a)
        .otherwise(b)
    )
