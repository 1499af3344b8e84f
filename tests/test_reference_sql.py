"""Each query that has reference SQL returns the same rows as DuckDB over the same feeds."""

import datetime as dt
import math
import os

import duckdb
import pytest

from gradecast.plans import catalogue
from gradecast.plans.oracles import ORACLE_SQL

TABLES = (
    "results_history", "exam_entries", "centre_grades", "subject_codes", "grade_targets",
    "centre_renumbers", "large_cohorts", "dlp_centres",
)


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, v) for v in row)


def same_rows(got, want):
    """Multiset equality with doubles compared to 1e-9 relative and absolute tolerance."""
    if len(got) != len(want):
        return False
    for a, b in zip(sorted(got, key=_key), sorted(want, key=_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not (math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(x) and math.isnan(y))):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feeds(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if request.param == "odd" and not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, feeds, name):
    folder, con = feeds
    df = getattr(catalogue, name)(spark, folder)
    cols = df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    rel = con.execute(ORACLE_SQL[name])
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(float(r[i]) if hasattr(r[i], "as_integer_ratio") and not isinstance(r[i], (int, bool)) else r[i]) for i in idx) for r in rel.fetchall()]
    assert same_rows(got, want)
