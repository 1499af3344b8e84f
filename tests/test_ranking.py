"""Exact ranks and order statistics against brute force, with ties, skew and nulls."""

import random

import numpy as np
from pyspark.sql import functions as F

from gradecast.operators.model import hazen_cuts
from gradecast.operators.ranking import nearest_graded_neighbours, rank_in_groups, rank_rows, values_at_ranks


def _rows(seed=7, n=600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        v = None if i % 17 == 0 else rnd.choice([1.5, 2.0, 2.0, 7.25, 99.0, -3.0, 1500.0]) + (0 if i % 2 else rnd.randint(0, 20) / 4)
        rows.append((i, g, v))
    return rows


def test_rank_rows_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    for desc in (False, True):
        got = rank_rows(df, ["g"], "v", ["id"], descending=desc, salts=4).collect()
        by_group = {}
        for i, g, v in rows:
            if v is not None:
                by_group.setdefault(g, []).append(v)
        for g, vals in by_group.items():
            vals.sort(reverse=desc)
            mine = sorted((r["rank"], r["v"], r["n"]) for r in got if r["g"] == g)
            assert [m[0] for m in mine] == list(range(1, len(vals) + 1))
            assert [m[1] for m in mine] == vals
            assert {m[2] for m in mine} == {len(vals)}


def test_values_at_ranks_matches_sorting(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "id long, g string, v double")
    wanted = []
    by_group = {}
    for _, g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    for g, vals in by_group.items():
        for r in (1, len(vals) // 3, len(vals)):
            wanted.append((g, max(r, 1)))
    w = spark.createDataFrame(wanted, "g string, rank long")
    got = {(r["g"], r["rank"]): r["value"] for r in values_at_ranks(df, ["g"], "v", w, descending=True).collect()}
    for g, r in wanted:
        assert got[(g, r)] == sorted(by_group[g], reverse=True)[r - 1]


def test_hazen_cuts_worked_example(spark):
    scores = spark.createDataFrame([(float(x),) for x in range(10, 101, 10)], "prior_score double")
    cuts = [r["cut"] for r in hazen_cuts(scores, "A level").orderBy("cut_no").collect()]
    assert cuts == [0.0, 15.0, 25.0, 35.0, 45.0, 55.0, 65.0, 75.0, 85.0, 95.0, 101.0]


def test_hazen_cuts_match_numpy(spark):
    rnd = np.random.default_rng(3)
    for n in (1, 2, 7, 123):
        xs = np.round(rnd.uniform(0, 101, n), 3)
        xs[: n // 4] = xs[0]  # repeated scores
        df = spark.createDataFrame([(float(x),) for x in xs], "prior_score double")
        got = [r["cut"] for r in hazen_cuts(df, "AS").where(F.col("cut_no").between(1, 9)).orderBy("cut_no").collect()]
        want = np.quantile(xs, [k / 10 for k in range(1, 10)], method="hazen")
        assert np.allclose(got, want, atol=0.0051)


def test_rank_in_groups_matches_window(spark):
    from pyspark.sql.window import Window

    from gradecast.operators.ranking import rank_in_groups

    rnd = random.Random(5)
    rows = [(i, "hot" if i % 4 else "cold", rnd.randint(0, 6), rnd.choice([None, 1, 2, 2, 3, 5, 8, 13])) for i in range(400)]
    df = spark.createDataFrame(rows, "entry_id long, g string, points int, centre_rank int")
    order = [F.col("points").desc(), F.col("centre_rank").asc_nulls_last(), F.col("entry_id")]
    buckets = [
        (-F.col("points")).cast("int"),
        F.when(F.col("centre_rank").isNull(), F.lit(1 << 30)).otherwise(F.floor(F.col("centre_rank") / 2)).cast("bigint"),
        F.when(F.col("centre_rank").isNull(), F.floor(F.col("entry_id") / 16)).otherwise(F.lit(0)).cast("bigint"),
    ]
    got = {r["entry_id"]: (r["rank"], r["n"]) for r in rank_in_groups(df, ["g"], order, buckets, size_col="n").collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r["entry_id"]: (r["rank"], r["n"]) for r in df.select(
        "entry_id", F.row_number().over(w).alias("rank"), F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n")
    ).collect()}
    assert got == want


def test_neighbours_across_chunks(spark):
    from gradecast.operators.ranking import nearest_graded_neighbours

    rnd = random.Random(9)
    rows = []
    for g in ("a", "b"):
        for r in range(1, 60):
            rows.append((g, r, None if rnd.random() < 0.6 else rnd.randint(0, 9)))
    df = spark.createDataFrame(rows, "g string, rank long, grade int")
    got = {(r["g"], r["rank"]): (r["above"], r["below"]) for r in nearest_graded_neighbours(df, ["g"], "rank", "grade", chunk=4).collect()}
    for g in ("a", "b"):
        seq = [(r, v) for gg, r, v in rows if gg == g]
        for i, (r, _) in enumerate(seq):
            above = next((v for _, v in reversed(seq[:i]) if v is not None), None)
            below = next((v for _, v in seq[i + 1:] if v is not None), None)
            assert got[(g, r)] == (above, below)


def test_ranking_and_neighbours_shuffle_whole_rows_once(spark):
    rows = spark.createDataFrame([(c, i, i % 3, "text") for c in ("a", None) for i in range(1, 9)], "c string, i int, g int, wide string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = rank_in_groups(rows, ["c"], [F.col("i")], [F.floor(F.col("i") / 4)], rank_col="r", size_col="n")
        near = nearest_graded_neighbours(rows, ["c"], "i", "g", chunk=4)
        for found in (ranked, near):
            plan = found._jdf.queryExecution().executedPlan().toString()
            nodes = [line.split("Exchange hashpartitioning")[1] for line in plan.splitlines() if "Exchange hashpartitioning" in line]
            assert sum(node.startswith("(_key") for node in nodes) == 1
        assert sorted((r.c or "", r.i, r.r, r.n) for r in ranked.collect()) == [(c, i, i, 8) for c in ("", "a") for i in range(1, 9)]
        assert {(r.i, r.above, r.below) for r in near.collect()} == {(i, (i - 1) % 3 if i > 1 else None, (i + 1) % 3 if i < 8 else None) for i in range(1, 9)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
