"""Approximate jobs against exact brute force, and published reports."""

import math
import os

from pyspark.sql import functions as F

from gradecast.operators.audits import approx_distinct_candidates
from gradecast.operators.model import approx_cuts
from gradecast.plans import catalogue
from gradecast.sources.feeds import conform_history, read_table


def test_approx_cuts_within_rank_error(spark):
    xs = [float((i * 7919) % 1013) / 10 for i in range(5000)] + [50.0] * 2000  # a hot repeated score
    df = spark.createDataFrame([(x,) for x in xs], "prior_score double")
    got = {r["cut_no"]: (r["cut"], r["n"]) for r in approx_cuts(df, "A level").collect()}
    srt = sorted(xs)
    n = len(srt)
    prev = -math.inf
    for k in range(1, 10):
        cut, nn = got[k]
        assert nn == n
        lo = max(1, math.floor((k / 10 - 0.01) * n))
        hi = min(n, math.ceil((k / 10 + 0.01) * n))
        assert srt[lo - 1] <= cut <= srt[hi - 1]
        assert cut >= prev
        prev = cut


def test_approx_distinct_within_five_percent(spark, data_dir):
    hist = conform_history(read_table(spark, os.path.join(data_dir, "sf0.01"), "results_history"))
    est = {r["centre_no"]: (r["n_rows"], r["n_candidates"]) for r in approx_distinct_candidates(hist).collect()}
    exact = {r["centre_no"]: (r["n"], r["d"]) for r in hist.groupBy("centre_no").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("candidate_id").alias("d")).collect()}
    assert set(est) == set(exact)
    for c, (n, d) in exact.items():
        assert est[c][0] == n
        assert abs(est[c][1] - d) <= 0.05 * d
        assert est[c][1] <= n * 1.05


def test_publish_reports_writes_headed_files(spark, data_dir):
    out = catalogue.publish_reports(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert {r["report"] for r in out} == {"D24", "D25", "D4", "D6", "D11a", "D12a", "D17"}
    for r in out:
        assert os.path.basename(r["path"]) == f"National_A Level_output{r['report']}.csv"
        assert r["n_rows"] > 0
    d24 = [r for r in out if r["report"] == "D24"][0]
    back = spark.read.option("header", True).csv(d24["path"]).first()
    assert back["QualificationLevel"] == "A Level" and float(back["PriorCut1"]) >= float(back["PriorCut9"])
