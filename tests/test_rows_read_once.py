"""Rows that several steps of a run need are worked out once."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from gradecast.operators.allocate import impute_marks
from gradecast.plans.standardise import Run
from gradecast.profiles import A_LEVEL

ENTRY = "entry_id long, matched_on string, link_no int, subject string, centre_no string, points int, centre_rank int"


def test_private_entries_are_written_once(spark, capsys):
    rows = spark.createDataFrame([(i, "cert", 1, "S", "C", 3, i) for i in range(4)], ENTRY)
    run = Run(SimpleNamespace(profile=A_LEVEL, private_rows=rows.withColumn("role_row", F.lit(1))), None, marks=rows.where("entry_id = 2"))
    run.private.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted(r.entry_id for r in run.private.collect()) == [0, 1, 3]


def test_ranking_large_cohorts_reads_all_entries_once(spark, capsys):
    rows = spark.createDataFrame([(i, "cert", 1, "S", "C", 3, i) for i in range(4)], ENTRY)
    shares = ", ".join(f"pred{p} double" for p in range(7))
    predictions = spark.createDataFrame([("S", "C", 4, 9.0, *((7 - p) / 7 for p in range(7)))], "subject string, centre_no string, n_current long, h double, " + shares)
    marks = impute_marks(rows, predictions, A_LEVEL)
    marks.explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD[entry_id") == 1
    assert [r["rank"] for r in marks.orderBy("entry_id").collect()] == [1, 2, 3, 4]
