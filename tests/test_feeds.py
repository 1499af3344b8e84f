"""Feed readers: CSV by column name, NA and blank cells, ingest rules."""

from pyspark.sql import functions as F

from gradecast.sources.feeds import conform_history, read_csv_feed


def test_csv_feeds_stack_by_name(spark, tmp_path):
    # Two made-up yearly files with their columns in different orders.
    a = tmp_path / "y2019.csv"
    a.write_text(
        "CentreNo,Grade,Id,Cand,Series,Age,Score\n"
        "0012,*,1,K1,June 2019,18,55.5\n"
        "12,NA,2,K2,June 2019,NA,\n"
        "0A07,,3,NA,June 2019,17,999.999\n"
    )
    b = tmp_path / "y2018.csv"
    b.write_text("Series,Id,Cand,Grade,CentreNo,Age,Score\nJune 2018,4,K4,B,500,18,40\n")
    header = {"CentreNo": "centre_no", "Grade": "grade", "Id": "entry_id", "Cand": "candidate_id", "Series": "series",
              "Age": "age", "Score": "ks2_score"}
    df = read_csv_feed(spark, [str(a), str(b)], "results_history", header)
    rows = {r["entry_id"]: r for r in df.collect()}
    assert len(rows) == 4
    assert rows[1]["grade"] == "*" and rows[1]["age"] == 18 and rows[1]["ks2_score"] == 55.5
    assert rows[2]["grade"] is None and rows[2]["age"] is None and rows[2]["ks2_score"] is None
    assert rows[3]["grade"] == "" and rows[3]["candidate_id"] is None
    assert rows[4]["series"] == "June 2018" and rows[4]["centre_no"] == "500" and rows[4]["grade"] == "B"
    assert rows[4]["spec_code"] is None
    conformed = {r["entry_id"]: r for r in conform_history(df.withColumn("qualification_level", F.lit("A level"))).collect()}
    assert conformed[1]["grade"] == "A*" and conformed[1]["centre_no"] == "12"
    assert conformed[3]["centre_no"] == "7" and conformed[3]["ks2_score"] is None
    as_rows = conform_history(df.withColumn("qualification_level", F.lit("AS"))).where("entry_id = 1").first()
    assert as_rows["grade"] == "*"
