"""Late and corrected grades are told apart from one written copy of the latest grades."""

from datetime import datetime

from gradecast.operators.audits import is_late
from gradecast.plans import catalogue
from gradecast.sources.feeds import SCHEMAS


def test_corrections_are_found_in_written_grades(spark, tmp_path, monkeypatch, capsys):
    early, late = datetime(2020, 6, 1), datetime(2020, 12, 1)
    rows = [(1, "a", early), (2, "a", late), (3, "b", early), (4, "c", late)]
    grades = spark.createDataFrame([(i, c, "7", "C", "S", "A level", "B", 1, t) for i, c, t in rows], SCHEMAS["centre_grades"])
    assert grades.where(is_late()).count() == 2
    grades.write.parquet(str(tmp_path / "centre_grades.parquet"))
    monkeypatch.setattr(catalogue, "standardise", lambda feeds, level: None)
    monkeypatch.setattr(catalogue, "regrade", lambda run, feeds, corrected: corrected)
    corrected = catalogue.regrade_corrected_cohorts(spark, str(tmp_path))
    corrected.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert sorted(r.entry_id for r in corrected.collect()) == [1, 2, 4]
