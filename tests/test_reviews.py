"""Reviews of rank orders and entry statuses on hand-made rows and small feeds."""
from gradecast.plans import catalogue as C


def test_every_latest_grade_has_one_status(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = C.entry_status_ledger(spark, folder)
    latest = C._latest_grades(spark, folder).where("qualification_level in ('A level', 'AS', 'GCSE')")
    assert rows.count() == latest.count() == rows.select("entry_id").distinct().count()
    found = {r.status for r in rows.select("status").distinct().collect()}
    assert {"off_scale", "no_history", "modelled", "private"} <= found <= {"off_scale", "no_subject", "excluded", "no_history", "small_subject", "modelled", "private", "dropped"}


def test_boundary_gaps(spark, data_dir):
    rows = C.boundary_gaps(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all(r.width is None or r.width >= 0 for r in rows)
    assert all(r.empty == (r.width == 0) for r in rows)
