"""Jobs that run every level read each feed in one pass, and then only the rows of the level at hand."""

from collections import Counter

from gradecast.operators.prepare import prepare_history
from gradecast.plans import catalogue
from gradecast.plans.standardise import Feeds, history_rows
from gradecast.profiles import PROFILES
from gradecast.session import materialise
from gradecast.sources.feeds import SCHEMAS, conform_history

LEVELS = tuple(PROFILES.values())
CODES = [
    ("Art", "A level", "t", "Pre-reform A level", "a", "S1", "C1"), ("Art", "AS", "t", "Pre-reform AS", "b", "S1", "C2"),
    ("Combined Science", "GCSE", "t", "Phase 2 reformed GCSE SC", "c", "S3", "C3"), ("Law", "GCSE", "t", "Pre-reform A level", "d", "S1", "C4"),
    ("Music", "GCSE", "t", "Phase 1 reformed GCSE FC", "e", None, "C1"), (None, "GCSE", "t", "Phase 1 reformed GCSE FC", "f", "S5", None),
]


def feeds_of(spark, monkeypatch):
    """Made-up past results: codes of several levels, missing values and a repeated row."""
    row = lambda i, spec, cert, grade, series, private=0: (i, f"c{i}", "07", spec, cert, None, "A level", None, None, grade, series, private, 0, 18, 9, 50.0, 100.0)
    rows = [
        row(1, "S1", "C1", "B", "June 2019"), row(2, "S1", None, "5", "June 2017"), row(3, None, "C1", "5", "June 2018"), row(4, "S3", "C3", "U", "June 2019"),
        row(5, "S1", "C2", None, "June 2019"), row(6, "S1", "C2", "A", None), row(7, "S1", "C1", "*", "June 2018", 1), row(8, "S5", "C1", "U", "June 2018"),
        row(None, "S1", "C2", "E", "June 2018", None), row(1, "S1", "C1", "B", "June 2019"),
    ]
    feeds = Feeds(spark, "", profiles=LEVELS)
    tables = {"results_history": rows, "centre_renumbers": [("7", "8"), ("7", "9")], "dlp_centres": [("9",)], "subject_codes": CODES}
    monkeypatch.setattr(feeds, "_read", lambda name: spark.createDataFrame(tables[name], SCHEMAS[name]))
    return feeds


def test_levels_prepared_together_have_the_rows_of_each(spark, monkeypatch):
    feeds = feeds_of(spark, monkeypatch)
    lookups = feeds.renumbers, feeds.subject_codes, feeds.dlp
    for rules in (True, False):
        together = prepare_history(feeds.history, *lookups, LEVELS, apply_grade_rules=rules)
        for prof in LEVELS:
            alone = prepare_history(feeds.history, *lookups, prof, apply_grade_rules=rules)
            rows = Counter(map(tuple, together.where(together.level == prof.level).drop("level").collect()))
            assert rows == Counter(map(tuple, alone.collect())) and rows


def test_past_results_of_all_levels_are_written_once(spark, monkeypatch):
    feeds = feeds_of(spark, monkeypatch)
    files = [set(history_rows(feeds, prof)[1].inputFiles()) for prof in LEVELS]
    assert len({f.split("/history/")[0] for level in files for f in level}) == 1
    opened = history_rows(feeds, LEVELS[0])[1]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(level" in opened


def test_an_empty_table_can_be_written_by_level(spark):
    rows = materialise(spark.createDataFrame([], "entry_id long, level string"), by="level")
    assert rows.columns == ["entry_id", "level"] and rows.count() == 0


def test_grades_of_unknown_levels_stay(spark):
    """Made-up levels: a blank one, a number and a missing one come back as they were."""
    rows = [(1, "A level"), (2, ""), (3, "1"), (4, None)]
    kept = catalogue._written_by_level(spark.createDataFrame(rows, "entry_id long, qualification_level string"), "latest")
    assert sorted(map(tuple, kept.drop("level").collect())) == rows
    assert [r.entry_id for r in kept.where("level = 'A level'").collect()] == [1]


def test_the_ledger_reads_past_results_once(spark, data_dir, monkeypatch):
    read, names = catalogue._t, []
    monkeypatch.setattr(catalogue, "_t", lambda spark, folder, name: names.append(name) or read(spark, folder, name))
    catalogue.entry_status_ledger(spark, f"{data_dir}/sf0.001")
    assert names.count("results_history") == 1 and names.count("centre_grades") == 2
