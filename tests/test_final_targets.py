"""Boundaries that meet the targets after the adjustments come closer to them, never further away."""

from collections import defaultdict

from gradecast.plans.standardise import load_feeds, standardise
from gradecast.plans.targets import meet_final_targets, reached_shares


def test_no_subject_misses_by_more_than_before(spark, data_dir):
    run = standardise(load_feeds(spark, f"{data_dir}/sf0.01"), "A level", min_subject_size=20)
    rows = meet_final_targets(run, rounds=3).collect()
    assert {(r.subject, r.grade) for r in rows} == {(r.subject, r.grade) for r in run.boundaries.collect()} and len(rows) == len({(r.subject, r.grade) for r in rows})
    first, last = defaultdict(float), defaultdict(float)
    by_subject = defaultdict(list)
    for r in rows:
        if r.share is not None and r.reached is not None:
            first[r.subject] = max(first[r.subject], abs(r.first_reached - r.share))
            last[r.subject] = max(last[r.subject], abs(r.reached - r.share))
        by_subject[r.subject].append((run.profile.scale.points(r.grade), r.boundary))
    assert all(last[s] <= first[s] for s in last) and any(last[s] < first[s] for s in last)
    for own in by_subject.values():
        cuts = [b for _, b in sorted(own) if b is not None]
        assert cuts == sorted(cuts)


def test_shares_are_those_of_the_whole_run(spark, data_dir):
    run = standardise(load_feeds(spark, f"{data_dir}/sf0.01"), "GCSE", min_subject_size=20)
    calibration = run.calibration.select("entry_id", "subject", "mark")
    got = {(r.subject, r.grade): r.reached for r in reached_shares(run, calibration).collect()}
    assert "slotted" not in vars(run)
    graded = defaultdict(list)
    for r in calibration.join(run.final.select("entry_id", "subject", "imputed"), ["entry_id", "subject"]).collect():
        graded[r.subject].append(r.imputed)
    scale = run.profile.scale
    assert got and got == {(s, scale.label(p)): sum(x is not None and x >= p for x in own) / len(own) for s, own in graded.items() for p in scale.points_best_first() if p > 0}
