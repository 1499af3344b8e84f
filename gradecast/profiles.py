"""Qualification profiles: grade scales and the settings that differ by level.

Grades are integer points inside the engine (U = 0, one more per grade up)
and labels only at the edges. A cumulative distribution (CDF) over a scale
holds, for every grade, the share of a group at or above that grade.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class GradeScale:
    """An ordered grade scale, labels given best first; the last is U."""

    labels: tuple[str, ...]

    @property
    def k(self) -> int:
        return len(self.labels)

    @property
    def top(self) -> int:
        return self.k - 1

    def points(self, label: str) -> int:
        return self.k - 1 - self.labels.index(label)

    def label(self, points: int) -> str:
        return self.labels[self.k - 1 - points]

    def points_best_first(self) -> list[int]:
        return list(range(self.k - 1, -1, -1))


@dataclass(frozen=True)
class Profile:
    """Everything that differs between qualification levels."""

    level: str  # label in the feeds and the subject map
    scale: GradeScale
    target_label: str  # label in the national targets
    report_label: str  # label written on reports
    history_series: tuple[str, ...]
    reform_phases: tuple[str, ...]
    standard_age: int
    min_gcses: int | None  # minimum GCSEs taken to count as matched; None: no rule
    model_score: str  # prior-attainment column for the model
    calibration_score: str  # prior-attainment column for the calibration set
    mark_digits: int | None  # rounding of marks; None leaves them unrounded
    filter_grades_by_level: bool = True  # GCSE links every teacher-grade row
    cuts_before_grade_rules: bool = False  # GCSE trains decile cuts before grade and subject rules
    excluded_calibration_centre_types: tuple[int, ...] = ()
    co_entry_exclusion: tuple[str, str] | None = None  # (subject, co-entered subject)
    large_centre_step: bool = False
    large_centre_subjects: tuple[str, ...] = ()
    large_centre_grades: tuple[str, ...] = ()
    block_size: int = 10
    excluded_subjects: tuple[str, ...] = ("Combined Science",)
    history_grade_aliases: tuple[tuple[str, str], ...] = ()  # (feed label, scale label)
    min_subject_size: int = 100
    min_target_matched: int = 500
    small_full_weight: float = 5.0  # harmonic size at or below which CAGs are used in full
    small_no_weight: float = 15.0  # harmonic size at or above which the model is used in full
    calibration_country: str = "England"
    organisation: str = "National"


# Grade labels of each scale, best grade first.
A_LEVEL_SCALE = GradeScale(("A*", "A", "B", "C", "D", "E", "U"))
AS_SCALE = GradeScale(("A", "B", "C", "D", "E", "U"))
GCSE_SCALE = GradeScale(("9", "8", "7", "6", "5", "4", "3", "2", "1", "U"))

A_LEVEL = Profile(
    level="A level",
    scale=A_LEVEL_SCALE,
    target_label="A-level",
    report_label="A Level",
    history_series=("June 2017", "June 2018", "June 2019"),
    # Reform phases whose past results train the model.
    reform_phases=(
        "Phase 1 reformed A level",
        "Phase 2 reformed A level",
        "Phase 3 reformed A level",
        "Phase 4 reformed A level",
        "Pre-reform A level",
    ),
    standard_age=18,
    min_gcses=3,
    model_score="mean_gcse_uk",
    calibration_score="mean_gcse_england",
    mark_digits=10,
    co_entry_exclusion=("Mathematics", "Further Mathematics"),
    # Older A level series record A* as "*".
    history_grade_aliases=(("*", "A*"),),
)

AS_LEVEL = Profile(
    level="AS",
    scale=AS_SCALE,
    target_label="AS",
    report_label="AS",
    history_series=("June 2017", "June 2018", "June 2019"),
    reform_phases=(
        "Phase 1 reformed AS",
        "Phase 2 reformed AS",
        "Phase 3 reformed AS",
        "Pre-reform AS",
    ),
    standard_age=17,
    min_gcses=3,
    model_score="mean_gcse_uk",
    calibration_score="mean_gcse_england",
    mark_digits=10,
)

GCSE = Profile(
    level="GCSE",
    scale=GCSE_SCALE,
    target_label="GCSE",
    report_label="GCSE",
    history_series=("June 2018", "June 2019"),
    reform_phases=(
        "Phase 1 reformed GCSE FC",
        "Phase 2 reformed GCSE FC",
        "Phase 3 reformed GCSE FC",
        "Phase 4 reformed GCSE FC",
        "Phase 2 reformed GCSE SC",
    ),
    standard_age=16,
    min_gcses=None,
    model_score="ks2_score",
    calibration_score="ks2_score",
    mark_digits=None,
    filter_grades_by_level=False,
    cuts_before_grade_rules=True,
    excluded_calibration_centre_types=(2, 5, 7),
    large_centre_step=True,
    large_centre_subjects=("English Language", "Mathematics"),
    large_centre_grades=("4", "3", "2", "1"),
)

PROFILES = {p.level: p for p in (A_LEVEL, AS_LEVEL, GCSE)}


def profile_for(level: str | Profile) -> Profile:
    """The profile of a level label ("A level", "AS" or "GCSE")."""
    if isinstance(level, Profile):
        return level
    try:
        return PROFILES[level]
    except KeyError:
        raise ValueError(f"unknown qualification level {level!r}; expected one of {sorted(PROFILES)}") from None
