"""Column expressions shared by the operators."""

from gradecast.functions.columns import (
    blend,
    cdf_names,
    clamp_between_neighbours,
    clamp_unit,
    grade_from_cdf,
    grade_label,
    grade_points,
    harmonic_size,
    interpolated_mark,
    is_matched,
    masked_score,
    normalise_centre_no,
    prior_decile,
    round_half_away,
    running_max_best_first,
    series_year,
    taper_weight,
)

__all__ = [
    "blend",
    "cdf_names",
    "clamp_between_neighbours",
    "clamp_unit",
    "grade_from_cdf",
    "grade_label",
    "grade_points",
    "harmonic_size",
    "interpolated_mark",
    "is_matched",
    "masked_score",
    "normalise_centre_no",
    "prior_decile",
    "round_half_away",
    "running_max_best_first",
    "series_year",
    "taper_weight",
]
