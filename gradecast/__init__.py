"""gradecast: standardise teacher-assessed grades with Spark.

The library turns historical results, prior attainment and this year's
teacher grades and rank orders into standardised grades. Every step is a
``DataFrame -> DataFrame`` transformation that runs on a Spark cluster:

* ``sources``    read and conform the feeds, and keep the table of submissions;
* ``functions``  column expressions (rounding, grade points, CDF helpers);
* ``operators``  the data work: linking, preparation, the centre model,
                 mark allocation, boundaries and adjustments, audits;
* ``plans``      whole runs per qualification and their reports;
* ``streaming``  live teacher-grade submissions.
"""

from gradecast.profiles import A_LEVEL, AS_LEVEL, GCSE, PROFILES, GradeScale, Profile, profile_for

__all__ = ["A_LEVEL", "AS_LEVEL", "GCSE", "PROFILES", "GradeScale", "Profile", "profile_for"]
