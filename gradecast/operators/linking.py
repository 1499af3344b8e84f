"""Joins that attach subjects to rows and teacher grades to entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradecast.functions.columns import normalise_centre_no


def subject_map(subject_codes: DataFrame, level: str | None = None) -> DataFrame:
    """The subject map, optionally limited to one level.

    The map is a fixed-size lookup (a few hundred codes), so callers may
    broadcast it.
    """
    m = subject_codes
    if level is not None:
        m = m.where(F.col("level") == F.lit(level))
    return m


def map_subjects(
    df: DataFrame,
    subject_codes: DataFrame,
    level: str | None = None,
    spec_col: str = "spec_code",
    cert_col: str = "cert_code",
    map_cols: tuple[str, ...] = ("subject", "level", "qual_type", "reform_phase"),
) -> DataFrame:
    """Attach subjects by specification code and, separately, by certification code.

    Each match is its own row with ``matched_on`` "spec" or "cert"; a row
    that matches on both gives both, repeated map rows multiply, and a row
    matching neither is dropped. Null codes never match. Both codes of a row
    are unpivoted to (kind, code) and joined once to the unpivoted,
    broadcast map, so the fact table is scanned once and never shuffled.
    """
    m = subject_map(subject_codes, level)
    side = None
    for kind, map_col in (("spec", "spec_code"), ("cert", "cert_code")):
        part = m.select(F.lit(kind).alias("_kind"), F.col(map_col).alias("_code"), *map_cols).where(F.col("_code").isNotNull())
        side = part if side is None else side.unionByName(part)
    codes = F.array(
        F.struct(F.lit("spec").alias("kind"), F.col(spec_col).alias("code")),
        F.struct(F.lit("cert").alias("kind"), F.col(cert_col).alias("code")),
    )
    fact = df.withColumn("_c", F.explode(codes)).withColumn("_kind", F.col("_c.kind")).withColumn("_fcode", F.col("_c.code")).drop("_c")
    fact = fact.where(F.col("_fcode").isNotNull())
    j = fact.join(F.broadcast(side), (fact["_kind"] == side["_kind"]) & (fact["_fcode"] == side["_code"]), "inner")
    return j.withColumn("matched_on", fact["_kind"]).drop("_kind", "_fcode", "_code")


def distinct_subjects_by_code(subject_codes: DataFrame, level: str, code_col: str = "spec_code") -> DataFrame:
    """Distinct (code, subject) pairs of one level: a code's subjects, each once."""
    return (
        subject_codes.where((F.col("level") == F.lit(level)) & F.col(code_col).isNotNull())
        .select(F.col(code_col).alias("_code"), "subject")
        .distinct()
    )


def attach_subject_by_spec(df: DataFrame, subject_codes: DataFrame, level: str, spec_col: str = "spec_code") -> DataFrame:
    """Give each row the distinct subjects of map rows of ``level`` with its spec code."""
    side = F.broadcast(distinct_subjects_by_code(subject_codes, level))
    return df.join(side, df[spec_col] == side["_code"], "inner").drop("_code")


ENTRY_COLUMNS = (
    "entry_code", "private_flag", "centre_type", "age", "n_gcses", "mean_gcse_uk",
    "mean_gcse_england", "ks2_score", "country",
)


def link_assessments(grades: DataFrame, entries: DataFrame) -> DataFrame:
    """Link each teacher grade to its entry rows.

    ``grades`` has normalised centres; ``entries`` is the conformed entries
    table. Tier 1 links on candidate, centre and entry code = certification
    code; only where no tier-1 entry exists, tier 2 uses the specification
    code. A grade matching several entry rows gives one row each; a grade
    with no entry stays once with a null tier and null entry columns.

    Each grade looks up its two codes as two rows of one equi-join on
    (candidate, centre, code), so an id shared by many candidates does not
    compare all its grades with all its entries. A window over each grade's
    few rows then keeps the best tier. Rows leave the job dealt by entry id,
    so that later windows over an entry's rows need no further shuffle.
    """
    code = F.posexplode(F.array("cert_code", "spec_code")).alias("_code_no", "_code")
    g = grades.select("*", code).where("_code is not null or _code_no = 0")  # a missing code finds nothing
    g = g.withColumnsRenamed({"candidate_id": "_cand", "centre_no": "_centre"})
    e = entries.select("candidate_id", "centre_no", *ENTRY_COLUMNS)
    same = (g["_cand"] == e["candidate_id"]) & (g["_centre"] == e["centre_no"]) & (g["_code"] == e["entry_code"])
    rows = g.join(e, same, "left").withColumn("link_tier", F.when(F.col("entry_code").isNotNull(), F.col("_code_no") + 1))
    rows = rows.where(F.col("link_tier").isNotNull() | (F.col("_code_no") == 0)).repartition("entry_id")
    per_grade = Window.partitionBy("entry_id", "_cand", "_centre", "cert_code", "spec_code")
    rows = rows.withColumn("_best", F.min("link_tier").over(per_grade))
    unlinked = F.col("_best").isNull() & (F.col("_code_no") == 0)
    rows = rows.where(unlinked | (F.col("link_tier") == F.col("_best"))).drop("candidate_id", "centre_no")
    rows = rows.withColumnsRenamed({"_cand": "candidate_id", "_centre": "centre_no"})
    return rows.select(*grades.columns, "link_tier", *ENTRY_COLUMNS)


def grades_for_link(grades_raw: DataFrame, level: str | None) -> DataFrame:
    """Teacher grades of one level (all rows when ``level`` is None), centres normalised."""
    g = grades_raw
    if level is not None:
        g = g.where(F.col("qualification_level") == F.lit(level))
    return g.withColumn("centre_no", normalise_centre_no("centre_no"))


ASSESSMENT_LINK_COLUMNS = (
    "entry_id", "candidate_id", "centre_no", "cert_code", "spec_code", "cag", "centre_rank", "link_tier",
    *ENTRY_COLUMNS,
)


def assessment_link(grades_raw: DataFrame, entries: DataFrame, level: str | None) -> DataFrame:
    """Teacher grades of a level linked to this year's entries, in report columns."""
    linked = link_assessments(grades_for_link(grades_raw, level), entries)
    return linked.select(*ASSESSMENT_LINK_COLUMNS)


def entry_link_audit(grades_raw: DataFrame, entries: DataFrame, grade_level: str | None, entry_level: str, label: str) -> DataFrame:
    """Counts of grades linked by certification code, by specification code,
    unlinked, linked to several entry rows, and entries left without a grade.

    All five statuses appear, with 0 where none.
    """
    linked = assessment_link(grades_raw, entries, grade_level)
    per_grade = linked.groupBy("entry_id").agg(
        F.min("link_tier").alias("tier"), F.count(F.lit(1)).alias("n_rows")
    )
    grade_counts = per_grade.agg(
        F.count_if(F.col("tier") == 1).alias("cert"),
        F.count_if(F.col("tier") == 2).alias("spec"),
        F.count_if(F.col("tier").isNull()).alias("unlinked"),
        F.count_if(F.col("n_rows") > 1).alias("multiple"),
    )
    keys = linked.where(F.col("link_tier").isNotNull()).select("candidate_id", "centre_no", "entry_code").distinct()
    level_entries = entries.where(F.col("level") == F.lit(entry_level))
    no_grade = level_entries.join(keys, ["candidate_id", "centre_no", "entry_code"], "left_anti").agg(
        F.count(F.lit(1)).alias("no_grade")
    )
    stacked = grade_counts.unionByName(
        no_grade.select(
            F.lit(0).cast("bigint").alias("cert"), F.lit(0).cast("bigint").alias("spec"),
            F.lit(0).cast("bigint").alias("unlinked"), F.lit(0).cast("bigint").alias("multiple"),
            F.col("no_grade"),
        ),
        allowMissingColumns=True,
    ).na.fill(0, ["no_grade"])
    totals = stacked.agg(*[F.sum(c).alias(c) for c in ("cert", "spec", "unlinked", "multiple", "no_grade")])
    return totals.select(
        F.lit(label).alias("level"),
        F.explode(
            F.array(*[
                F.struct(F.lit(s).alias("status"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("n"))
                for s in ("cert", "spec", "unlinked", "multiple", "no_grade")
            ])
        ).alias("x"),
    ).select("level", "x.status", "x.n")


def duplicate_entry_audit(entries_raw: DataFrame) -> DataFrame:
    """Entry keys (candidate, normalised centre, entry code) seen more than once.

    ``n_distinct`` counts distinct rows among a key's rows, comparing every
    original column with nulls equal.
    """
    original = entries_raw.columns
    keyed = entries_raw.withColumn("_centre", normalise_centre_no("centre_no"))
    per_row = keyed.groupBy("candidate_id", "_centre", "entry_code", *[c for c in original if c not in ("candidate_id", "entry_code")]).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_row.groupBy("candidate_id", F.col("_centre").alias("centre_no"), "entry_code")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def with_one_deleted(text: F.Column) -> F.Column:
    """A text and all texts that it becomes by losing one character: two texts one edit apart have one of these in common."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<string>"))))


def suggest_links(latest: DataFrame, entries_raw: DataFrame, conformed: DataFrame, subject_codes: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """Likely entries of teacher grades that link to none by their codes.

    A grade and an entry that nothing links to are a likely pair at one level
    and centre, where the entry's subject is one of the grade's codes and the
    candidate ids are at most one edit apart. A grade keeps its closest pairs.

    Ids are compared through ``with_one_deleted``: pairs meet in an equi-join
    on level, centre, subject and a shortened id, so even in a very large
    centre only near ids ever meet.
    """
    linked = link_assessments(latest, conformed).select("entry_id", "candidate_id", "centre_no", "entry_code", "link_tier")
    tidy = lambda c: F.lower(F.trim(c))
    codes = subject_codes.select(F.col("level").alias("qualification_level"), tidy("subject").alias("_subject"), F.explode(F.array("spec_code", "cert_code")).alias("_code"))
    open_grades = latest.where(F.col("qualification_level").isin(*levels)).join(linked.where("link_tier is null").select("entry_id"), "entry_id", "left_semi")
    grades = open_grades.select("entry_id", "qualification_level", "centre_no", "candidate_id", F.explode(F.array("spec_code", "cert_code")).alias("_code"))
    grades = grades.join(F.broadcast(codes.distinct()), ["qualification_level", "_code"]).drop("_code").distinct()  # the code map is a lookup of fixed size
    key = ["candidate_id", "centre_no", "entry_code"]
    entries = entries_raw.select("qualification_level", normalise_centre_no("centre_no").alias("centre_no"), "candidate_id", "entry_code", tidy("subject_group").alias("_subject"))
    entries = entries.distinct().join(linked.where("link_tier is not null").select(*key).distinct(), key, "left_anti").withColumnRenamed("candidate_id", "entry_candidate_id")
    block = ["qualification_level", "centre_no", "_subject", "_near"]
    pairs = grades.withColumn("_near", F.explode(with_one_deleted(F.col("candidate_id")))).join(
        entries.withColumn("_near", F.explode(with_one_deleted(F.col("entry_candidate_id")))), block
    )
    found = pairs.withColumn("edits", F.levenshtein("candidate_id", "entry_candidate_id")).where("edits <= 1")
    columns = ["entry_id", "qualification_level", "centre_no", "candidate_id", "entry_candidate_id", "entry_code", "edits"]
    found = found.select(*columns).distinct()
    per_grade = Window.partitionBy("entry_id")
    closest = found.withColumn("_least", F.min("edits").over(per_grade)).where("edits = _least")
    return closest.select(*columns, F.count(F.lit(1)).over(per_grade).alias("n_options"))
