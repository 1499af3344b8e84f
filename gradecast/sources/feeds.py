"""Feed schemas and readers.

Feeds are read with declared schemas and bound by column name, so yearly
files whose columns come in another order stack correctly. Parquet binds
by name natively; CSV feeds are read as text with headers and cast after
selecting by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradecast.functions.columns import normalise_centre_no

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "results_history": _schema(
        ("entry_id", L), ("candidate_id", S), ("centre_no", S), ("spec_code", S), ("cert_code", S),
        ("subject_group", S), ("qualification_level", S), ("qual_type", S), ("reform_phase", S),
        ("grade", S), ("series", S), ("private_flag", I), ("partial_absence", I), ("age", I),
        ("n_gcses", I), ("mean_gcse_uk", D), ("ks2_score", D),
    ),
    "exam_entries": _schema(
        ("candidate_id", S), ("centre_no", S), ("entry_code", S), ("subject_group", S),
        ("qualification_level", S), ("qual_type", S), ("reform_phase", S), ("private_flag", I),
        ("centre_type", I), ("age", I), ("n_gcses", I), ("mean_gcse_uk", D),
        ("mean_gcse_england", D), ("ks2_score", D), ("country", S),
    ),
    "centre_grades": _schema(
        ("entry_id", L), ("candidate_id", S), ("centre_no", S), ("cert_code", S), ("spec_code", S),
        ("qualification_level", S), ("cag", S), ("centre_rank", I), ("submitted_at", T.TimestampType()),
    ),
    "subject_codes": _schema(
        ("subject", S), ("level", S), ("qual_type", S), ("reform_phase", S), ("entry_code", S),
        ("spec_code", S), ("cert_code", S),
    ),
    "grade_targets": _schema(
        ("level", S), ("subject", S), ("total_matched", L), ("grade", S), ("cumulative_count", D),
    ),
    "centre_renumbers": _schema(("old_centre_no", S), ("new_centre_no", S)),
    "large_cohorts": _schema(("subject", S), ("centre_no", S)),
    "dlp_centres": _schema(("centre_no", S)),
}

# Missing prior score in the KS2 column.
KS2_MISSING = 999.999


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet feed with its declared schema, binding columns by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv_feed(spark: SparkSession, paths: str | Iterable[str], name: str, header_map: dict[str, str] | None = None) -> DataFrame:
    """Read headed CSV files as text and conform them to a declared schema.

    Every column is read as text, renamed through ``header_map`` (feed
    header -> our name), selected by name and cast. The text "NA" and blank
    cells are null in numeric columns; in text columns only "NA" is null and
    blank text stays blank. Files are stacked by name, keeping repeats.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    schema = SCHEMAS[name]
    out = None
    for p in paths:
        raw = spark.read.options(header=True, escape='"', multiLine=True).csv(p)
        if header_map:
            raw = raw.withColumnsRenamed({k: v for k, v in header_map.items() if k in raw.columns})
        cols = []
        for f in schema.fields:
            if f.name not in raw.columns:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
                continue
            c = F.col(f.name)
            if isinstance(f.dataType, T.StringType):
                cols.append(F.nullif(F.coalesce(c, F.lit("")), F.lit("NA")).alias(f.name))
            else:
                text = F.nullif(F.nullif(F.trim(c), F.lit("NA")), F.lit(""))
                cols.append(text.try_cast(f.dataType).alias(f.name))
        part = raw.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def unreadable_numbers(spark: SparkSession, paths: Iterable[str], name: str) -> DataFrame:
    """Cells of headed CSV files that should be numbers and are not: (column_name, text, n).

    ``read_csv_feed`` gives null for them, as it does for NA and blank cells.
    """
    out = None
    for path in paths:
        raw = spark.read.options(header=True, escape='"', multiLine=True).csv(path)
        numbers = [f for f in SCHEMAS[name].fields if f.name in raw.columns and not isinstance(f.dataType, T.StringType)]
        cells = []
        for f in numbers:
            text = F.nullif(F.nullif(F.trim(f.name), F.lit("NA")), F.lit(""))
            bad = text.isNotNull() & text.try_cast(f.dataType).isNull()
            cells.append(F.when(bad, F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("text"))))
        part = raw.select(F.explode(F.array_compact(F.array(*cells))).alias("cell")).select("cell.*")
        out = part if out is None else out.unionByName(part)
    return out.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))


def conform_history(raw: DataFrame) -> DataFrame:
    """Conformed past results: normalised centres, grade aliases, KS2 sentinel as null.

    A profile's history aliases apply only to rows whose level is exactly
    that profile's level (older A level series record A* as "*"). The
    feed's own subject labels are dropped; the subject map supplies them.
    """
    from gradecast.profiles import PROFILES

    level = F.col("qualification_level")
    grade = None
    for prof in PROFILES.values():
        for alias, label in prof.history_grade_aliases:
            cond = (level == F.lit(prof.level)) & (F.col("grade") == F.lit(alias))
            grade = F.when(cond, F.lit(label)) if grade is None else grade.when(cond, F.lit(label))
    grade = F.col("grade") if grade is None else grade.otherwise(F.col("grade"))
    return raw.select(
        "entry_id",
        "candidate_id",
        normalise_centre_no("centre_no").alias("centre_no"),
        "spec_code",
        "cert_code",
        level.alias("level"),
        grade.alias("grade"),
        "series",
        "private_flag",
        "partial_absence",
        "age",
        "n_gcses",
        "mean_gcse_uk",
        F.nullif(F.col("ks2_score"), F.lit(KS2_MISSING)).alias("ks2_score"),
    )


def conform_entries(raw: DataFrame) -> DataFrame:
    """Conformed current entries: normalised centres and KS2 sentinel as null."""
    return raw.select(
        "candidate_id",
        normalise_centre_no("centre_no").alias("centre_no"),
        "entry_code",
        F.col("qualification_level").alias("level"),
        "private_flag",
        "centre_type",
        "age",
        "n_gcses",
        "mean_gcse_uk",
        "mean_gcse_england",
        F.nullif(F.col("ks2_score"), F.lit(KS2_MISSING)).alias("ks2_score"),
        "country",
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``path`` and read it back with its own schema.

    Each call has its own folder, so results of earlier calls stay readable,
    and a rerun after a stop never adds to what the stopped one left.
    """
    target = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
