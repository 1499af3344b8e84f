"""Exact ranks and order statistics within groups, without one-task sorts.

A plain ``row_number()`` over ``Window.partitionBy(subject)`` sorts a whole
subject in one task, and an exact quantile over all candidates sorts
everything in one partition. Both are replaced here by a two-level scheme:

1. values are counted per (group, value) - with a salt for ``rank_rows`` -
   which Spark pre-aggregates map-side, so a hot value costs one row;
2. those counts are summed per value bucket (``floor(value / width)``,
   clamped to a fixed range so the bucket table is bounded), and a running
   sum over the few buckets of each group gives every bucket its offset;
3. only inside a bucket are distinct values ordered, and only ties of one
   value are numbered row by row, spread over ``salts`` tasks.

No step sorts more than one bucket's distinct values or one salt slice of
one value in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _order_key(value: str, descending: bool) -> Column:
    v = F.col(value).cast("double")
    return -v if descending else v


def _bucket(order_key: Column, width: float, lo: int, hi: int) -> Column:
    b = F.floor(order_key / F.lit(float(width)))
    return F.least(F.greatest(b, F.lit(lo)), F.lit(hi)).cast("int")


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    id_cols: Sequence[str],
    descending: bool = False,
    width: float = 1.0,
    lo: int = -2048,
    hi: int = 2048,
    salts: int = 32,
    rank_col: str = "rank",
    n_col: str = "n",
) -> DataFrame:
    """Number rows 1..n within each group by ``value``; rows with a null value are dropped.

    Equal values take distinct consecutive ranks, ordered by ``id_cols``
    within a salt slice and by salt across slices. Adds ``rank_col`` and the
    group size ``n_col``.
    """
    group = list(group_cols)
    rows = df.where(F.col(value).isNotNull())
    okey = _order_key(value, descending)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in id_cols]), F.lit(salts)).cast("int")
    rows = rows.withColumn("_salt", salt)
    slices = (
        rows.groupBy(*group, value, "_salt")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_o", okey)
        .withColumn("_b", _bucket(F.col("_o"), width, lo, hi))
    )
    buckets = slices.groupBy(*group, "_b").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.select(
        *group, "_b",
        (F.sum("_bc").over(upto) - F.col("_bc")).alias("_bstart"),
        F.sum("_bc").over(Window.partitionBy(*group)).alias(n_col),
    )
    within = Window.partitionBy(*group, "_b").orderBy("_o", "_salt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.withColumn("_cum", F.sum("_c").over(within)).join(buckets, [*group, "_b"])
    slices = slices.select(*group, value, "_salt", (F.col("_bstart") + F.col("_cum") - F.col("_c")).alias("_start"), n_col)
    ranked = rows.join(slices, [*group, value, "_salt"])
    pos = F.row_number().over(Window.partitionBy(*group, value, "_salt").orderBy(*id_cols))
    return ranked.withColumn(rank_col, (F.col("_start") + pos).cast("bigint")).withColumn(
        n_col, F.col(n_col).cast("bigint")
    ).drop("_salt", "_start")


def group_sizes(df: DataFrame, group_cols: Sequence[str], value: str, n_col: str = "n") -> DataFrame:
    """Non-null values per group."""
    return df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(F.count(F.lit(1)).cast("bigint").alias(n_col))


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    wanted: DataFrame,
    rank_col: str = "rank",
    descending: bool = False,
    width: float = 1.0,
    lo: int = -2048,
    hi: int = 2048,
    out_col: str = "value",
) -> DataFrame:
    """For each wanted (group, rank) row, the value at that rank within the group.

    Ranks are 1-based in ascending order of ``value`` (descending when asked);
    null values are not ranked. Only the buckets that hold a wanted rank are
    opened, and inside them only distinct values are ordered.
    """
    group = list(group_cols)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_o", _order_key(value, descending))
        .withColumn("_b", _bucket(F.col("_o"), width, lo, hi))
    )
    buckets = counts.groupBy(*group, "_b").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.select(*group, "_b", "_bc", (F.sum("_bc").over(upto) - F.col("_bc")).alias("_bstart"))
    want = wanted.join(buckets, group).where(
        (F.col(rank_col) > F.col("_bstart")) & (F.col(rank_col) <= F.col("_bstart") + F.col("_bc"))
    ).drop("_bc")
    opened = counts.join(want.select(*group, "_b").distinct(), [*group, "_b"], "left_semi")
    within = Window.partitionBy(*group, "_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = opened.withColumn("_cum", F.sum("_c").over(within))
    hit = want.join(opened, [*group, "_b"]).where(
        (F.col(rank_col) > F.col("_bstart") + F.col("_cum") - F.col("_c"))
        & (F.col(rank_col) <= F.col("_bstart") + F.col("_cum"))
    )
    keep = [c for c in wanted.columns]
    return hit.select(*keep, F.col(value).cast("double").alias(out_col))


def join_back(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a per-key table derived from ``rows`` back onto ``rows``; keys compare nulls as equal."""
    keys = list(keys)
    renamed = table.select(*[F.col(c).alias(f"_k_{c}") for c in keys], *[c for c in table.columns if c not in keys])
    cond = None
    for c in keys:
        term = rows[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = term if cond is None else cond & term
    return rows.join(renamed, cond, how).drop(*[f"_k_{c}" for c in keys])


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    bucket_exprs: Sequence[Column],
    rank_col: str = "rank",
    size_col: str | None = None,
    split_exprs: Sequence[Column] = (),
    crowded: int = 1 << 12,
) -> DataFrame:
    """Number rows 1..n within each group in ``order_cols`` order.

    ``bucket_exprs`` are coarse, non-null keys that order like a prefix of
    ``order_cols``. Rows are counted per bucket, a running sum over each
    group's bucket counts gives every bucket its offset, and only inside a
    bucket are rows sorted. A group holding a third of all rows is thus
    ranked by many tasks, one per bucket, instead of one.

    A bucket of more than ``crowded`` rows, such as one of equal ranks, is cut
    further by ``split_exprs``, which order like the order inside a bucket.

    Whole rows are shuffled once: the join with the offsets and the numbering
    share one key, a struct, in which nulls compare as equal.
    """
    group = list(group_cols)
    names = [f"_rb{i}" for i in range(len(bucket_exprs))]
    x = df.withColumns(dict(zip(names, bucket_exprs)))
    if split_exprs:
        full = x.groupBy(*group, *names).agg(F.count(F.lit(1)).alias("_bc")).where(F.col("_bc") > F.lit(crowded))
        # At most one bucket in every ``crowded`` rows: small enough to broadcast.
        x = join_back(x, F.broadcast(full.select(*group, *names, F.lit(True).alias("_full"))), [*group, *names], "left")
        parts = {f"_rs{i}": F.when(F.col("_full"), e) for i, e in enumerate(split_exprs)}
        x = x.withColumns(parts).drop("_full")
        names += parts
    counts = x.groupBy(*group, *names).agg(F.count(F.lit(1)).alias("_bc"))
    upto = Window.partitionBy(*group).orderBy(*names).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    key = F.struct(*group, *names)
    sel = [key.alias("_offset_key"), (F.sum("_bc").over(upto) - F.col("_bc")).alias("_bstart")]
    if size_col:
        sel.append(F.sum("_bc").over(Window.partitionBy(*group)).cast("bigint").alias(size_col))
    joined = x.withColumn("_key", key).join(counts.select(*sel), F.col("_key") == F.col("_offset_key"))
    pos = F.row_number().over(Window.partitionBy("_key").orderBy(*order_cols))
    return joined.withColumn(rank_col, (F.col("_bstart") + pos).cast("bigint")).drop("_bstart", "_key", "_offset_key", *names)


def nearest_graded_neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_col: str,
    grade_col: str,
    chunk: int = 1024,
    above_col: str = "above",
    below_col: str = "below",
) -> DataFrame:
    """For every row, the grade of the nearest row with a grade ranked above it and below it.

    Ranks are cut into chunks of ``chunk`` consecutive ranks. Inside a chunk
    two running ``last(ignorenulls)`` windows - one in reversed order - find
    local neighbours; per chunk the first and last graded rows are carried
    across chunks through a running window over the small chunk table. No
    window spans more than one chunk of a group's rows.
    """
    group = list(group_cols)
    x = df.withColumn("_chunk", F.floor((F.col(rank_col) - 1) / F.lit(chunk)).cast("bigint"))
    x = x.withColumn("_key", F.struct(*group, "_chunk"))  # one key for windows and join: rows are shuffled once
    part = Window.partitionBy("_key")
    x = x.withColumn(
        "_la", F.last(grade_col, ignorenulls=True).over(part.orderBy(rank_col).rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn(
        "_lb", F.last(grade_col, ignorenulls=True).over(part.orderBy(F.col(rank_col).desc()).rowsBetween(Window.unboundedPreceding, -1))
    )
    graded_rank = F.when(F.col(grade_col).isNotNull(), F.col(rank_col))
    summary = df.withColumn("_chunk", F.floor((F.col(rank_col) - 1) / F.lit(chunk)).cast("bigint")).groupBy(*group, "_chunk").agg(
        F.max_by(grade_col, graded_rank).alias("_last"), F.min_by(grade_col, graded_rank).alias("_first")
    )
    per_group = Window.partitionBy(*group)
    summary = summary.select(
        F.struct(*group, "_chunk").alias("_carry_key"),
        F.last("_last", ignorenulls=True).over(per_group.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_ca"),
        F.last("_first", ignorenulls=True).over(per_group.orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)).alias("_cb"),
    )
    j = x.join(summary, F.col("_key") == F.col("_carry_key"))
    j = j.withColumn(above_col, F.coalesce("_la", "_ca")).withColumn(below_col, F.coalesce("_lb", "_cb"))
    return j.drop("_chunk", "_key", "_carry_key", "_la", "_lb", "_ca", "_cb")


def cohort_totals(df: DataFrame, group_cols: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per group and join the totals back onto every row (null-safe keys).

    Unlike a window over the group, the aggregate is combined map-side, so a
    hot group never lands in one task.
    """
    return join_back(df, df.groupBy(*group_cols).agg(*aggs), group_cols)


def split_by_size(rows: DataFrame, group_cols: Sequence[str], large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the groups not in ``large``, and rows of those in it.

    ``large`` lists groups with many rows each, so there are few: small enough to broadcast.
    """
    marked = join_back(rows, F.broadcast(large.select(*group_cols).distinct().withColumn("_large", F.lit(True))), group_cols, "left")
    return marked.where("_large is null").drop("_large"), marked.where("_large").drop("_large")
