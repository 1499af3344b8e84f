"""Centre numbers: normalisation, renumbering and centre lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.functions.columns import normalise_centre_no
from gradecast.session import cut_lineage


def centre_number_texts(named_columns: list[tuple[DataFrame, str]]) -> DataFrame:
    """Every distinct raw centre-number text across feeds, with its normalised form.

    ``named_columns`` lists (table, column) pairs. ``n_rows`` counts the rows,
    repeats included, in which each raw text appears. Each table is reduced
    to (text, count) before the union, so hot centres are pre-aggregated.
    """
    parts = [
        df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("raw_centre_no")).agg(F.count(F.lit(1)).alias("n"))
        for df, c in named_columns
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("raw_centre_no").agg(F.sum("n").alias("n_rows")).select(
        "raw_centre_no", normalise_centre_no("raw_centre_no").alias("centre_no"), F.col("n_rows").cast("bigint")
    )


def renumber_pairs(renumbers: DataFrame) -> DataFrame:
    """Distinct (old, new) centre-number pairs, both normalised."""
    return renumbers.select(
        normalise_centre_no("old_centre_no").alias("old_centre_no"),
        normalise_centre_no("new_centre_no").alias("new_centre_no"),
    ).where(F.col("old_centre_no").isNotNull() & F.col("new_centre_no").isNotNull()).distinct()


def remap_centres(df: DataFrame, renumbers: DataFrame, column: str = "centre_no") -> DataFrame:
    """Replace old centre numbers by their new ones, one renumbering step only.

    ``df`` carries normalised centre numbers. Several renumberings of one old
    number give one row each, as a left join does.
    """
    pairs = renumber_pairs(renumbers).withColumnRenamed("old_centre_no", "_old").withColumnRenamed("new_centre_no", "_new")
    joined = df.join(pairs, df[column] == pairs["_old"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_new"), F.col(column))).drop("_old", "_new")


def remap_summary(history: DataFrame, renumbers: DataFrame) -> DataFrame:
    """Each history centre number and every number one renumbering step maps it to."""
    counts = history.groupBy("centre_no").agg(F.count(F.lit(1)).alias("n_rows"))
    pairs = renumber_pairs(renumbers)
    joined = counts.join(pairs, counts["centre_no"] == pairs["old_centre_no"], "left")
    return joined.select(
        counts["centre_no"],
        F.coalesce(F.col("new_centre_no"), counts["centre_no"]).alias("mapped_centre_no"),
        F.col("old_centre_no").isNotNull().alias("renumbered"),
        F.col("n_rows").cast("bigint"),
    )


def renumber_closure(renumbers: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow renumbering chains to each old number's current number.

    A number that is an old number moves to its new number (the smallest as
    text when there are several). Chains are followed by pointer doubling:
    each round joins the table with itself, so a chain of length m takes
    about log2(m) rounds, one small action each. A number that recurs forms
    a cycle and gets null ``final_centre_no`` and ``hops``.
    """
    step = renumber_pairs(renumbers).groupBy("old_centre_no").agg(F.min("new_centre_no").alias("cur"))
    n_old = step.count()
    state = step.select(
        F.col("old_centre_no").alias("start"),
        F.col("cur"),
        F.lit(1).alias("hops"),
    )
    olds = step.select(F.col("old_centre_no").alias("_o"))
    rounds = 0
    while True:
        flagged = state.join(olds, state["cur"] == olds["_o"], "left").withColumn("open", F.col("_o").isNotNull()).drop("_o")
        flagged = cut_lineage(flagged)
        n_open = flagged.where("open").count()
        if n_open == 0 or rounds >= max_rounds or (1 << rounds) > n_old + 1:
            break
        nxt = flagged.select(F.col("start").alias("_s"), F.col("cur").alias("_c"), F.col("hops").alias("_h"))
        state = flagged.join(nxt, flagged["cur"] == nxt["_s"], "left").select(
            "start",
            F.when(F.col("open"), F.col("_c")).otherwise(F.col("cur")).alias("cur"),
            F.when(F.col("open"), F.col("hops") + F.col("_h")).otherwise(F.col("hops")).alias("hops"),
        )
        rounds += 1
    return flagged.select(
        F.col("start").alias("old_centre_no"),
        F.when(F.col("open"), F.lit(None).cast("string")).otherwise(F.col("cur")).alias("final_centre_no"),
        F.when(F.col("open"), F.lit(None).cast("int")).otherwise(F.col("hops")).cast("int").alias("hops"),
    )


def centre_type_lookup(entries: DataFrame) -> DataFrame:
    """One centre type per centre (the smallest seen) and how many types it has."""
    return entries.groupBy("centre_no").agg(
        F.min("centre_type").alias("centre_type"),
        F.count_distinct("centre_type").alias("n_types"),
    ).select("centre_no", F.col("centre_type").cast("int"), F.col("n_types").cast("bigint"))


def normalised_dlp(dlp: DataFrame) -> DataFrame:
    """Distance-learning centres, normalised and distinct (a small fixed list)."""
    return dlp.select(normalise_centre_no("centre_no").alias("centre_no")).where(F.col("centre_no").isNotNull()).distinct()


def with_dlp_flag(df: DataFrame, dlp: DataFrame, column: str = "centre_no") -> DataFrame:
    """Add ``is_dlp``: the row's centre is a listed distance-learning centre.

    The list is a fixed-size lookup, so it is broadcast.
    """
    flags = normalised_dlp(dlp).select(F.col("centre_no").alias("_dlp"), F.lit(True).alias("is_dlp"))
    joined = df.join(F.broadcast(flags), df[column] == flags["_dlp"], "left")
    return joined.withColumn("is_dlp", F.coalesce(F.col("is_dlp"), F.lit(False))).drop("_dlp")


def entry_role(private_flag: str = "private_flag") -> F.Column:
    """Role of an entry given ``is_dlp``: modelled, private or dropped.

    Modelled: a listed centre, or flag 0 or null. Private: flag 1 elsewhere.
    Other flag values outside listed centres are dropped.
    """
    flag = F.col(private_flag)
    return (
        F.when(F.col("is_dlp") | flag.isNull() | (flag == F.lit(0)), F.lit("modelled"))
        .when(flag == F.lit(1), F.lit("private"))
        .otherwise(F.lit("dropped"))
    )


def split_private(entries: DataFrame, dlp: DataFrame) -> DataFrame:
    """Every entry row with its role: modelled, private or dropped."""
    flagged = with_dlp_flag(entries, dlp)
    return flagged.select(
        "candidate_id", "centre_no", "entry_code", F.col("level").alias("qualification_level"), "private_flag",
        entry_role().alias("role"),
    )
