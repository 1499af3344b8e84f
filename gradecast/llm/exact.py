"""Exact duplicate removal that stays balanced when one text makes up much of the corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.llm.texts import ascii_lower, drop_rows, map_batches, materialise, pick, with_row_keys

COUNTERS = 2048


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests that may make up more than one in ``counters`` rows, at most ``counters`` of them.

    Each partition keeps a Misra-Gries summary: when more than ``counters``
    digests are held, the count of the next largest is taken off all of them
    and empty ones go. Summaries merge by adding counts and keeping the largest.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            held.update(batch.column(0).to_pylist())
            if len(held) > counters:
                cut = held.most_common(counters + 1)[-1][1]
                held = Counter({digest: n - cut for digest, n in held.items() if n > cut})
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["digest", "n"])

    summaries = map_batches(digests.select("digest"), summarise, "digest binary, n long")
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n")).where("n > 1")
    return merged.orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def settled(texts: DataFrame, counters: int) -> DataFrame:
    """Groups of equal texts: each row's doc_id and digest, the largest doc_id of its group as keep_id, and group_size.

    ``texts`` has doc_id, of any type that can be ordered, and text. Frequent
    texts are found by Misra-Gries summaries; their exact winners (at most
    ``counters`` rows) are broadcast and settle their copies where these lie.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = materialise(texts.select("doc_id", F.unhex(F.sha2(ascii_lower(text), 256)).alias("digest")), "digests")
    totals = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    candidates = frequent_digests(digests, counters)
    winners = materialise(digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*totals), "winners")
    frequent = digests.join(F.broadcast(winners), "digest")
    others = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    return frequent.unionByName(others.join(others.groupBy("digest").agg(*totals), "digest"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """Group equal texts (ignoring the case of A-Z) and name the row of each group that stays.

    Returns one row per input row: doc_id, keep_id (largest id of the group),
    group_size, kept, text_sha256. Frequent texts settle by a broadcast of
    bounded size (see ``settled``); all other rows are grouped by an ordinary
    shuffle, in which no group holds more than about one in ``counters`` rows.

    A null text counts as empty. Rows repeating one id share its verdict. A
    row with a null id stays only if no row of its group has an id. An empty
    table gives an empty result; other columns are ignored.
    """
    return settled(pick(docs, id_col, text_col), counters).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row: Column | None = None) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest id, also where ids are null or repeated.

    ``row`` is a key that tells rows apart (see ``with_row_keys``).
    """
    keyed, key = with_row_keys(docs, row)
    place = F.struct(F.col(id_col).isNotNull().alias("known"), F.col(id_col).cast("long").alias("id"), F.col(key).alias("row"))
    groups = settled(keyed.select(place.alias("doc_id"), F.col(text_col).cast("string").alias("text")), COUNTERS)
    return drop_rows(keyed, key, groups.where("doc_id != keep_id").select("doc_id.row"))
