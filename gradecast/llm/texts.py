"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.session import materialise

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BATCH_BYTES = 16 << 20
BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

__all__ = ["ascii_lower", "drop_rows", "file_row", "free_name", "map_batches", "materialise", "pick", "slices", "with_row_keys"]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, whatever the locale; null stays null."""
    return F.translate(text, UPPER, UPPER.lower())


def pick(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """The columns an operator works on, renamed so that the table's own names cannot clash."""
    named = [docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")]
    return docs.select(*named, *(docs[c] for c in more))


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` over batches of bounded bytes, so that long texts cannot fill a worker's memory."""
    conf = df.sparkSession.conf
    if int(conf.get(BATCH_KEY, str(BATCH_BYTES + 1))) > BATCH_BYTES:
        conf.set(BATCH_KEY, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        start, held = 0, 0
        lengths = pc.binary_length(batch.column(column)).to_pylist()
        for row, length in enumerate(lengths):
            held += length or 0
            if held >= size:
                yield batch.slice(start, row + 1 - start)
                start, held = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def file_row(docs: DataFrame) -> Column:
    """File and place there of each row of a table read straight from Parquet files: the same in every later read."""
    file = docs.metadataColumn("_metadata")
    return F.struct(F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("row"))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it new to ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def with_row_keys(docs: DataFrame, row: Column | None) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for each row, and the name of that column.

    ``row`` is such a key, for instance ``file_row(docs)``. Without one, rows
    are numbered in a written copy, so that every later read finds the same.
    """
    key = free_name(docs, "row_key")
    return (docs.withColumn(key, row), key) if row is not None else (materialise(docs.withColumn(key, F.monotonically_increasing_id()), "numbered"), key)


def drop_rows(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in the one column of ``dropped``, and without the keys.

    The keys are written first: the join then knows their size, and only where
    they are many are the texts shuffled.
    """
    gone = materialise(dropped.select(F.col(dropped.columns[0]).alias("gone_key")), "dropped")
    return docs.join(gone, docs[key] == gone["gone_key"], "left_anti").drop(key)
