"""Finding repeated passages without comparing documents.

A passage of a given length always holds one of a few *anchors*: short runs
whose hash is the least among those around them, so equal passages pick equal
anchors. The steps, each linear in the text:

1. every text gives its anchors; those seen in one place only are dropped;
2. texts with other anchors give the surroundings of each, and equal anchors
   meet in one task, where a matcher finds which passages repeat;
3. the places found go back to their texts.

Copies that lie in one part of the input settle there: only one of them
travels, so a passage held by much of the corpus does not flood a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.llm.texts import map_batches, pick, slices

ID = "place long, mark long"  # place: the id, or the largest long for null; mark tells texts that share an id apart
LAST = (1 << 63) - 1
MIX = np.uint64(0x9E3779B97F4A7C15)
SHORT = np.uint64((1 << 48) - 1)


def identity(doc_id: Column, text: Column) -> tuple[Column, Column]:
    """The two numbers that identify a text."""
    return F.coalesce(doc_id.cast("long"), F.lit(LAST)), F.crc32(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def marked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Text as bytes (null: empty), and the two numbers that identify it. Both joins read this table, so its shuffle is shared."""
    place, mark = identity(F.col("doc_id"), F.col("text"))
    return pick(docs, id_col, text_col).select(place.alias("place"), mark.alias("mark"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def mixed(values: np.ndarray, count: int) -> np.ndarray:
    """Hash of each run of ``count`` values."""
    out = np.zeros(len(values) - count + 1, np.uint64)
    for i in range(count):
        out = (out ^ (out >> np.uint64(29))) * MIX + values[i : i + len(out)]
    return out ^ (out >> np.uint64(32))


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each run of ``width`` values."""
    out, span = values, 1
    while span * 2 <= width:
        out, span = pick(out[:-span], out[span:]), span * 2
    return pick(out[: len(values) - width + 1], out[width - span :])


def least_of_some(values: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the least of some run of ``width`` values."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    low = sliding(values, width, np.minimum)
    edge = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(sliding(np.concatenate((edge, low, edge)), width, np.maximum) == values)


def in_parts(batch: pa.RecordBatch, anchors: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Anchors of a batch, found in a megabyte of text at a time: the words of that much are all that is held."""
    found, first = [], 0
    for part in slices([batch], size=1 << 20):
        text, at, slot = anchors(part.column("text").to_pylist())
        found.append((text + first, at, slot))
        first += part.num_rows
    return tuple(map(np.concatenate, zip(*found)))


def recurring_anchors(docs: DataFrame, anchors: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]], across: bool) -> DataFrame:
    """Places of anchors seen more than once (``across``: in more than one document), as an array per text.

    ``anchors`` gets texts and returns the number of the text, the place in it and the hash of each anchor.
    """
    names = ["slot", "known", "place", "mark", "at"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=8 << 20):
            text, at, slot = in_parts(batch, anchors)
            if not len(text):
                continue
            place, mark = (batch.column(c).to_numpy()[text] for c in ("place", "mark"))
            order = np.lexsort((place, slot))
            slot, place, mark, at = slot[order] & SHORT, place[order], mark[order], at[order]
            first = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))
            last = np.append(first[1:], len(slot)) - 1
            repeats = place[first] != place[last] if across else last > first
            known = np.repeat(repeats, last - first + 1)
            lone = ~known
            lone[first] = True
            spread = (place[known].astype(np.uint64) * MIX) & SHORT
            parts = [(slot[lone], np.zeros(lone.sum(), bool), place[lone], mark[lone], at[lone]), (spread, np.ones(known.sum(), bool), place[known], mark[known], at[known])]
            columns = [np.concatenate(x) for x in zip(*parts)]
            by_text = np.argsort(np.concatenate((order[lone], order[known])), kind="stable")  # rows of one text together pack better
            columns = [x[by_text] for x in columns]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0].astype(np.int64)), *map(pa.array, columns[1:4]), pa.array(columns[4].astype(np.int32))], names)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, t) for t in (np.int64, bool, np.int64, np.int64, np.int32)]

        def again(rows: list[np.ndarray]) -> np.ndarray:
            slot, known, place = rows[:3]
            own = np.flatnonzero(~known)
            out = known.copy()
            if len(own):
                first = np.flatnonzero(np.concatenate(([True], slot[own][1:] != slot[own][:-1])))
                count = np.diff(np.append(first, len(own)))
                differs = np.maximum.reduceat(place[own], first) != np.minimum.reduceat(place[own], first) if across else count > 1
                out[own] = np.repeat(differs, count)
            return out

        def batch_of(rows: list[np.ndarray]) -> pa.RecordBatch:
            chosen = again(rows)
            return pa.RecordBatch.from_arrays([pa.array(x[chosen]) for x in rows[2:]], names[2:])

        for batch in batches:
            rows = [np.concatenate((a, batch.column(c).to_numpy(zero_copy_only=False))) for a, c in zip(held, names)]
            cut = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            if cut:
                yield batch_of([x[:cut] for x in rows])
            held = [x[cut:] for x in rows]
            if len(held[0]) > 1 << 16 and again(held).all():  # a run known to repeat need not be held
                yield batch_of(held)
                held = [np.concatenate((x[:1], x[-1:])) for x in held]
        if len(held[0]):
            yield batch_of(held)

    found = map_batches(docs.select("place", "mark", "text"), find, f"slot long, known boolean, {ID}, at int")
    twice = map_batches(found.repartition("slot").sortWithinPartitions("slot"), confirm, f"{ID}, at int")
    return twice.groupBy("place", "mark").agg(F.collect_set("at").alias("anchors"))


def repeated_spans(docs: DataFrame, anchors: Callable, across: bool, surround: Callable, match: Callable) -> DataFrame:
    """Spans (begin, until) to remove, as arrays per text.

    ``surround`` turns slices of texts with their anchors into rows of (slot,
    place, mark, begin, until, body); rows without a body are settled spans.
    ``match`` gets rows ordered by slot and returns spans.
    """
    near = docs.join(recurring_anchors(docs, anchors, across), ["place", "mark"])
    bodies = map_batches(near, surround, f"slot long, {ID}, begin int, until int, body binary")
    spans = map_batches(bodies.repartition("slot").sortWithinPartitions("slot"), match, f"{ID}, begin int, until int")
    return spans.groupBy("place", "mark").agg(F.collect_set(F.struct("begin", "until")).alias("spans"))


def id_of(place: Column) -> Column:
    return F.nullif(place, F.lit(LAST)).alias("doc_id")


def covered(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans as maximal runs in order."""
    out: list[tuple[int, int]] = []
    for begin, until in sorted((s["begin"], s["until"]) for s in spans or ()):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(until, out[-1][1])
        else:
            out.append((begin, until))
    return out
