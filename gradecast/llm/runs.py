"""Periodic runs: stretches of a text in which one phrase follows itself at least four times.

A run keeps its period for so long that it can be found in pieces. For each
octave of periods a text is cut into overlapping tiles some periods long. In a
tile, every period is tried at a few boundaries only: how far the words ahead
of a boundary equal those one period later (the Z-function there), and how far
those behind it do. Pieces of one text and period then meet and are joined.
Only texts with such pieces are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradecast.llm.recurrence import MIX, covered, id_of, marked
from gradecast.llm.texts import map_batches, materialise, slices

TIMES = 4
SHORTEST = 6
# In units of an octave's least period. Neighbouring tiles share so much that a run across their edge shows in both.
TILE, SHARED, BETWEEN_BOUNDARIES, LEAST_PIECE = 32, 6, 2, 3
PAIRS_AT_ONCE = 1 << 21


class Blocks:
    """Hashes of all blocks of 1, 2, 4, ... words, to measure in few steps how far two stretches agree."""

    def __init__(self, codes: np.ndarray):
        self.levels = [(codes.astype(np.uint64) + np.uint64(1)) * MIX]

    def level(self, number: int) -> np.ndarray:
        while len(self.levels) <= number:
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            joined = (last ^ (last >> np.uint64(29))) * MIX
            joined[:-half] += last[half:]
            self.levels.append(joined ^ (joined >> np.uint64(32)))
        return self.levels[number]

    def agree(self, at: np.ndarray, period: np.ndarray, limit: np.ndarray, ahead: bool) -> np.ndarray:
        """How many words from ``at`` on (or just before it) equal those ``period`` later, no further than ``limit``."""
        room = limit - at - period if ahead else at - limit
        length = np.zeros(len(at), np.int64)
        for number in reversed(range(int(room.max(initial=0)).bit_length())):
            step, hashes = 1 << number, self.level(number)
            fits = np.flatnonzero(length + step <= room)
            here = at[fits] + length[fits] if ahead else at[fits] - length[fits] - step
            length[fits[hashes[here] == hashes[here + period[fits]]]] += step
        return length


@lru_cache(1 << 16)
def parts_of(period: int) -> tuple[int, ...]:
    """The period divided by each of its prime factors."""
    found, rest, factor = [], period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            found.append(period // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return (*found, period // rest) if rest > 1 else tuple(found)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, each member's group and its number there."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def octave_pieces(blocks: Blocks, begins: np.ndarray, ends: np.ndarray, octave: int) -> np.ndarray:
    """Pieces of runs whose smallest period is in [2^octave, 2^(octave+1)), as rows (text, period, begin, until).

    Texts lie at ``begins`` to ``ends`` of the words that ``blocks`` holds. A
    piece spans the places whose word returns one period later.
    """
    least = 1 << octave
    texts = np.flatnonzero(ends - begins >= TIMES * least)
    step = (TILE - SHARED) * least
    of, nth = spread(1 + np.maximum(0, -((TILE * least - (ends - begins)[texts]) // step)))
    text = texts[of]
    low = begins[text] + nth * step
    high = np.minimum(low + TILE * least, ends[text])

    tile, nth = spread(np.maximum(0, -((low + least - high) // (BETWEEN_BOUNDARIES * least))))
    boundary = low[tile] + nth * BETWEEN_BOUNDARIES * least
    hashes = blocks.level(min(max(octave, 1), 3))  # a piece holds so many words behind its first boundary
    periods = np.arange(least, 2 * least)
    rows = []
    for first in range(0, len(boundary), max(1, PAIRS_AT_ONCE // least)):
        at = boundary[first : first + max(1, PAIRS_AT_ONCE // least)]
        later = np.minimum(at[:, None] + periods, len(hashes) - 1)
        hit, which = np.nonzero(hashes[later] == hashes[at][:, None])
        hit, period = hit + first, periods[which]
        inside = boundary[hit] + period < high[tile[hit]]
        hit, period = hit[inside], period[inside]
        at, own = boundary[hit], tile[hit]
        begin = at - blocks.agree(at, period, low[own], ahead=False)
        until = at + blocks.agree(at, period, high[own], ahead=True)
        long = until - begin >= LEAST_PIECE * least
        rows.append(np.stack((text[own], period, begin, until), axis=1)[long])
    found = np.concatenate(rows) if rows else np.zeros((0, 4), np.int64)

    # Two periods of one octave over the same words come from a smaller one: the least of them is enough to see it.
    found = found[np.lexsort((found[:, 1], found[:, 3] + found[:, 1], found[:, 2]))]
    same = (found[1:, 2] == found[:-1, 2]) & (found[1:, 3] + found[1:, 1] == found[:-1, 3] + found[:-1, 1])
    found = found[np.concatenate(([True], ~same))] if len(found) else found
    parts = [parts_of(p) for p in found[:, 1].tolist()]
    of, _ = spread(np.fromiter(map(len, parts), np.int64, len(parts)))
    part = np.fromiter((p for own in parts for p in own), np.int64, len(of))
    begin, end = found[of, 2], found[of, 3] + found[of, 1]
    smaller = of[blocks.agree(begin, part, end, ahead=True) == end - begin - part]
    found = np.delete(found, smaller, axis=0)
    found[:, 2:] -= begins[found[:, 0]][:, None]
    return found


def pieces_of(split: list[list[bytes]]) -> np.ndarray:
    """Pieces of the runs in some texts, given as words: rows (text, period, begin, until), ordered by text."""
    counts = np.fromiter(map(len, split), np.int64, len(split))
    octaves = range(int(counts.max(initial=0) // TIMES).bit_length())
    if not octaves:
        return np.zeros((0, 4), np.int64)
    blocks = Blocks(pa.array([w for own in split for w in own], pa.binary()).dictionary_encode().indices.to_numpy())
    ends = np.cumsum(counts)
    found = np.concatenate([octave_pieces(blocks, ends - counts, ends, octave) for octave in octaves])
    return found[np.argsort(found[:, 0], kind="stable")]


def repeating_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold pieces of runs, with these pieces."""
    for batch in slices(batches, size=2 << 20):
        found = pieces_of([t.split() for t in batch.column("text").to_pylist()])  # bytes split at space and \x09-\x0D only
        if len(found):
            texts, counts = np.unique(found[:, 0], return_counts=True)
            parts = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], ["period", "begin", "until"])
            pieces = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), parts)
            own = batch.take(pa.array(texts))
            yield pa.RecordBatch.from_arrays([*own.columns, pieces], [*own.schema.names, "pieces"])


def other_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, joined by one space, of the texts without such pieces."""
    for batch in slices(batches, size=2 << 20):
        split = [t.split() for t in batch.column("text").to_pylist()]
        alone = np.setdiff1d(np.arange(len(split)), pieces_of(split)[:, 0])
        words = pa.array([b" ".join(split[i]) for i in alone], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("place").take(pa.array(alone)), words], ["place", "collapsed"])


def stitched(pieces: DataFrame) -> DataFrame:
    """Runs (start, length, period) of each text, as an array by (place, mark), from overlapping pieces."""
    own = Window.partitionBy("place", "mark", "period").orderBy("begin", "until")
    reached = F.max("until").over(own.rowsBetween(Window.unboundedPreceding, -1))
    numbered = pieces.withColumn("apart", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int")).withColumn("run", F.sum("apart").over(own))
    whole = numbered.groupBy("place", "mark", "period", "run").agg(F.min("begin").alias("start"), (F.max("until") - F.min("begin") + F.col("period")).alias("length"))
    long = whole.where(F.col("length") >= F.greatest(F.lit(SHORTEST), TIMES * F.col("period")))
    return long.groupBy("place", "mark").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find each text's periodic runs, and write each run's phrase only once.

    A run is a stretch of at least 6 words and 4 periods, as long as it can
    be, with its smallest period. Returns doc_id, runs (start, period and
    length in words, by start and period) and collapsed: the words left when
    each run keeps its first period only, joined by one space.

    A null text has no words and no runs. Rows with a null or repeated id are
    judged each by their own text. An empty table gives an empty result.
    """
    texts = marked(docs, id_col, text_col)
    kinds = "place long, mark long, text binary, pieces array<struct<period:long,begin:long,until:long>>"
    repeating = materialise(map_batches(texts, repeating_texts, kinds), "repeating")
    runs = stitched(repeating.select("place", "mark", F.inline("pieces")))
    # Both sides grow with the corpus, so neither is broadcast.
    joined = repeating.join(runs.hint("merge"), ["place", "mark"], "left").select(id_of(F.col("place")), "text", "runs")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                words, kept, at = text.split(), [], 0
                for begin, until in covered([{"begin": r["start"] + r["period"], "until": r["start"] + r["length"]} for r in found or ()]):
                    kept += words[at:begin]
                    at = until
                out.append(b" ".join(kept + words[at:]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(out, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    found = map_batches(joined, collapse, "doc_id long, runs array<struct<start:long,period:long,length:long>>, collapsed string")
    none = F.array().cast(found.schema["runs"].dataType)
    others = map_batches(texts, other_texts, "place long, collapsed string").select(id_of(F.col("place")), none.alias("runs"), "collapsed")
    return found.withColumn("runs", F.coalesce("runs", none)).unionByName(others)


def run_digests(found: DataFrame) -> DataFrame:
    """The number of runs of each text, its longest run, and digests of all runs and of the collapsed text."""
    place = lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))
    longest = found.withColumn("longest", F.array_min(F.transform("runs", place)))
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
