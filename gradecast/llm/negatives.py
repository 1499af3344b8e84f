"""Hard negatives for contrastive training: rows of other labels that score just below an anchor's positives.

Anchors are a small part of the rows. They travel in groups of bounded size to
all rows, which lie in blocks; each block keeps, of the scores that an anchor
gets there, only those that can still matter. What is left is dealt by anchor
and sorted by descending score and id, so that one pass over each anchor's
scores opens a window at every positive and hands out the negatives inside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.llm.texts import map_batches, materialise

GROUP_VALUES = 1 << 21  # of the anchors that travel together
BLOCK_VALUES = 1 << 20  # of the rows that are scored together
SPREAD = 256  # tasks that one group of anchors is dealt to when there are several groups
LARGEST = float(1 << 26)


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """Rows with an id, a label and a vector of finite numbers, each number made whole."""
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("long").alias("label"), vectors[vector_col].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x * scale).cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).withColumn("vector", whole)


def matrix_of(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    sizes, flat = vectors.value_lengths().to_numpy(zero_copy_only=False), vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int32)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def blocks_of(rows: DataFrame, width: int) -> DataFrame:
    """Rows gathered into blocks, by label and id, so that a block is one row: ids, labels and vectors as bytes."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            ids, labels, vectors = map(np.concatenate, zip(*held))
            order = np.lexsort((ids, labels))
            return pa.RecordBatch.from_arrays([pa.array([x[order].tobytes()], pa.binary()) for x in (ids, labels, vectors)], ["ids", "labels", "vectors"])

        held, values = [], 0
        for batch in batches:
            held.append((batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix_of(batch.column("vector"), width)))
            values += held[-1][2].size
            if values >= BLOCK_VALUES:
                yield block()
                held, values = [], 0
        if values:
            yield block()

    return map_batches(rows.select("id", "label", "vector"), gather, "ids binary, labels binary, vectors binary")


def scores_of(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products, by the fastest arithmetic that holds them."""
    bound = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return (anchors.astype(kind) @ rows.T.astype(kind)).astype(np.int64)


def first_by_score(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best scores, ties by smaller id."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        better, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        equal = equal[np.argsort(ids[equal], kind="stable")[: count - len(better)]] if len(equal) > count - len(better) else equal
        return np.concatenate((better, equal))
    return np.arange(len(scores))


def candidates(blocks: DataFrame, anchors: DataFrame, groups: int, width: int, choose) -> DataFrame:
    """Score all anchors against all blocks; ``choose`` picks from a block the rows that may matter to an anchor.

    A single group of anchors is small enough to be broadcast. Several are
    dealt, with the blocks, over a grid of tasks.
    """
    group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    gathered = anchors.groupBy("group").agg(F.collect_list(F.struct(*(c for c in anchors.columns if c != "group"))).alias("anchors"))
    if groups == 1:
        pairs = blocks.select("*", group).join(F.broadcast(gathered), "group")
    else:
        part = F.pmod(F.xxhash64("ids"), F.lit(SPREAD)).cast("int").alias("part")
        pairs = blocks.select("*", group, part).join(gathered.select("*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")), ["group", "part"])
    names = ["anchor", "score", "id"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                ids, labels = (np.frombuffer(batch.column(c)[number].as_py(), np.int64) for c in ("ids", "labels"))
                vectors = np.frombuffer(batch.column("vectors")[number].as_py(), np.int32).reshape(-1, width)
                own = pa.RecordBatch.from_struct_array(batch.column("anchors")[number].values)
                yield from (pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names) for found in choose(own, ids, labels, vectors))

    return map_batches(pairs.select("ids", "labels", "vectors", "anchors"), score, "anchor long, score long, id long")


def gathered_rows(found: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, scores, ids) of many anchors as three columns."""
    anchors, scores, ids = zip(*found)
    return np.repeat(np.array(anchors, np.int64), [len(s) for s in scores]), np.concatenate(scores), np.concatenate(ids)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score clearly less.

    A score is the inner product with the anchor after each component x has
    become floor(scale * x); higher scores come first, ties by smaller id. An
    anchor's positives are its first ``positives`` other rows of its label.
    For each of them the first ``negatives`` rows of other labels are returned
    that score between ``low`` and ``high`` percent of it: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    Rows without an id, label or vector, or with a null or non-finite
    component, take no part. Shorter vectors count as ending in zeros;
    components are held within 2^26 after scaling. A repeated row counts each
    time as positive or negative, but never as its own positive; a repeated
    anchor gives its rows each time. An empty table gives an empty result.
    """
    rows = usable(vectors, id_col, vector_col, label_col, scale)
    chosen = usable(vectors.where(is_anchor), id_col, vector_col, label_col, scale)
    count, width = chosen.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    groups = max(1, -(-count * width // GROUP_VALUES))
    spread = chosen.repartition(groups).select(F.monotonically_increasing_id().alias("anchor"), F.spark_partition_id().alias("group"), "id", "label", "vector")
    anchors, blocks = materialise(spread, "anchors"), materialise(blocks_of(rows, width), "blocks")

    def best_positives(own: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        names, own_ids, own_labels = (own.column(c).to_numpy() for c in ("anchor", "id", "label"))
        matrix = matrix_of(own.column("vector"), width)
        for label in np.unique(own_labels):
            begin, end = np.searchsorted(labels, (label, label + 1))  # blocks are ordered by label
            mine = np.flatnonzero(own_labels == label)
            if begin == end:
                continue
            for part in np.array_split(mine, -(-len(mine) // 256)):
                found = []
                for a, scores in zip(part, scores_of(matrix[part], vectors[begin:end])):
                    other = np.flatnonzero(ids[begin:end] != own_ids[a])
                    best = other[first_by_score(scores[other], ids[begin:end][other], positives)]
                    found.append((names[a], scores[best], ids[begin:end][best]))
                yield gathered_rows(found)

    near = candidates(blocks, anchors, groups, width, best_positives).repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "id")
    ranked = materialise(map_batches(near, lambda batches: first_of_each(batches, positives), "anchor long, score long, id long"), "positives")
    windows = ranked.groupBy("anchor").agg(F.array_sort(F.collect_set("score")).alias("windows"))

    def inside_windows(own: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        names, own_labels, opened = own.column("anchor").to_numpy(), own.column("label").to_numpy(), own.column("windows").to_pylist()
        matrix = matrix_of(own.column("vector"), width)
        for part in np.array_split(np.arange(len(names)), -(-len(names) // 256)):
            found = []
            for a, scores in zip(part, scores_of(matrix[part], vectors)):
                kept = [np.zeros(0, np.int64)]
                for positive in opened[a]:
                    within = np.flatnonzero((scores >= -(-low * positive // 100)) & (scores <= high * positive // 100) & (labels != own_labels[a]))
                    kept.append(within[first_by_score(scores[within], ids[within], negatives)])
                places = np.unique(np.concatenate(kept))
                found.append((names[a], scores[places], ids[places]))
            yield gathered_rows(found)

    below = candidates(blocks, anchors.join(windows, "anchor"), groups, width, inside_windows)
    scored = ranked.withColumn("negative", F.lit(False)).unionByName(below.withColumn("negative", F.lit(True)))
    ordered = scored.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    mined = map_batches(ordered, lambda batches: open_windows(batches, negatives, low, high), "anchor long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return mined.join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def first_of_each(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The first ``count`` rows of each anchor; an anchor's rows come together."""
    anchor, seen = None, 0
    for batch in batches:
        kept = []
        for row, own in enumerate(batch.column("anchor").to_pylist()):
            anchor, seen = own, seen + 1 if own == anchor else 1
            if seen <= count:
                kept.append(row)
        yield batch.take(pa.array(kept, pa.int64()))


def open_windows(batches: Iterator[pa.RecordBatch], count: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Hand each negative to the windows it lies in; rows come by anchor, descending score, positives first, then id.

    Only the windows of one anchor are held: a positive opens one, and it is
    full after ``count`` negatives.
    """
    names = ["anchor", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    kinds = pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
    anchor, windows = None, []
    for batch in batches:
        out = []
        for own, score, row, negative in zip(*(batch.column(c).to_pylist() for c in ("anchor", "score", "id", "negative"))):
            if own != anchor:
                anchor, windows = own, []
            if not negative:
                windows.append([score, row, 0])
                continue
            for window in windows:
                if window[2] < count and low * window[0] <= 100 * score <= high * window[0]:
                    window[2] += 1
                    out.append((own, window[1], window[2], row, window[0], score))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names)
