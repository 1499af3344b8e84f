"""Toxicity severity by cumulative-link ordinal regression on sparse text features."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.llm.texts import map_batches, pick, slices

BUCKETS = 1 << 18
STEMS = (4, 5, 6)
CACHED_WORDS = 300_000
LIKELY = 0.2
STRIP = b".,;:!?\"'()"


def word_features(word: bytes) -> list[int]:
    """Hashed features of one word: itself, and its first letters, which inflected forms share."""
    word = word.strip(STRIP).lower()
    stems = [word[:n] + b"*" for n in STEMS if len(word) > n]
    return [zlib.crc32(x) % BUCKETS for x in (word, *stems)]


@dataclass
class SeverityModel:
    """P(grade > k) = sigmoid(score - cuts[k]): one set of weights, one cut for each step between grades."""

    weights: np.ndarray
    cuts: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.cuts - scores[:, None], -40, 40)))


def fit_severity(texts: list[list[int]], grades: np.ndarray, rounds: int = 150, rate: float = 0.5, sparsity: float = 2e-3) -> SeverityModel:
    """Fit shared weights and ordered cuts by proximal gradient steps; ``texts`` holds each text's features.

    Every grade from 0 to the largest must occur. Weights that tell little become zero.
    """
    steps = int(grades.max())
    rows = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    names, columns = np.unique(np.concatenate([np.asarray(t, np.int64) for t in texts]), return_inverse=True)
    seen = np.bincount(columns)
    useful = (seen >= max(3, len(texts) // 400))[columns]
    rows, columns = rows[useful], columns[useful]
    passed = grades[:, None] > np.arange(steps)
    share = passed.mean(axis=0)
    weights, cuts, past, past_cuts = np.zeros(len(names)), -np.log(share / (1 - share)), np.full(len(names), 1e-8), np.full(steps, 1e-8)
    for _ in range(rounds):
        error = SeverityModel(weights, cuts).above(np.bincount(rows, weights[columns], len(texts))) - passed
        slope = np.bincount(columns, error.sum(axis=1)[rows], len(names)) / len(texts)
        past += slope**2
        pace = rate / np.sqrt(past)
        weights -= pace * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * sparsity, 0)
        slope = -error.mean(axis=0)
        past_cuts += slope**2
        cuts = np.maximum.accumulate(cuts - rate * slope / np.sqrt(past_cuts))
    full = np.zeros(BUCKETS)
    full[names] = weights
    return SeverityModel(full, cuts)


def graded(texts: list[list[int]], toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Severity grades from yes/no labels: 0 for clean texts, 1 to ``grades`` for toxic ones.

    Toxic texts are ordered by how many of their features are telling, that
    is, at least ten times as frequent in toxic as in clean texts, and cut
    into equal parts.
    """
    counts = [np.bincount(np.concatenate([[0], *(np.unique(np.asarray(t, np.int64)) for t, y in zip(texts, toxic) if y == side)]).astype(np.int64), minlength=BUCKETS) for side in (0, 1)]
    clean, bad = (c / max(1, n) for c, n in zip(counts, ((toxic == 0).sum(), (toxic == 1).sum())))
    telling = (counts[1] >= 5) & (bad > 10 * clean)
    hits = np.array([telling[t].sum() if len(t) else 0 for t in texts])
    out = np.zeros(len(texts), np.int64)
    own = np.flatnonzero(toxic == 1)
    out[own[np.argsort(hits[own], kind="stable")]] = 1 + np.arange(len(own)) * grades // max(1, len(own))
    return out


def text_features(text: bytes, known: dict[bytes, list[int]]) -> list[int]:
    """Features of the distinct words of a text."""
    out: list[int] = []
    for word in set(text.split()):
        found = known.get(word)
        if found is None:
            if len(known) >= CACHED_WORDS:
                known.clear()
            found = known[word] = word_features(word)
        out += found
    return out


def train_severity(docs: DataFrame, labels: DataFrame, most_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text") -> SeverityModel:
    """Fit on labelled texts (``toxic`` 0 or 1), at most ``most_rows`` of them, taken by a hash of the id.

    Texts are turned into features where they lie; only those of the bounded
    sample reach the caller. Null labels are left out.
    """
    sample = labels.where("toxic is not null").select(F.col("doc_id").alias("of"), F.col("toxic").cast("int")).orderBy(F.xxhash64("of"), "of").limit(most_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [text_features(t or b"", {}) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "features"])

    texts = pick(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    rows = map_batches(texts.join(F.broadcast(sample), F.col("doc_id") == F.col("of")).select("toxic", "text"), features, "toxic int, features array<int>").toArrow()
    toxic, found = np.array(rows["toxic"].to_pylist(), np.int64), rows["features"].to_pylist()
    if not {0, 1} <= set(toxic.tolist()):
        return SeverityModel(np.zeros(BUCKETS), np.full(1, 40.0))
    return fit_severity(found, graded(found, toxic))


def severity(docs: DataFrame, model: SeverityModel, likely: float = LIKELY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected severity of each whole text.

    Returns doc_id, severity (expected grade, 0 to the number of cuts), grade
    (nearest whole grade) and toxic (above grade 0 with a probability over
    ``likely``; sparse weights are shrunk, so that is below one half). A
    null or blank text has only the model's base rate. Repeated rows and null
    ids are returned as they come.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed number of weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known = shared.value.weights, {}
        for batch in slices(batches):
            scores = []
            for text in batch.column("text").to_pylist():
                total = 0.0
                for word in set((text or b"").split()):
                    value = known.get(word)
                    if value is None:
                        if len(known) >= CACHED_WORDS:
                            known.clear()
                        value = known[word] = float(weights[word_features(word)].sum())
                    total += value
                scores.append(total)
            above = shared.value.above(np.array(scores))
            expected = above.sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(expected), pa.array(np.rint(expected).astype(np.int64)), pa.array(above[:, 0] > likely)], ["doc_id", "severity", "grade", "toxic"])

    plain = pick(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    return map_batches(plain, score, "doc_id long, severity double, grade long, toxic boolean")
