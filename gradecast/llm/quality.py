"""Quality rules whose cut-offs follow each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradecast.llm.texts import free_name, map_batches, materialise, pick, slices

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
NOT_COUNTED = bytes([9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)])  # white space, and bytes that continue a code point

#: Rate, what it is a share of, and how much of it (symbols, lines, words, code points) a text may have beyond its group's limit: a few never decide.
RATES = {"symbol_rate": ("word_chars", 18), "line_repeat_rate": ("n_lines", 3), "word_repeat_rate": ("n_words", 6 * WINDOW), "word_length": ("n_words", 48), "capital_rate": ("word_chars", 18), "top_word_rate": ("n_words", 6)}
SIZES = "word_chars", "n_lines", "n_words"
REACH = 6.0
#: Largest spread of a group as a share of its 25 % point, where not 1: words are of similar length everywhere.
WIDEST = {"word_length": 0.1}
#: As many texts of its own weigh as much in a group's limit as all that is known of the wider group.
EQUAL_WEIGHT = 20
SKETCH = "sketch_"


def repeated_words(codes: np.ndarray, texts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Mark words inside a window that its text holds twice or more. ``codes``: word numbers; ``texts``: the text each word is in."""
    covered = np.zeros(len(codes) + 1, np.int64)
    if len(codes) < window:
        return covered[:-1] > 0
    starts = np.flatnonzero(texts[: len(codes) - window + 1] == texts[window - 1 :])
    key = texts[starts].astype(np.uint64)
    for i in range(window):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[starts + i].astype(np.uint64) + np.uint64(1)
    key ^= key >> np.uint64(32)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    np.add.at(covered, starts[twice], 1)
    np.add.at(covered, starts[twice] + window, -1)
    return np.cumsum(covered[:-1]) > 0


COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "top_word"


def counts_of(texts: list[bytes | None]) -> list[np.ndarray]:
    """``COUNTS`` of some texts."""
    rows, words = [], []
    for text in texts:
        text = text or b""
        own = text.split()  # bytes split at space and \x09-\x0D only
        lines = [line for line in text.split(b"\n") if line.strip()]
        chars = text.translate(None, NOT_COUNTED)
        rows.append([len(own), len(chars), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), len(lines), len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))])
        words += own
    n_words, chars, symbols, dup_lines, lines, capitals = np.array(rows, np.int64).T
    of = np.repeat(np.arange(len(rows)), n_words)
    encoded = pa.array(words, pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    repeats = np.bincount(of[repeated_words(codes, of)], minlength=len(rows))
    pairs, counts = np.unique(of * np.int64(len(encoded.dictionary) + 1) + codes, return_counts=True)
    top = np.zeros(len(rows), np.int64)
    np.maximum.at(top, pairs // (len(encoded.dictionary) + 1), counts)
    return [np.asarray(x, np.int64) for x in (n_words, chars, symbols, dup_lines, repeats, lines, capitals, top)]


def with_counts(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with the ``COUNTS`` of each text in a new column ``name``."""
    at = docs.columns.index(text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            found = pa.StructArray.from_arrays([pa.array(c) for c in counts_of(batch.column(at).cast(pa.binary()).to_pylist())], list(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    return map_batches(docs, count, T.StructType([*docs.schema.fields, T.StructField(name, T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))]))


def rated(counts: str) -> list[Column]:
    """The columns that a text is judged by, from its ``COUNTS``: these, whether the base rules fail it, and its rates."""
    of = lambda name: F.col(counts)[name]
    per = lambda part, whole: F.coalesce(F.try_divide(of(part).cast("double"), of(whole)), F.lit(0.0))
    parts = {"symbol_rate": "n_symbols", "line_repeat_rate": "n_dup_lines", "word_repeat_rate": "n_repeat_words", "word_length": "word_chars", "capital_rate": "n_capitals", "top_word_rate": "top_word"}
    return [*(of(c).alias(c) for c in COUNTS), *(per(parts[r], RATES[r][0]).alias(r) for r in RATES)]


def adaptive_limits(rated: DataFrame) -> DataFrame:
    """Upper limit of each rate per language and source.

    One pass sketches every (language, source); merging those sketches gives
    the language's and the whole corpus's without reading rows again. A limit
    is the 25 % point plus a multiple of its distance from the median, both of
    which stay where they are while less than half of a group is junk. Where
    junk moves the median, the distance still counts only up to the corpus's,
    or up to the ``WIDEST`` share of the 25 % point. The fewer texts a source
    has, the more its limit leans on its language's, and that on the corpus's.
    ``typical`` holds the corpus's median of each of ``SIZES``.
    """
    own = materialise(rated.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(F.col(c).cast("double")).alias(SKETCH + c) for c in (*RATES, *SIZES))), "sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(SKETCH + c).alias(SKETCH + c) for c in (*RATES, *SIZES))]

    def points(sketches: DataFrame, name: str) -> DataFrame:
        at = lambda column, q: F.kll_sketch_get_quantile_double(SKETCH + column, F.lit(q))
        found = [F.struct(at(r, 0.25).alias("low"), (at(r, 0.5) - at(r, 0.25)).alias("spread")).alias(r) for r in RATES]
        return sketches.select(*(c for c in ("lang", "source") if c in sketches.columns), F.struct("n", *found, *(at(c, 0.5).alias(c) for c in SIZES)).alias(name))

    def limit(rate: str) -> Column:
        spread = lambda group, usual: F.least(F.col(group)[rate]["spread"], F.greatest(usual, F.col(group)[rate]["low"] * WIDEST.get(rate, 1.0)))
        usual = spread("by_all", F.lit(0.0))
        of = lambda group: F.col(group)[rate]["low"] + (1 + REACH) * spread(group, usual)
        found = of("by_all")
        for group in ("by_lang", "by_source"):
            n = F.col(group)["n"]
            found = (n * of(group) + EQUAL_WEIGHT * found) / (n + EQUAL_WEIGHT)
        return found.alias(rate)

    of_lang = points(own.groupBy("lang").agg(*merged), "by_lang").withColumnRenamed("lang", "of_lang")
    of_all = points(own.agg(*merged), "by_all")
    found = points(own, "by_source").join(of_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(of_all))  # one row
    return found.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*map(limit, RATES)).alias("limit"), F.struct(*(F.col("by_all")[c].alias(c) for c in SIZES)).alias("typical"))


def base_fails(least_words: int, most_repeated: int) -> Column:
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def beyond(limits: DataFrame) -> Column:
    """The rates of a text that lie beyond its group's limit."""
    leeway = lambda whole, few: few / F.greatest(F.least(F.col(whole), limits["typical"][whole]), F.lit(1.0))
    return F.array_compact(F.array(*(F.when(F.col(r) > limits["limit"][r] + leeway(*RATES[r]), F.lit(r)) for r in RATES)))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Judge each text by fixed base rules and by limits that follow its language and source.

    ``base_failed``: under ``least_words`` words, or over ``most_repeated``
    percent of them inside windows of 8 words that the text repeats. Other
    texts are kept unless a rate (symbols, repeated lines, repeated words,
    word length, capitals, commonest word) is beyond its group's limit by more
    than a few occurrences in a text of the corpus's usual size, or in the text
    itself where that is shorter.

    A null text has no words and fails. Null languages and sources form
    groups of their own. Repeated rows are judged alike and count each time.
    An empty table gives an empty result.
    """
    plain = pick(docs, id_col, text_col, "lang", "source").select("doc_id", "text", F.col("lang").cast("string"), F.col("source").cast("string"))
    counted = with_counts(plain, "text", "counts").select("doc_id", "lang", "source", *rated("counts"))
    measured = materialise(counted.withColumn("base_failed", base_fails(least_words, most_repeated)), "measures")
    limits = adaptive_limits(measured.where("not base_failed"))
    same = measured["lang"].eqNullSafe(limits["of_lang"]) & measured["source"].eqNullSafe(limits["of_source"])
    judged = measured.join(limits, same, "left").withColumn("beyond", beyond(limits))
    kept = ~F.col("base_failed") & (F.size("beyond") == 0)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "beyond")


def keep_good(docs: DataFrame, text_col: str = "text", least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """``docs`` without the texts that ``quality_verdicts`` rejects.

    Texts are counted twice: once for the limits, and again as they are
    filtered by them, so that no text has to be written or shuffled.
    """
    counts = free_name(docs, "counts")
    group = F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source")
    narrow = docs.select(*group, F.col(text_col).alias("text"))
    sample = with_counts(narrow, "text", "counts").select("lang", "source", *rated("counts"))
    limits = materialise(adaptive_limits(sample.where(~base_fails(least_words, most_repeated))), "limits")  # a row for each language and source
    whole = with_counts(docs, text_col, counts).select(F.struct(*docs.columns).alias("given"), *group, *rated(counts))
    same = whole["lang"].eqNullSafe(limits["of_lang"]) & whole["source"].eqNullSafe(limits["of_source"])
    judged = whole.where(~base_fails(least_words, most_repeated)).join(limits, same)
    return judged.where(F.size(beyond(limits)) == 0).select("given.*")
