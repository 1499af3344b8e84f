"""Removing passages that an earlier document holds, located by phrase automata."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.llm.recurrence import SHORT, covered, id_of, identity, marked, mixed, repeated_spans
from gradecast.llm.texts import map_batches, slices

WINDOW = 13
ANCHOR = 5
SHARD = 20_000
KEPT_BODIES = 100_000
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class WordWindows:
    """The words of some texts, and for each ``window`` of them the run of ``ANCHOR`` words whose hash is least."""

    def __init__(self, texts: list[bytes], window: int):
        split = [t.split() for t in texts]  # bytes split at space and \x09-\x0D only
        self.words = [w for own in split for w in own]
        counts = np.array([len(w) for w in split], np.int64)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.begins = np.cumsum(counts) - counts
        if len(self.words) < window:
            self.starts = self.least = np.zeros(0, np.int64)
            self.grams = np.zeros(0, np.uint64)
            return
        coded = pa.array(self.words, pa.binary()).dictionary_encode()
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
        self.grams = mixed(hashes[coded.indices.to_numpy()], ANCHOR)
        width = window - ANCHOR + 1
        least = np.lib.stride_tricks.sliding_window_view(self.grams, width).argmin(axis=1) + np.arange(len(self.grams) - width + 1)
        self.starts = np.flatnonzero(self.text[: len(least)] == self.text[window - 1 :])
        self.least = least[self.starts]


def word_anchors(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of ``ANCHOR`` words, at least one in every ``window`` words of a text."""
    found = WordWindows(texts, window)
    at = np.unique(found.least)
    return found.text[at], at - found.begins[found.text[at]], found.grams[at]


def _surroundings(window: int):
    """For each recurring anchor the words of all windows that picked it."""

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in slices(batches, size=2 << 20):
            if len(seen) > KEPT_BODIES:
                seen.clear()
            found = WordWindows(batch.column("text").to_pylist(), window)
            if not len(found.starts):
                continue
            anchors = batch.column("anchors")
            recurs = np.zeros(len(found.words), bool)
            recurs[anchors.flatten().to_numpy() + np.repeat(found.begins, anchors.value_lengths().to_numpy())] = True
            near = recurs[found.least]
            starts, least = found.starts[near], found.least[near]
            first = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)))) if len(starts) else np.zeros(0, np.int64)
            begin, until, slot = starts[first], starts[np.append(first[1:], len(starts)) - 1] + window if len(starts) else first, found.grams[least[first]] & SHORT
            joined = b" ".join(found.words)
            edges = np.concatenate(([0], np.cumsum(np.fromiter(map(len, found.words), np.int64, len(found.words)) + 1)))
            text = found.text[begin]
            place, mark = (batch.column(c).to_numpy()[text] for c in ("place", "mark"))
            order = np.argsort(place, kind="stable")
            bodies = [None] * len(begin)
            for i, at, to, own in zip(order.tolist(), edges[begin[order]].tolist(), (edges[until[order]] - 1).tolist(), place[order].tolist()):
                body = joined[at:to]
                if seen.setdefault(body, own) >= own:  # else an earlier document of this task has it all
                    bodies[i], seen[body] = body, own
            shift = found.begins[text]
            settled = np.array([b is None for b in bodies], bool)
            rows = [(slot[~settled].astype(np.int64), place[~settled], mark[~settled], (begin - shift)[~settled], (until - shift)[~settled])]
            own = np.flatnonzero(settled)
            if len(own):  # neighbouring settled spans travel as one, each text's to a slot of its own
                first = np.flatnonzero(np.concatenate(([True], (text[own][1:] != text[own][:-1]) | (begin[own][1:] > until[own][:-1]))))
                low, high = own[first], own[np.append(first[1:], len(own)) - 1]
                rows.append(((place[low] ^ mark[low]), place[low], mark[low], (begin - shift)[low], (until - shift)[high]))
            columns = [pa.array(np.concatenate(c).astype(t)) for c, t in zip(zip(*rows), (np.int64, np.int64, np.int64, np.int32, np.int32))]
            sent = [b for b in bodies if b is not None]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sent + [None] * (len(columns[0]) - len(sent)), pa.binary())], ["slot", "place", "mark", "begin", "until", "body"])

    return surround


def locate(rows: list[tuple], window: int) -> Iterator[tuple[int, int, int, int]]:
    """Spans of ``rows`` (place, mark, begin, until, body) whose phrase also lies in a row with a smaller place.

    Equal bodies belong to the least place that has them. Among the others,
    phrases of ``window`` words that two places hold are confirmed; an
    automaton of them then reads every body and reports each occurrence.
    """
    earliest: dict[bytes, int] = {}
    for place, _, _, _, body in rows:
        earliest[body] = min(place, earliest.get(body, place))
    first: dict[str, int] = {}
    shared: set[str] = set()
    for body, place in earliest.items():
        words = body.decode("latin-1").split(" ")  # one character a byte: the automaton reads text
        for i in range(len(words) - window + 1):
            phrase = " ".join(words[i : i + window])
            known = first.setdefault(phrase, place)
            if known != place:
                shared.add(phrase)
                first[phrase] = min(known, place)
    automaton = ahocorasick.Automaton()
    for phrase in shared:
        automaton.add_word(f" {phrase} ", (first[phrase], len(phrase) + 2))
    if shared:
        automaton.make_automaton()
    for place, mark, begin, until, body in rows:
        if earliest[body] < place:
            yield place, mark, begin, until
        elif shared:
            text, counted, word = f" {body.decode('latin-1')} ", 0, begin
            for end, (before, length) in automaton.iter(text):
                if before < place:
                    word += text.count(" ", counted, end + 1 - length)
                    counted = end + 1 - length
                    yield place, mark, word, word + window


def _matcher(window: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(spans: Iterable[tuple]) -> pa.RecordBatch:
            joined: list[list[int]] = []
            for place, mark, begin, until in spans:
                if joined and joined[-1][:2] == [place, mark] and joined[-1][2] <= begin <= joined[-1][3]:
                    joined[-1][3] = max(until, joined[-1][3])
                else:
                    joined.append([place, mark, begin, until])
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in joined], t) for i, t in enumerate(kinds)], ["place", "mark", "begin", "until"])

        held, last = [], None
        for batch in batches:
            settled = []
            for slot, place, mark, begin, until, body in zip(*(c.to_pylist() for c in batch.columns)):
                if body is None:
                    settled.append((place, mark, begin, until))
                    continue
                if len(held) >= SHARD and slot != last:
                    settled += locate(held, window)
                    held = []
                held.append((place, mark, begin, until, body))
                last = slot
            if settled:
                yield table(settled)
        if held:
            yield table(locate(held, window))

    return match


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words in ``spans``, white space between the others as it was."""
    if not spans:
        return text
    begins = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for begin, until in spans:
        kept.append(text[at : begins[begin]])
        at = begins[until]
    return b"".join(kept) + text[at:]


def passage_spans(texts: DataFrame, window: int) -> DataFrame:
    """Spans of words to remove from each text, as arrays by (place, mark)."""
    return repeated_spans(texts, lambda t: word_anchors(t, window), True, _surroundings(window), _matcher(window))


def repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word inside ``window`` consecutive words that also start in a document with a smaller id.

    Returns doc_id, n_words, n_removed and kept_sha256 (kept words joined by
    one space) for every row. All windows are judged on the input.

    A null text has no words. Rows repeating an id never count as earlier
    than each other; a null id counts as later than all others. Texts shorter
    than the window stay whole. An empty table gives an empty result.
    """
    texts = marked(docs, id_col, text_col)
    spans = passage_spans(texts, window)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words, runs = text.split(), covered(found)
                kept, at = [], 0
                for begin, until in runs:
                    kept += words[at:begin]
                    at = until
                kept += words[at:]
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))], names)

    names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    joined = texts.join(spans, ["place", "mark"], "left").select(id_of(F.col("place")), "text", "spans")
    return map_batches(joined, remove, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text, and any other columns) with repeated passages cut out of ``text``.

    ``n_chars``, where there is such a column, follows the new text. Documents
    of which nothing is left go; all others stay, in the columns they had.
    """
    spans = passage_spans(marked(docs, "doc_id", "text"), window).select(F.col("place").alias("_place"), F.col("mark").alias("_mark"), F.col("spans").alias("_spans"))
    place, mark = identity(docs["doc_id"], docs["text"])
    found = docs.join(spans, (place == spans["_place"]) & (mark == spans["_mark"]), "left").drop("_place", "_mark")
    at = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("_spans").to_pylist()):
                if spans:
                    texts[i] = without_words(texts[i].encode(), covered(spans)).decode()
            left = pa.array([not spans or bool(texts[i].strip()) for i, spans in enumerate(batch.column("_spans").to_pylist())])
            yield batch.drop_columns(["_spans"]).set_column(at, batch.schema.field("text"), pa.array(texts, batch.schema.field("text").type)).filter(left)

    out = map_batches(found, cut, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
