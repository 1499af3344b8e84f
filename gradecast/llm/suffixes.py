"""Removing byte strings that occur more than once, by merging sorted suffixes.

Only suffixes that begin at recurring anchors are sorted. Each slice of the
input sorts its own and sends them as front-coded runs: per suffix the length
it shares with the one before, and the rest. Runs meet in a loser tree that
knows what each head shares with the last suffix it gave out: a head that
shares more comes first, and only equal lengths need a look at further bytes.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.llm.recurrence import MIX, covered, id_of, least_of_some, marked, repeated_spans
from gradecast.llm.texts import map_batches, slices

WINDOW = 200
ANCHOR = 16
BUCKET_BYTES = 8 << 20  # of input for each bucket of suffixes: what a task merges at once stays the same as tables grow
HASHED_AT_ONCE = 256  # surroundings
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def blocks(texts: list[bytes], size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Number of the first text, and texts of about ``size`` bytes together."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield first, texts[first : i + 1]
            first, held = i + 1, 0
    yield first, texts[first:]


def gram_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of runs of ``ANCHOR`` bytes, given as two numbers each."""
    grams = first * MIX
    grams = (grams ^ (grams >> np.uint64(31)) ^ second) * MIX
    return grams ^ (grams >> np.uint64(32))


def surroundings(text: bytes, anchors: list[int], window: int) -> Iterator[tuple[int, int, int]]:
    """Each anchor with the text around it (begin, anchor, until) that only it has to settle.

    Equal windows have the same least anchor, so an anchor answers for the
    windows in which no other is less: its text ends where a lesser one comes in.
    """
    at = np.sort(np.array(anchors, np.int64))
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    values = gram_hashes(eight[at], eight[at + 8])
    begin, until = np.maximum(at - window + ANCHOR, 0), np.minimum(at + window, len(text))
    for apart in range(1, len(at)):  # each anchor and the next, then the next but one, and so on
        (a, b), (x, y) = (at[:-apart], at[apart:]), (values[:-apart], values[apart:])
        before, after = a >= begin[apart:], b + ANCHOR <= until[:-apart]
        if not (before.any() or after.any()):
            break
        begin[apart:] = np.where(before & (x < y), a + 1, begin[apart:])
        until[:-apart] = np.where(after & (y < x), b + ANCHOR - 1, until[:-apart])
    wide = until - begin >= window
    yield from zip(begin[wide].tolist(), at[wide].tolist(), until[wide].tolist())


def byte_anchors(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of ``ANCHOR`` bytes, at least one in every ``window`` bytes of a text."""
    found = []
    for first, block in blocks(texts):
        joined = b"".join(block)
        if len(joined) < window:
            continue
        ends = np.cumsum(np.fromiter(map(len, block), np.int64, len(block)))
        eight = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
        grams = gram_hashes(eight[:-8], eight[8:])
        at = least_of_some(grams, window - ANCHOR + 1)
        text = np.searchsorted(ends, at, "right")
        inside = at + ANCHOR <= ends[text]
        text, at = text[inside], at[inside]
        found.append((text + first, at - np.concatenate(([0], ends[:-1]))[text], grams[at]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


@dataclass(slots=True)
class Suffix:
    """Text from an anchor on, the text before it backwards, and where the anchor is."""

    right: bytes
    left: bytes
    place: int
    mark: int
    at: int


def front_coded(suffixes: list[Suffix]) -> bytes:
    """A sorted run, compressed: what each suffix shares with the one before, and the rest."""
    out, before = [], b""
    for s in sorted(suffixes, key=lambda s: s.right):
        same = shared_length(before, s.right)
        out.append((same, s.right[same:], s.left, s.place, s.mark, s.at))
        before = s.right
    run = pickle.dumps(out)
    return len(run).to_bytes(8, "little") + pa.compress(run, "zstd", asbytes=True)


def read_run(run: bytes) -> Iterator[tuple[int, Suffix]]:
    before = b""
    for same, rest, *others in pickle.loads(pa.decompress(run[8:], int.from_bytes(run[:8], "little"), "zstd")):
        before = before[:same] + rest
        yield same, Suffix(before, *others)


def merge_runs(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """Merge sorted runs of (length shared with the one before, suffix) into one such run."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    runs = runs + [iter(())] * (size - len(runs))
    heads = [next(r, None) for r in runs]
    shared = [0] * size  # with the last suffix given out

    def beats(a: int, b: int) -> bool:
        """Whether the head of run ``a`` comes first; notes what the later one shares with the earlier."""
        if heads[a] is None or heads[b] is None:
            return heads[a] is not None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        x, y = heads[a][1].right, heads[b][1].right
        same = shared_length(x, y, shared[a])
        first = x[same : same + 1] <= y[same : same + 1]
        shared[b if first else a] = same
        return first

    losers = [0] * size

    def play(node: int) -> int:
        if node >= size:
            return node - size
        a, b = play(2 * node), play(2 * node + 1)
        won = beats(a, b)
        losers[node] = b if won else a
        return a if won else b

    winner = play(1)
    while heads[winner] is not None:
        yield shared[winner], heads[winner][1]
        heads[winner] = next(runs[winner], None)
        shared[winner] = heads[winner][0] if heads[winner] else 0
        node = (winner + size) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


@cache
def powers(count: int) -> np.ndarray:
    out = np.full(count, MIX)
    out[0] = 1
    return np.multiply.accumulate(out)


def window_hashes(texts: list[bytes], window: int) -> np.ndarray:
    """Hash of each run of ``window`` bytes, text after text; texts are one to two windows long."""
    power = powers(2 * window)
    codes = BYTE_CODES[np.frombuffer(b"".join(t.ljust(2 * window) for t in texts), np.uint8)].reshape(-1, 2 * window)
    sums = np.zeros((len(texts), 2 * window + 1), np.uint64)
    np.cumsum(codes * power, axis=1, out=sums[:, 1:])
    hashes = (sums[:, window:] - sums[:, :-window]) * power[::-1][: window + 1]
    inside = np.arange(window, 2 * window + 1) <= np.array([len(t) for t in texts])[:, None]
    hashes = hashes[inside]
    return hashes ^ (hashes >> np.uint64(29))


def settled_spans(group: list[tuple[int, Suffix]], window: int, unsettled: list[Suffix]) -> Iterator[tuple[int, int, int, int]]:
    """Spans that neighbours settle within a sorted group of suffixes that begin alike.

    These are suffixes whose whole surroundings a neighbour shares. If others
    are left, the group's different surroundings go to ``unsettled``.
    """
    if len(group) < 2:
        return
    settled = [False] * len(group)
    for i in range(1, len(group)):
        right, (a, b) = group[i][0], (group[i - 1][1], group[i][1])
        left = shared_length(a.left, b.left)
        for k, s in ((i - 1, a), (i, b)):
            settled[k] |= left == len(s.left) and right == len(s.right)
        if len(group) == 2 and left + right >= window:
            yield from ((s.place, s.mark, s.at - left, s.at + right) for s in (a, b))
            return
    for done, (_, s) in zip(settled, group):
        if done and len(s.left) + len(s.right) >= window:
            yield s.place, s.mark, s.at - len(s.left), s.at + len(s.right)
    if all(settled):
        return
    for i, (_, s) in enumerate(group):
        same_as_last = i and settled[i] and group[i - 1][1].right == s.right and group[i - 1][1].left == s.left
        if len(s.left) + len(s.right) >= window and not same_as_last:
            unsettled.append(s)


def compared_spans(members: list[Suffix], window: int) -> Iterator[tuple[int, int, int, int]]:
    """Spans of windows that occur more than once in the surroundings of ``members``, compared by hash."""
    if not members:
        return
    numbers: dict[tuple[int, int], int] = {}
    starts = np.array([(numbers.setdefault((s.place, s.mark), len(numbers)) << 40) + s.at - len(s.left) for s in members])
    parts = (members[i : i + HASHED_AT_ONCE] for i in range(0, len(members), HASHED_AT_ONCE))
    key = np.concatenate([window_hashes([s.left[::-1] + s.right for s in part], window) for part in parts])
    # surroundings of one text overlap: a window repeats only if it starts at two places
    sizes = np.array([len(s.left) + len(s.right) - window + 1 for s in members])
    owner = np.repeat(np.arange(len(members), dtype=np.int32), sizes)
    offset = np.arange(len(owner), dtype=np.int64) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    start = starts[owner] + offset
    order = np.argsort(key)
    first = np.flatnonzero(np.concatenate(([True], key[order][1:] != key[order][:-1])))
    differs = np.minimum.reduceat(start[order], first) != np.maximum.reduceat(start[order], first)
    twice = np.sort(order[np.repeat(differs, np.diff(np.append(first, len(order))))])
    if not len(twice):
        return
    found, first = np.unique(owner[twice], return_index=True)
    last = np.append(first[1:], len(twice)) - 1
    for k, low, high in zip(found.tolist(), offset[twice[first]].tolist(), offset[twice[last]].tolist()):
        s = members[k]
        begin = s.at - len(s.left)
        yield s.place, s.mark, begin + low, begin + high + window


KINDS = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())


def _surroundings(window: int, buckets: int):
    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=8 << 20):
            seen, runs, settled = {}, {}, {}

            def settle(place: int, mark: int, begin: int, until: int) -> None:
                spans = settled.setdefault((place, mark), [])
                if spans and spans[-1][0] <= begin <= spans[-1][1]:  # periodic text settles at every step: its spans travel as one
                    spans[-1][1] = max(until, spans[-1][1])
                else:
                    spans.append([begin, until])

            for place, mark, text, anchors in zip(*(batch.column(c).to_pylist() for c in ("place", "mark", "text", "anchors"))):
                for begin, at, until in surroundings(text, anchors, window):
                    key = at - begin, text[begin:until]
                    other = seen.get(key)
                    if other is None:
                        seen[key] = place, mark, begin, until
                        bucket = xxhash.xxh64_intdigest(text[at : at + ANCHOR]) % buckets
                        runs.setdefault(bucket, []).append(Suffix(text[at:until], text[begin:at][::-1], place, mark, at))
                    else:  # the whole surroundings repeat within this slice
                        settle(place, mark, begin, until)
                        if other:
                            settle(*other)
                            seen[key] = ()
            rows = [(mark, place, mark, *span, None) for (place, mark), spans in settled.items() for span in spans]
            rows += [(bucket, 0, 0, 0, 0, front_coded(run)) for bucket, run in runs.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), KINDS)], ["slot", "place", "mark", "begin", "until", "body"])

    return surround


def _matcher(window: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(runs: list[bytes]) -> Iterator[tuple]:
            group: list[tuple[int, Suffix]] = []
            unsettled: list[Suffix] = []
            for same, suffix in merge_runs([read_run(r) for r in runs]):
                if same < ANCHOR:
                    yield from settled_spans(group, window, unsettled)
                    group = []
                    if len(unsettled) >= HASHED_AT_ONCE:  # most groups are small: many are compared together
                        yield from compared_spans(unsettled, window)
                        unsettled = []
                group.append((same, suffix))
            yield from settled_spans(group, window, unsettled)
            yield from compared_spans(unsettled, window)

        def table(spans: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*spans), KINDS[1:5])], ["place", "mark", "begin", "until"])

        runs, last = [], None
        for batch in batches:
            settled = []
            for slot, place, mark, begin, until, body in zip(*(c.to_pylist() for c in batch.columns)):
                if body is None:
                    settled.append((place, mark, begin, until))
                    continue
                if slot != last and runs:
                    settled += merged(runs)
                    runs = []
                runs.append(body)
                last = slot
            if settled:
                yield table(settled)
        if runs and (spans := list(merged(runs))):
            yield table(spans)

    return match


def repeated_strings(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte inside a string of ``window`` bytes that also starts anywhere else in the table.

    Texts count as UTF-8 bytes; no string crosses texts, and all are judged on
    the input. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept_sha256 and kept (the remaining bytes) for every row.

    A null text is empty. A repeated row repeats its text. Texts shorter than
    the window stay whole. An empty table gives an empty result.
    """
    texts = marked(docs, id_col, text_col)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(size // BUCKET_BYTES, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spans = repeated_spans(texts, lambda t: byte_anchors(t, window), False, _surroundings(window, buckets), _matcher(window))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                runs, kept, at = covered(found), [], 0
                for begin, until in runs:
                    kept.append(text[at:begin])
                    at = until
                left = b"".join(kept) + text[at:]
                rows.append((len(text), len(text) - len(left), len(runs), hashlib.sha256(left).hexdigest(), left))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    joined = texts.join(spans, ["place", "mark"], "left").select(id_of(F.col("place")), "text", "spans")
    return map_batches(joined, remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
