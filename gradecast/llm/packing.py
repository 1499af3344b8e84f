"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gradecast.llm.bpe import byte_symbols
from gradecast.llm.texts import map_batches, pick, slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SENTENCE_ENDS = (b".", b"!", b"?", b"\n")
LONG_GAP = 96

#: What a cut costs, in tokens of padding: at a document's end, at a sentence's end, inside a long sentence.
DOCUMENT_CUT, SENTENCE_CUT, INNER_CUT = 0, 4, 48

_ENCODERS: dict[int, tuple[tiktoken.Encoding, np.ndarray]] = {}


def byte_encoder(definition: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Encoder for a byte-level vocabulary file, and for each id whether its text ends a sentence."""
    key = hash(definition)
    if key not in _ENCODERS:
        spec = json.loads(definition)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = {c: b for b, c in byte_symbols().items()}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        ends = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
        ends[[i for token, i in ranks.items() if token.rstrip(b" ").endswith(SENTENCE_ENDS)]] = True
        _ENCODERS[key] = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), ends
    return _ENCODERS[key]


def choose_cuts(places: list[int], costs: list[int], window: int) -> list[int]:
    """Cuts among ``places`` that split tokens 0 to ``places[-1]`` into runs of at most ``window``.

    Minimises padding plus the cost of each cut. The cost of a run is linear
    in its start, so a queue that keeps only starts better than all later ones
    gives the best start of each run at once.
    """
    best = [0] * len(places)
    start_of = [0] * len(places)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])  # value of a start, its place, its number
    for j in range(1, len(places)):
        place = places[j]
        while queue[0][1] < place - window:
            queue.popleft()
        value, _, i = queue[0]
        value += window - place + costs[j]
        best[j], start_of[j] = value, i
        value += place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = start_of[j]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[list[int], list[int]]:
    """Places where a sequence may end, and the cost of each; none is over ``LONG_GAP`` tokens from the next."""
    cost = np.zeros(len(ids) + 1, np.int64) - 1
    cost[1:][sentence_end[ids]] = SENTENCE_CUT
    cost[doc_ends] = DOCUMENT_CUT
    cost[0] = 0
    known = np.flatnonzero(cost >= 0)
    for at in np.flatnonzero(np.diff(known) > LONG_GAP):
        cost[known[at] + LONG_GAP : known[at + 1] : LONG_GAP] = INNER_CUT
    places = np.flatnonzero(cost >= 0)
    return places.tolist(), cost[places].tolist()


def pack_documents(docs: DataFrame, definition: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and pack them, in order, into sequences of at most ``window`` tokens.

    ``definition`` is the text of a byte-level tokenizer's JSON file; each
    document ends with ``end_id``. Cuts fall at document or sentence ends, or
    inside very long sentences, so that padding plus cut costs are least.
    Every token lies in exactly one piece. Returns per piece: doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset, and the ids if
    ``with_ids``.

    Each task packs the documents of its partition as it reads them and holds
    a few megabytes at a time; the last sequence of a step goes on into the
    next. What is left at a partition's end is cut at powers of two, lengths
    that need no padding. A null text is a document of one token. Repeated
    rows and null ids are packed as they come; an empty table gives no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file, fixed in size

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sentence_end = byte_encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 40
        rest: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, start, tokens of the document, ids not packed yet

        def pieces(cuts: list[int], held: list) -> Iterator[tuple]:
            nonlocal sequence, rest
            number, begin, at = 0, 0, 0  # of the sequence; its first token; tokens before the document
            for k, (doc, start, total, ids) in enumerate(held):
                done = 0
                while done < len(ids):
                    if number == len(cuts):
                        rest = [(doc, start + done, total, ids[done:]), *held[k + 1 :]]
                        return
                    size = min(len(ids) - done, cuts[number] - at - done)
                    part = ids[done : done + size]
                    row = (doc, start + done, size, zlib.crc32(part.tobytes()), total, sequence, at + done - begin)
                    yield (*row, part) if with_ids else row
                    done += size
                    if at + done == cuts[number]:
                        begin, number, sequence = cuts[number], number + 1, sequence + 1
                at += len(ids)
            rest = []

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in slices(batches):
            held = rest
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all").astype("<u4"), np.uint32(end_id))
                held.append((doc, 0, len(ids), ids))
            ends = np.cumsum([len(x[3]) for x in held])
            if rows := list(pieces(choose_cuts(*cut_places(np.concatenate([x[3] for x in held]), ends, sentence_end), window)[:-1], held)):
                yield table(rows)
        left = sum(len(x[3]) for x in rest)
        if left:
            powers = [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]
            if rows := list(pieces(np.cumsum(powers if left < window else [left]).tolist(), rest)):
                yield table(rows)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    types = [pa.int64()] * 7 + [pa.list_(pa.int64())] * with_ids
    kinds = ", ".join(f"{n} long" for n in names[:7]) + ", ids array<long>" * with_ids
    return map_batches(pick(docs, id_col, text_col), pack, kinds)
