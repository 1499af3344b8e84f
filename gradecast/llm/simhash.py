"""Near duplicates by SimHash fingerprints and a Gray-ordered hierarchical index.

Fingerprints that differ in at most ``bits`` places agree on all but ``bits``
of ``bits + 2`` equal blocks. The top nodes of the index are therefore the
masked patterns of two blocks: Spark gathers each node's fingerprints in one
task. There they are sorted by Gray rank, runs of them become lower nodes that
hold the bits all members share, and two nodes are only opened while their
shared bits differ in few enough places. A node with very many fingerprints
is split by two further blocks first, as often as it takes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.llm.components import components
from gradecast.llm.texts import drop_rows, map_batches, materialise, pick, slices, with_row_keys

FAN_OUT = 8
LARGE_NODE = 4096
ONE = np.uint64(1)


def fingerprint(hashes: np.ndarray) -> int:
    """Bits that are set in over half of the hashes."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(texts: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """64-bit fingerprint (as a signed long) of the word shingles of each whole text, beside its doc_id of any type; 0 without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in slices(batches):
            out = []
            for text in batch.column("text").to_pylist():
                words = (text or b"").lower().split()  # bytes: A-Z, and space and \x09-\x0D only
                joined = b" ".join(words)
                if len(words) > shingle:
                    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
                    starts = np.concatenate(([0], ends[:-shingle])).tolist()
                    pieces = [joined[a:b] for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())]
                    out.append(fingerprint(np.array([digest(p, seed) for p in pieces], np.uint64)))
                else:
                    out.append(digest(joined, seed) if words else 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(out, np.uint64).view(np.int64))], ["doc_id", "fp"])

    return map_batches(texts.select("doc_id", F.col("text").cast("binary")), sign, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, fp long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the order in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def near_pairs(codes: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct ``codes`` at most ``bits`` apart, in blocks of bounded size."""
    order = np.argsort(gray_rank(codes))
    levels = [(codes[order], np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN_OUT:
        pattern, mask = levels[-1]
        cuts = np.arange(0, len(pattern), FAN_OUT)
        ones, zeros = np.bitwise_and.reduceat(pattern & mask, cuts), np.bitwise_and.reduceat(~pattern & mask, cuts)
        levels.append((ones, ones | zeros))
    top = np.arange(len(levels[-1][0]))
    a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    work = [(len(levels) - 1, a[a <= b], b[a <= b])]
    steps = np.arange(FAN_OUT)
    while work:
        level, a, b = work.pop()
        pattern, mask = levels[level]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= bits
        a, b = a[near], b[near]
        if level == 0:
            apart = a != b
            yield order[a[apart]], order[b[apart]]
            continue
        size = len(levels[level - 1][0])
        for at in range(0, len(a), 1 << 15):
            low = (a[at : at + (1 << 15), None, None] * FAN_OUT + steps[:, None] + 0 * steps).ravel()
            high = (b[at : at + (1 << 15), None, None] * FAN_OUT + steps + 0 * steps[:, None]).ravel()
            inside = (low <= high) & (high < size)
            work.append((level - 1, low[inside], high[inside]))


def spanning_links(codes: np.ndarray, bits: int) -> np.ndarray:
    """For each code the place of one representative of its component, by links of at most ``bits``."""
    root = np.arange(len(codes))
    for a, b in near_pairs(codes, bits):
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            if not (apart := low != high).any():
                break
            np.minimum.at(root, high[apart], low[apart])
            while (root != root[root]).any():
                root = root[root]
    return root


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _masks(free: int, bits: int) -> list[int]:
    """Masks of two of ``bits + 2`` even blocks of the free bits; near codes agree under one of them."""
    places = [b for b in range(64) if free >> b & 1]
    cuts = [len(places) * i // (bits + 2) for i in range(bits + 3)]
    blocks = [sum(1 << b for b in places[lo:hi]) for lo, hi in zip(cuts, cuts[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def near_links(codes: DataFrame, bits: int = 2, large: int = LARGE_NODE) -> DataFrame:
    """Links (a, b) that join the distinct fingerprints ``fp`` into components by distances of at most ``bits``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(part: np.ndarray) -> pa.RecordBatch:
            root = spanning_links(part.view(np.uint64), bits)
            linked = root != np.arange(len(part))
            return pa.RecordBatch.from_arrays([pa.array(part[linked]), pa.array(part[root[linked]])], ["a", "b"])

        held: list[np.ndarray] = []
        node = None
        for batch in batches:
            mask, key, fp = (batch.column(c).to_numpy() for c in ("mask", "key", "fp"))
            if not len(fp):
                continue
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (mask[1:] != mask[:-1])) + 1
            for part, at in zip(np.split(fp, cuts), [0, *cuts]):
                if node != (mask[at], key[at]):
                    if held and sum(map(len, held)) > 1:
                        yield joined(np.concatenate(held))
                    held, node = [], (mask[at], key[at])
                held.append(part)
        if held and sum(map(len, held)) > 1:
            yield joined(np.concatenate(held))

    open_nodes = codes.select(F.lit(0).cast("long").alias("mask"), "fp")
    masks, links = [0], None
    while True:
        below = {m: [m | x for x in _masks(~m & (1 << 64) - 1, bits)] for m in masks}
        finer = F.create_map(*(F.lit(x) for m, under in below.items() for x in (_signed(m), ",".join(str(_signed(u)) for u in under))))
        nodes = open_nodes.select(F.explode(F.split(finer[F.col("mask")], ",")).alias("mask"), "fp")
        nodes = materialise(nodes.select(F.col("mask").cast("long"), "fp").withColumn("key", F.col("fp").bitwiseAND(F.col("mask"))), "nodes")
        masks = sorted({u for under in below.values() for u in under})
        sizes = nodes.groupBy("mask", "key").count()
        shared = materialise(sizes.where("count > 1"), "sizes")
        most = large if bin(masks[0]).count("1") < 56 else 1 << 8  # with 8 bits free a node holds no more codes than that
        crowded = shared.where(F.col("count") > most).select("mask", "key")
        fits = nodes.join(shared.where(F.col("count") <= most).select("mask", "key"), ["mask", "key"], "left_semi")
        found = map_batches(fits.repartition("mask", "key").sortWithinPartitions("mask", "key"), link, "a long, b long")
        links = found if links is None else links.union(found)
        if crowded.isEmpty():
            return links
        open_nodes = nodes.join(crowded, ["mask", "key"], "left_semi").select("mask", "fp")


def near_groups(texts: DataFrame, bits: int, shingle: int) -> DataFrame:
    """doc_id, fingerprint ``fp`` and the least doc_id of each text's component. ``texts`` has doc_id, of any type that can be ordered, and text."""
    signed = materialise(fingerprints(texts, shingle), "fingerprints")
    codes = materialise(signed.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "codes")
    roots = components(near_links(codes.select("fp"), bits))
    members = codes.join(roots, codes["fp"] == roots["node"], "left").select("fp", "least_id", F.coalesce("root", "fp").alias("root"))
    named = members.join(members.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("fp", "component_id")
    return signed.join(named, "fp")


def near_duplicates(docs: DataFrame, bits: int = 2, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and join texts into components by fingerprints at most ``bits`` apart.

    Returns doc_id, fingerprint (16 hex digits) and component_id (least id
    that can be reached, itself included). Equal fingerprints meet before any
    comparison, so large groups of copies count once.

    A null or blank text has fingerprint zero and is linked like any other.
    Repeated rows are returned as they come. Rows with a null id take part,
    but name a component only as null, when no member has an id. An empty
    table gives an empty result.
    """
    found = near_groups(pick(docs, id_col, text_col), bits, shingle)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, bits: int = 2, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text", row: Column | None = None) -> DataFrame:
    """``docs`` with one row of each component, that with the least id, also where ids are null or repeated.

    ``row`` is a key that tells rows apart (see ``with_row_keys``).
    """
    keyed, key = with_row_keys(docs, row)
    place = F.struct(F.col(id_col).isNull().alias("unknown"), F.col(id_col).cast("long").alias("id"), F.col(key).alias("row"))
    groups = near_groups(keyed.select(place.alias("doc_id"), F.col(text_col).cast("string").alias("text")), bits, shingle)
    return drop_rows(keyed, key, groups.where("doc_id != component_id").select("doc_id.row"))
