"""Finding licences in texts by a positional index of their rare words.

The words of all licence passages are few, so their document frequencies over
the corpus fit into a small table. A passage is looked up by its rarest words:
each of them in a text says where the passage would have to begin, and places
that several of them name are verified, word by word and by phrases that must
be there.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.llm.texts import map_batches, pick, slices

# Lower-cases A-Z and turns all else in ASCII but letters and digits into a space.
PLAIN = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


@dataclass(frozen=True)
class Passage:
    """Wording that shows a licence, and phrases without which it doesn't."""

    label: str
    text: str
    required: tuple[str, ...]


# Phrases that give a label wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices and opening passages of common licences, in their own words.
PASSAGES = (
    Passage("mit", "released under the MIT License", ("mit license",)),
    Passage("mit", "licensed under the MIT License", ("mit license",)),
    Passage(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Passage("apache-2.0", "licensed under the Apache License, Version 2.0", ("apache license", "2 0")),
    Passage("gpl-2.0", "licensed under the GNU General Public License, version 2", ("gnu general public license version 2",)),
    Passage("gpl-3.0", "licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    Passage(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation",
        ("free software", "gnu general public license"),
    ),
    Passage(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation",
        ("free software", "lesser general public license"),
    ),
    Passage("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation", ("affero general public license",)),
    Passage("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license", "2 0")),
    Passage(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms", "following conditions are met"),
    ),
    Passage(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted",),
    ),
    Passage("unlicense", "This is free and unencumbered software released into the public domain", ("released into the public domain",)),
    Passage("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc",)),
    Passage("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa",)),
    Passage("cc-by-nd", "licensed under CC BY-ND 4.0", ("cc by nd",)),
    Passage("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4 0",)),
)


def words_of(text: str | bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; A-Z lower-cased."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(PLAIN).split()


def places_of(phrase: bytes, joined: bytes) -> Iterator[int]:
    """Number of the first word of each place of ``phrase`` in words joined by, and lying between, single spaces."""
    at, word, counted = joined.find(b" %s " % phrase), 0, 0
    while at >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        yield word
        at = joined.find(b" %s " % phrase, at + 1)


def word_frequencies(docs: DataFrame, words: frozenset[bytes]) -> tuple[int, dict[bytes, int]]:
    """Number of texts, and of those that hold each of ``words``; each task sends one row a word at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in slices(batches):
            held[b""] += batch.num_rows
            for text in batch.column("text").to_pylist():
                held.update(words.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])

    totals = map_batches(docs.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r["word"]): r["n"] for r in totals.collect()}
    return found.pop(b"", 0), found


class PassageIndex:
    """Postings (passage, place) of the rarest words of each passage."""

    def __init__(self, passages: Sequence[Passage], texts: int, frequencies: dict[bytes, int], rare: int = 3, least: float = 0.7):
        self.passages, self.rare, self.least = passages, rare, least
        self.words = [words_of(p.text) for p in passages]
        self.required = [[b" ".join(words_of(r)) for r in p.required] for p in passages]
        self.weight = {w: math.log((texts + 1) / (frequencies.get(w, 0) + 0.5)) for own in self.words for w in own}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, own in enumerate(self.words):
            for word in sorted(set(own), key=lambda w: (-self.weight[w], w))[:rare]:
                for place, other in enumerate(own):
                    if other == word:
                        self.postings[word].append((number, place))

    def verify(self, words: list[bytes], number: int, begin: int) -> float:
        """Share of a passage's words, by weight, that stand where they should from ``begin`` on; 0 without its required phrases."""
        own = self.words[number]
        there = words[max(begin, 0) : begin + len(own)]
        joined = b" %s " % b" ".join(there)
        if not all(b" %s " % phrase in joined for phrase in self.required[number]):
            return 0.0
        found = sum(self.weight[w] for i, w in enumerate(own) if 0 <= begin + i < len(words) and words[begin + i] == w)
        return found / sum(self.weight[w] for w in own)

    def search(self, words: list[bytes], held: set[bytes]) -> dict[str, float]:
        """Labels of the passages in a text and how fully each is there. ``held``: the text's licence words."""
        rare = held & self.postings.keys()
        agreeing: Counter[tuple[int, int]] = Counter()
        if len(rare) > 1:
            for at, word in enumerate(words):
                if word in rare:
                    agreeing.update((number, at - place) for number, place in self.postings[word])
        labels: dict[str, float] = {}
        for (number, begin), votes in agreeing.items():
            if votes > 1:
                share = self.verify(words, number, begin)
                if share >= self.least:
                    label = self.passages[number].label
                    labels[label] = max(share, labels.get(label, 0.0))
        return labels


def licence_scan(docs: DataFrame, passages: Sequence[Passage] = PASSAGES, phrases: dict[str, str] = PHRASES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label each text with the licences that it names.

    Returns doc_id, n_words; n_base, first_word and last_word: the number of
    places where one of ``phrases`` stands, and the first and last of them;
    base_labels: labels of those phrases; labels: these and the labels of the
    ``passages`` found; score: how fully the best passage is there, 0 if none.

    A passage is found where two of its three rarest words (by the corpus's
    document frequencies) agree on its place, its required phrases stand, and
    seven tenths of its words, by weight, are where they should be.

    A null text has no words. Repeated rows are judged alike and count each
    time; null ids stay null. An empty table gives an empty result.
    """
    plain = pick(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    wanted = {b" ".join(words_of(p)): label for p, label in phrases.items()}
    known = frozenset(word for text in (*phrases, *(p.text for p in passages)) for word in words_of(text))
    index = PassageIndex(passages, *word_frequencies(plain, known))
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()
    needed = {phrase: frozenset(phrase.split()) for phrase in wanted}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                held = known.intersection(words)
                places: list[int] = []
                base = set()
                for phrase, own in needed.items():
                    if own <= held:
                        found = list(places_of(phrase, b" %s " % b" ".join(words)))
                        places += found
                        base |= {wanted[phrase]} if found else set()
                labels = index.search(words, held)
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels.keys())), min(1.0, max(labels.values(), default=0.0))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds[1:]))], names)

    return map_batches(plain, scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
