"""Licence scans against a plain search of word lists, and made-up files with licences in and around them."""

import random
import re

from gradecast.llm import licences

KINDS = "doc_id long, text string, labels string, word int"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def base(text: str | None) -> tuple:
    """n_words, n_base, first and last place, base labels."""
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_licence_scan(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice("software file the of river licensed under version by public license 2 été cc rights all".split()) for _ in range(n))
    mit = licences.PASSAGES[2].text
    texts = [
        (prose(80) + ".\nLicensed under the Apache License, Version 2.0.\n" + prose(9), "apache-2.0"),
        (prose(9) + "\n/* " + mit.replace(" ", "\n * ") + " */ int main()", "mit"),
        ("Released under the MIT licence", ""),
        ("licensed under CC BY-NC 4.0 and, elsewhere, released under the MIT License", "cc-by,cc-by-nc,mit"),
        ("This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "gpl,gpl-2.0"),
        ("All rights reserved. all RIGHTS-reserved", "reserved"),
        ("cc by cc by cc by", "cc-by"),
        (mit[: len(mit) // 3], ""),
        (prose(3000), None), ("", ""), (None, ""), ("\x00-/", ""), ("ÉTÉ K", ""),
    ]
    rows = [(i, t, "x", 1) for i, (t, _) in enumerate(texts)] + [(0, texts[0][0], "x", 1), (None, texts[1][0], "x", 1)]
    got = licences.licence_scan(spark.createDataFrame(rows, KINDS).repartition(3)).collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in got) == sorted((i is not None, i or 0) for i, *_ in rows)
    for r in got:
        text, labels = texts[1 if r.doc_id is None else r.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(text), text
        assert 0 <= r.score <= 1
        assert labels is None or r.labels == labels, (text, r)


def test_no_rows(spark):
    assert licences.licence_scan(spark.createDataFrame([], KINDS)).collect() == []
