"""Periodic runs against a search of every period at every word."""

import hashlib
import random

import pytest

from gradecast.llm import runs

KINDS = "doc_id long, text string, runs string, mark int"


def brute(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run."""
    out = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[at : end + period]
            if len(stretch) >= max(6, 4 * period) and not any(stretch[d:] == stretch[:-d] for d in range(1, period)):
                out.append((at, period, len(stretch)))
            at = end + 1
    return sorted(out)


def collapsed(words: list[str], found: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, period, length in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts() -> list[str | None]:
    """Made-up texts of few words, with phrases that follow each other up to nine times, nested and cut off."""
    rng = random.Random(11)

    def text(size: int) -> str:
        words: list[str] = []
        while len(words) < size:
            phrase = rng.choices("abc", k=rng.choice([1, 2, 3, 5, 17, 40]))
            words += (phrase * 10)[: rng.randint(1, 9 * len(phrase))] if rng.random() < 0.6 else rng.choices("ab", k=rng.randint(1, 9))
        return rng.choice([" ", "\n", " \t"]).join(words)

    nested = " ".join((["x"] * 7 + ["y"]) * 5)
    return [text(rng.choice([4, 40, 300, 900])) for _ in range(60)] + [nested, "été " * 3000, "a a a a a", "a a a a a a", "", None, " \n", "one", "\x1c \x1c " * 4]


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, "x", 1) for i, t in enumerate(texts())]
    return made + [made[3], (None, made[5][1], "x", 1), (None, None, "x", 1), (7, made[60][1], "x", 1)]


def test_periodic_runs(spark, rows):
    docs = spark.createDataFrame(rows, KINDS).repartition(3)
    found = runs.periodic_runs(docs).cache()
    got = sorted((r.doc_id is not None, r.doc_id or 0, r.collapsed, [(x.start, x.period, x.length) for x in r.runs]) for r in found.collect())
    split = [(i, [w for w in (t or "").replace("\n", " ").replace("\t", " ").split(" ") if w]) for i, t, *_ in rows]
    assert got == sorted((i is not None, i or 0, collapsed(w, brute(w)), brute(w)) for i, w in split)

    by_id = {r.doc_id: r for r in runs.run_digests(found).where("doc_id > 59").collect()}
    line = by_id[60]
    assert (line.n_runs, line.start, line.length, line.period, line.exponent_milli) == (6, 0, 40, 8, 5000)
    assert line.collapsed_sha256 == hashlib.sha256(b"x y").hexdigest()
    assert by_id[61].runs_sha256 == hashlib.sha256(b"0,3000,1\n").hexdigest()
    assert (by_id[62].n_runs, by_id[62].start, by_id[65].runs_sha256) == (0, None, hashlib.sha256(b"").hexdigest())


def test_no_rows(spark):
    assert runs.run_digests(runs.periodic_runs(spark.createDataFrame([], KINDS))).collect() == []


def test_long_text(spark):
    """One phrase of 20,000 words, four and a half times."""
    rng = random.Random(2)
    phrase = [str(rng.randrange(50)) for _ in range(20_000)]
    (row,) = runs.periodic_runs(spark.createDataFrame([(1, " ".join(["begin", *phrase * 4, *phrase[:9999]]))], "doc_id long, text string")).collect()
    assert (1, 20_000, 89_999) in [tuple(r) for r in row.runs] and len(row.collapsed.split()) <= 20_001
