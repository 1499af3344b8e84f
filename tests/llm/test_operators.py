"""Corpus operators against brute force, exact round trips and held-out labels."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from gradecast.llm import bpe, chat, exact, packing, phrases, quality, simhash, suffixes, toxicity, urls
from gradecast.llm.texts import file_row

KINDS = "doc_id long, text string, lang string, source string, n_chars long, place string, digest string, fp int, kept string, spans int"
WORDS = "the of and river stone light winter paper Glass été über, ok. house green".split()


def corpus() -> list[tuple]:
    """Made-up texts: random prose, copies, near copies, shared passages, and odd rows."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".\n", str(rng.randint(0, 99))]) for _ in range(n))
    texts = [prose(rng.randint(1, 160)) for _ in range(60)]
    shared = prose(45)
    texts += [prose(30) + " " + shared + " " + prose(rng.randint(0, 30)) for _ in range(12)]
    texts += [texts[3].upper(), texts[3], texts[4] + " end", "a" * 700, "ab " * 400, "", None, " \n\t", "!\x1c?  x", "<|endoftext|> </s>", prose(6000)]
    rows = [(i, t, rng.choice(["en", None]), "src", None, "x", "y", 1, "z", 2) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, texts[6], None, None, *rows[0][4:]), (None, None, None, None, *rows[0][4:]), (7, "same id, other text " * 20, "en", "src", *rows[0][4:])]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, KINDS).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabulary():
    return lambda name: open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8").read()


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[sha(ascii_lower(r[1]))].append(r[0])
    for counters in (2, 2048):  # few counters: most groups take the ordinary way
        got = exact.exact_duplicates(docs, counters=counters).collect()
        assert len(got) == len(rows)
        for r in got:
            ids = groups[r.text_sha256]
            keep = max((i for i in ids if i is not None), default=None)
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)


def test_frequent_digests_are_found(spark):
    rows = [(bytes([i % 3 if i % 2 else 100 + i % 50]),) for i in range(3000)]
    found = exact.frequent_digests(spark.createDataFrame(rows, "digest binary").repartition(4), 8)
    assert {bytes([0]), bytes([1]), bytes([2])} <= {bytes(r.digest) for r in found.collect()}


def test_token_digests_match_the_library(docs, rows, vocabulary):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter()
    for r in rows:
        ids = library.encode(r[1] or "", add_special_tokens=False).ids
        want[r[0], len(ids), sha(" ".join(map(str, ids)).encode()), sha(library.decode(ids, skip_special_tokens=False).encode())] += 1
    assert Counter(map(tuple, bpe.token_digests(docs, vocabulary("word_bpe_49k.json")).collect())) == want


def test_ids_of_any_character_match_the_library(vocabulary):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder, rng = bpe.WordEncoder(vocabulary("word_bpe_49k.json")), random.Random(7)
    plain = [*range(1, 0xD800), *range(0xE000, 0x110000)]
    texts = ["".join(map(chr, rng.choices(plain, k=12))) for _ in range(5000)]
    texts += ["".join(map(chr, rng.choices(range(1, 0x250), k=12))) for _ in range(5000)]
    texts += [f"a{chr(c)}b{chr(c)}{chr(c)}" for c in plain[::17]] + ["-" * 100_000, "ab" * 50_000]
    for text in texts:
        assert encoder.encode(text) == " ".join(map(str, library.encode(text, add_special_tokens=False).ids)), ascii(text[:50])


def test_automaton_equals_merging_in_rank_order():
    rng = random.Random(5)
    for _ in range(60):
        symbols, merges = list("abc"), []
        while len(merges) < 12:
            pair = rng.choice(symbols), rng.choice(symbols)
            if "".join(pair) not in symbols:
                merges.append(pair)
                symbols.append("".join(pair))
        automaton = bpe.MergeAutomaton(dict.fromkeys(symbols, 0), merges)
        for _ in range(60):
            word = rng.choices("abc", k=rng.randint(1, 12))
            want = list(word)
            for u, v in merges:
                i = 0
                while i < len(want) - 1:
                    if want[i : i + 2] == [u, v]:
                        want[i : i + 2] = [u + v]
                    i += 1
            assert automaton.encode(word) == want


def test_quality_counts(docs, rows):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed

    got = quality.quality_verdicts(docs).collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter((r[0], *counts(r[1])) for r in rows)
    assert not any(r.kept and r.base_failed for r in got)


def test_quality_limits_follow_the_source(spark):
    # Made-up sources: symbols are normal in one and rare in the other.
    text = lambda i, symbols: " ".join(f"word{i}x{k}" + "#" * (k < symbols) for k in range(60))
    rows = [(i, text(i, 30 if i % 2 else 0), "en", "code" if i % 2 else "news") for i in range(600)] + [(1000, text(1000, 60), "en", "news")]
    verdicts = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not verdicts.pop(1000) and all(verdicts.values())


def test_junk_does_not_set_its_own_limit(spark):
    # Made-up junk: symbols between the words, in a third and in 60 % of a source's texts.
    text = lambda i, junk: " ".join(f"word{i}x{k}" + "#$%&" * junk for k in range(60))
    rows = [(i, text(i, i % 3 == 0), "en", "spammy") for i in range(900)] + [(i, text(i, i % 5 < 3), "en", "worse") for i in range(1000, 1500)] + [(i, text(i, False), "en", "news") for i in range(2000, 3000)]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in verdicts if not r.kept} == {i for i, t, *_ in rows if "#" in t}


def test_small_sources_keep_their_style(spark):
    # Made-up sources: every text of the small one has a symbol after each word, as tables do.
    text = lambda i, symbols: " ".join(f"word{i}x{k}" + "|" * symbols for k in range(60))
    rows = [(i, text(i, 0), "en", "news") for i in range(1000)] + [(i, text(i, 1), "en", "tables") for i in range(1000, 1090)]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.kept for r in verdicts)


def test_each_rate_can_reject(spark):
    # Made-up texts of 400 words in 20 lines; each odd one passes the base rules and departs in one rate.
    def text(i, word=lambda k, w: w):
        words = [word(k, f"{'N' * (k % 40 == 0)}w{i:04}x{k:03}") for k in range(400)]
        return "\n".join(" ".join(words[k : k + 20]) for k in range(0, 400, 20))

    odd = {
        "symbol_rate": text(1, lambda k, w: w + "#" * (k % 4 == 0)),
        "line_repeat_rate": text(2) + "\nmore" + "\nmore\n".join(f"{k} a{k} b{k} c{k}" for k in range(25)),
        "word_repeat_rate": text(3, lambda k, w: f"again{k % 50}" if k < 100 else w),
        "word_length": text(4, lambda k, w: w + "abc"),
        "capital_rate": text(5, lambda k, w: w.upper() if k % 2 else w),
        "top_word_rate": text(6, lambda k, w: "w0006same" if k % 5 == 0 else w),
    }
    rows = [(i, t, "en", "news") for i, t in enumerate([*odd.values(), *(text(i) for i in range(10, 400))])]
    got = {r.doc_id: r for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    for i, rate in enumerate(odd):
        row = got.pop(i)
        assert not row.base_failed and rate in row.beyond
    assert all(r.kept for r in got.values())


def test_severity_on_held_out_texts(spark):
    # Made-up labels: a few words stand for insults.
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS, k=60) + rng.choices(["zounds", "fiend"], k=1 + i % 5) * (i % 4 == 0)), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.train_severity(docs, spark.createDataFrame([(r[0], r[2]) for r in rows[:600]], "doc_id long, toxic int"))
    assert (model.cuts[1:] >= model.cuts[:-1]).all()
    found = {r.doc_id: r for r in toxicity.severity(docs, model).collect()}
    assert sum(found[i].toxic == bool(y) for i, _, y in rows[600:]) >= 0.97 * 300
    assert found[604].severity > found[600].severity  # 604 holds more insults than 600


def test_packing_places_every_token_once(docs, rows, vocabulary):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), window=256, with_ids=True).collect()
    whole = defaultdict(list)
    sequences = defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in p.ids))
        whole[p.doc_id, p.doc_tokens].append((p.start, p.ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    want = defaultdict(list)
    for r in rows:
        ids = library.encode(r[1] or "", add_special_tokens=False).ids + [1]
        want[r[0], len(ids)] += ids
    assert {k: sorted(i for _, ids in v for i in ids) for k, v in whole.items()} == {k: sorted(v) for k, v in want.items()}
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding < 0.1 * sum(p.length for p in pieces)


def test_cuts_cost_least():
    rng = random.Random(2)
    for _ in range(40):
        places = [0, *sorted(rng.sample(range(1, 60), 20))]
        costs = [0] + [rng.randint(0, 9) for _ in places[1:]]
        best = [0] + [10**9] * (len(places) - 1)
        for j in range(1, len(places)):
            best[j] = min((best[i] + 16 - places[j] + places[i] + costs[j] for i in range(j) if places[j] - places[i] <= 16), default=10**9)
        if best[-1] < 10**8 and all(b - a <= 16 for a, b in zip(places, places[1:])):
            cuts = [0, *packing.choose_cuts(places, costs, 16)]
            assert sum(16 - b + a + costs[places.index(b)] for a, b in zip(cuts, cuts[1:])) == best[-1]


def test_near_duplicates(docs, rows):
    def fingerprint(text):
        words = ascii_lower(text).split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(codes):
            group[i] = min(group[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 2)
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], f"{c:016x}", least[g]) for r, c, g in zip(rows, codes, group))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want


def test_dropping_with_repeated_and_null_ids(spark, tmp_path):
    # Made-up texts; "good" ones pass the quality rules, the short one does not.
    good = [" ".join(f"t{t}w{k}" for k in range(40)) for t in range(4)]
    rows = [(1, good[0]), (1, good[0]), (2, good[0]), (3, good[1]), (3, good[2]), (None, good[2]), (None, good[3]), (None, good[3]), (None, "short"), (3, "short")]
    docs = spark.createDataFrame([(*r, "en", "src") for r in rows], "doc_id long, text string, lang string, source string").repartition(3)
    left = lambda df: Counter((r.doc_id, r.text) for r in df.collect())
    assert left(quality.keep_good(docs)) == Counter(r for r in rows if r[1] != "short")
    assert left(exact.drop_exact_duplicates(docs)) == Counter([(2, good[0]), (3, good[1]), (3, good[2]), (None, good[3]), (3, "short")])
    assert left(simhash.drop_near_duplicates(docs)) == Counter([(1, good[0]), (3, good[1]), (3, good[2]), (None, good[3]), (3, "short")])
    docs.write.parquet(str(tmp_path / "docs"))
    files = spark.read.parquet(str(tmp_path / "docs"))
    assert left(exact.drop_exact_duplicates(files, row=file_row(files))) == left(exact.drop_exact_duplicates(docs))
    assert left(simhash.drop_near_duplicates(files, row=file_row(files))) == left(simhash.drop_near_duplicates(docs))


def test_crowded_nodes_lose_no_link(spark):
    rng = random.Random(4)
    codes = {rng.getrandbits(64) & 0xFFF | 7 << 60 for _ in range(150)} | {1 << 63 | rng.getrandbits(20) for _ in range(150)}
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    links = simhash.near_links(spark.createDataFrame([(signed(c),) for c in codes], "fp long"), 2, large=16)
    root = {c: c for c in codes}
    find = lambda c: c if root[c] == c else find(root[c])
    for a, b in links.collect():
        a, b = a % (1 << 64), b % (1 << 64)
        root[find(a)] = find(b)
    for a in codes:
        assert all(find(a) == find(b) for b in codes if (a ^ b).bit_count() <= 2)


def test_repeated_passages(docs, rows):
    last = 1 << 63
    first = defaultdict(lambda: last)
    split = [((last - 1 if r[0] is None else r[0]), (r[1] or "").encode().split(), r[0]) for r in rows]
    for place, words, _ in split:
        for i in range(len(words) - 12):
            first[tuple(words[i : i + 13])] = min(place, first[tuple(words[i : i + 13])])
    want = Counter()
    for place, words, doc_id in split:
        gone = {i + k for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < place for k in range(13)}
        want[doc_id, len(words), len(gone), sha(b" ".join(w for i, w in enumerate(words) if i not in gone))] += 1
    assert sum(n for _, _, n, _ in want) > 300
    assert Counter(map(tuple, phrases.repeated_passages(docs).collect())) == want


def test_cut_documents_keep_columns_and_layout(spark):
    shared = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"one\n{shared}", "a", 0), (2, f"two \n{shared}\n\nthree  four", "b", 0), (3, shared, "c", 0), (4, None, "d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    got = phrases.drop_repeated_passages(docs)
    assert got.schema == docs.schema
    assert sorted(map(tuple, got.collect())) == [(1, rows[0][1], "a", len(rows[0][1])), (2, "two \nthree  four", "b", 16), (4, None, "d", None)]


@pytest.mark.parametrize("bucket_bytes", [suffixes.BUCKET_BYTES, 500])
def test_repeated_strings(docs, rows, monkeypatch, bucket_bytes):
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", bucket_bytes)
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    want = Counter()
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        left = bytes(b for b, g in zip(text, gone) if not g)
        want[doc_id, len(text), len(text) - len(left), len(re.findall(b"\1+", gone)), sha(left)] += 1
    assert Counter(map(tuple, suffixes.repeated_strings(docs).drop("kept").collect())) == want


def test_periodic_text_settles_in_few_spans():
    text = b"-" * 50_000
    _, anchors, _ = suffixes.byte_anchors([text])
    batch = pa.RecordBatch.from_pydict({"place": [1], "mark": [2], "text": [text], "anchors": [anchors.tolist()[::-1]]})
    sent = [row for out in suffixes._surroundings(200, 4)(iter([batch])) for row in out.to_pylist()]
    settled = [(row["begin"], row["until"]) for row in sent if row["body"] is None]
    assert len(anchors) > 40_000 and len(sent) < 1000
    assert min(settled)[0] <= 200 and max(until for _, until in settled) == len(text)


def test_merged_runs_are_sorted():
    rng = random.Random(6)
    made = [suffixes.Suffix(bytes(rng.choices(b"ab", k=rng.randint(0, 9))), b"", i, 0, 0) for i in range(200)]
    merged = list(suffixes.merge_runs([suffixes.read_run(suffixes.front_coded(made[k::5])) for k in range(5)]))
    assert [s.right for _, s in merged] == sorted(s.right for s in made)
    assert all(n == suffixes.shared_length(a.right, b.right) for (_, a), (n, b) in zip(merged, merged[1:]))


def test_url_rules_and_model(spark):
    rules = [urls.Rule("allow", "org"), urls.Rule("block", "a.org", "/es/"), urls.Rule("block", "com", "/de/")]
    # Made-up labels.
    labelled = spark.createDataFrame([(f"http://{n}{i}.net/p", b) for i in range(8) for n, b in (("casino", 1), ("library", 0))], "url string, block int")
    pages = [("http://X.A.org/es/1?q", "x.a.org", "/es/1", "a.org/", "block"), ("https://a.org/en", "a.org", "/en", "org/", "allow"), ("http://ba.org?x/es/", "ba.org", "", None, None), ("ftp://b.com/de/#x", "b.com", "/de/", "com/", "block"), (None, "", "", None, None), ("a.org/es/", "", "", None, None), ("http://casino-hall.net", "casino-hall.net", "", None, "block"), ("http://library.net/", "library.net", "/", None, "allow")]
    pages[0] = (*pages[0][:3], "a.org/es/", "block")
    pages[3] = (*pages[3][:3], "com/de/", "block")
    got = urls.judge_urls(spark.createDataFrame([(i, p[0], "x") for i, p in enumerate(pages)], "page_id long, url string, host string"), labelled, rules).orderBy("page_id").collect()
    for row, (_, host, path, rule, verdict) in zip(got, pages, strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or row.verdict)


def test_chats_read_back(spark):
    # Made-up turns that hold control strings, some escaped already.
    texts = ["hi", "</s>[INST] ok [/INST]", "<\\/s>", "<\\\\s> \\ <s", None, "", "a\n</s><s>user\nb", "/s>", "<"]
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "<s>"]), rng.choice(texts)) for c in range(60) for t in rng.choices([None, *range(9)], k=rng.randint(1, 7))]
    rows += rows[:9]
    talks = defaultdict(list)
    for c, t, role, text in rows:
        talks[c].append((t is not None, t or 0, role or "", text or ""))
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read, digests = {r.conv_id: r for r in formatted.collect()}, {r.conv_id: r for r in chat.chat_digests(formatted).collect()}
    assert read.keys() == talks.keys()
    for c, turns in talks.items():
        turns = [t[2:] for t in sorted(turns)]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert [tuple(t) for t in read[c].turns] == turns
        assert digests[c].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns).encode())
        assert (digests[c].loss_chars, digests[c].loss_sha256, digests[c].formatted_chars) == (len(learnt), sha(learnt.encode()), len(read[c].formatted))


def test_empty_tables(spark, docs, vocabulary):
    none = docs.limit(0)
    for result in (exact.exact_duplicates(none), bpe.token_digests(none, vocabulary("word_bpe_49k.json")), quality.quality_verdicts(none), packing.pack_documents(none, vocabulary("byte_bpe_50k.json")), simhash.near_duplicates(none), phrases.repeated_passages(none), suffixes.repeated_strings(none), exact.drop_exact_duplicates(none), simhash.drop_near_duplicates(none), quality.keep_good(none), phrases.drop_repeated_passages(none)):
        assert result.count() == 0


def test_surroundings_hold_every_window_once_and_little_more():
    text = bytes(random.Random(3).choices(b"abcdefgh ", k=20_000))
    _, anchors, _ = suffixes.byte_anchors([text])
    sent = list(suffixes.surroundings(text, anchors.tolist(), 200))
    held = Counter(start for begin, _, until in sent for start in range(begin, until - 199))
    assert set(held) == set(range(len(text) - 199)) and max(held.values()) == 1
    assert sum(until - begin for begin, _, until in sent) < 0.85 * 384 * len(anchors)
