"""Byte-pair encoding by a token automaton, and decoding by its arc labels.

The automaton reads tokens. Before any merge it has one state with an arc for
every symbol. Each merge (u, v) adds a gadget, in rank order:

* the state after u is split: its new version has no arc v any more;
* wherever u could start, an arc for the merged token is opened;
* that arc leads where v led before the merge.

A path is then exactly what applying all merges in order would produce, and a
word has one path. States are stored as versions (token, rank at which it was
entered): ``closed`` holds the arc each gadget took away and ``right`` the
part through which a merged token was left, so they grow by one entry a merge
instead of a row of arcs a state. Words step through a table that reads the
longest token from a position and names each token's next shorter one; whether
a state has that arc is worked out on its first use and kept.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gradecast.llm.texts import map_batches, pick, slices

CACHED_WORDS = 250_000
KEPT_ARCS = 2_000_000
NOT_SPACE = regex.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


class MergeAutomaton:
    """Deterministic automaton over tokens, compiled from a merge list."""

    def __init__(self, symbols: dict[str, int], merges: list[tuple[str, str]]):
        self.left: dict[str, str] = {}
        self.right: dict[str, str] = {}
        self.rank: dict[str, int] = {}
        self.closed: dict[tuple[str, str], int] = {}
        self.arcs: dict[tuple[str, str], bool] = {}
        made = symbols.keys() - {a + b for a, b in merges}
        for rank, (u, v) in enumerate(merges):
            if u not in made or v not in made or u + v in made:
                raise ValueError(f"merge {rank} ({u!r}, {v!r}) uses a part that no earlier merge makes, or makes a token twice")
            self._add_gadget(rank, u, v)
            made.add(u + v)
        self.arcs.clear()
        self._compile(made)

    def _compile(self, tokens: set[str]) -> None:
        """Table that reads the longest token from a position, and each token's next shorter one."""
        self.table: dict = {"": None}
        self.shorter: dict[str, str | None] = {}
        self.width: dict[str, int] = {}
        for token in tokens:
            node, symbols = self.table, self._symbols(token)
            for symbol in symbols:
                node = node.setdefault(symbol, {"": None})
            node[""], self.width[token] = token, len(symbols)
        self.longest = max(self.width.values(), default=1)
        nodes = [self.table]
        while nodes:
            node = nodes.pop()
            for symbol, below in node.items():
                if symbol:
                    if below[""] is None:
                        below[""] = node[""]
                    else:
                        self.shorter[below[""]] = node[""]
                    nodes.append(below)

    def _symbols(self, token: str) -> list[str]:
        if token in self.left:
            return self._symbols(self.left[token]) + self._symbols(self.right[token])
        return [token]

    def _add_gadget(self, rank: int, u: str, v: str) -> None:
        self.rank[u + v], self.left[u + v], self.right[u + v] = rank, u, v
        if self._open(u, v):
            self.closed[u, v] = rank
        else:
            self.closed[None, u + v] = -1

    def _closed_at(self, state: str, token: str) -> int | None:
        """Rank of the gadget that took the arc ``token`` from the state after ``state``."""
        entered = len(self.rank)
        while state is not None:
            at = self.closed.get((state, token))
            if at is not None and at < entered:
                return at
            entered, state = self.rank.get(state, -1), self.right.get(state)
        return None

    def _open(self, state: str, token: str) -> bool:
        """Whether an arc was there when it was needed, for the token and for each part it began as."""
        needed = len(self.rank)
        while token is not None:
            if (None, token) in self.closed:
                return False
            at = self._closed_at(state, token) if state is not None else None
            if at is not None and at <= needed:
                return False
            needed, token = self.rank.get(token, -1), self.left.get(token)
        return True

    def _takes(self, state: str | None, token: str) -> bool:
        """Work out whether the state after ``state`` has the arc ``token``, and note it in the table of arcs."""
        is_open = self._open(state, token)
        if len(self.arcs) < KEPT_ARCS:
            self.arcs[state, token] = is_open
        return is_open

    def encode(self, symbols: list[str]) -> list[str]:
        """Tokens of the one path that spells ``symbols``.

        Longer arcs are tried first. Only one path leads to each position, so
        a position from which none leads on is given up for good.
        """
        n, i, state = len(symbols), 0, None
        table, shorter, width, arcs = self.table, self.shorter, self.width, self.arcs
        path: list[str] = []
        given_up = set()
        while i < n:
            node = table
            for symbol in symbols[i : i + self.longest] if i else symbols:
                if symbol not in node:
                    break
                node = node[symbol]
            token = node[""]
            while True:
                while token is not None:
                    is_open = arcs.get((state, token))
                    if is_open is None:
                        is_open = self._takes(state, token)
                    if is_open and not (given_up and i + width[token] in given_up):
                        break
                    token = shorter[token]
                if token is not None:
                    break
                given_up.add(i)
                token = path.pop()
                state = path[-1] if path else None
                i -= width[token]
                token = shorter[token]
            path.append(token)
            state = token
            i += width[token]
        return path


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    moved = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(moved)}


class WordEncoder:
    """Encoder for vocabularies that lower-case, drop white space and mark word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.numbers = {token: str(i) for token, i in self.ids.items()}
        self.labels = {number: token for token, number in self.numbers.items()}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.end = model["end_of_word_suffix"] or ""
        self.automaton = MergeAutomaton(model["vocab"], merges)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("(" + "|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) + ")")
        self.prepare = Tokenizer.from_str(definition)  # for its character classes only
        self.words: dict[str, str] = {}
        self.known: dict[str, str] = {}

    def _word(self, word: str) -> str:
        """Ids of a run without white space, as text."""
        if word.isascii() and word.isprintable():
            pieces = self.pieces.findall(word.lower())
        else:
            pieces = [p for p, _ in self.prepare.pre_tokenizer.pre_tokenize_str(self.prepare.normalizer.normalize_str(word))]
        known, out = self.known, []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                symbols = list(piece)
                symbols[-1] += self.end
                ids = " ".join(map(self.numbers.__getitem__, self.automaton.encode(symbols)))
                if len(known) >= CACHED_WORDS:
                    known.clear()
                if len(piece) < 64:
                    known[piece] = ids
            out.append(ids)
        return " ".join(out)

    def encode(self, text: str) -> str:
        """Ids of a text in decimals, joined by one space."""
        if "<" in text and len(parts := self.special.split(text)) > 1:
            return " ".join(x for i, p in enumerate(parts) if (x := self.numbers[p] if i % 2 else self.encode(p)))
        words = NOT_SPACE.findall(text) if SEPARATORS.search(text) else text.split()
        known, out = self.words, []
        for word in words:
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = self._word(word)
                if len(word) < 64:
                    known[word] = ids
            out.append(ids)
        return " ".join(out) if "" not in out else " ".join(filter(None, out))

    def decode(self, ids: str) -> str:
        """Labels of the ids' arcs, joined by one space as vocabularies without a decoder are."""
        return " ".join(map(self.labels.__getitem__, ids.split(" "))) if ids else ""


_ENCODERS: dict[int, WordEncoder] = {}


def token_digests(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode whole texts and decode them again.

    ``definition`` is the text of a tokenizer's JSON file. Returns doc_id,
    n_tokens, ids_sha256 and decoded_sha256 per row, and the ids themselves
    (decimals joined by a space) if ``with_ids``. A null or blank text has no
    tokens. Repeated rows and null ids are returned as they come.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file, fixed in size
    key = hash(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ENCODERS:
            _ENCODERS[key] = WordEncoder(shared.value)
        encoder = _ENCODERS[key]
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                ids = encoder.encode(text or "")
                row = (ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                rows.append((*row, ids) if with_ids else row)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
    return map_batches(pick(docs, id_col, text_col), encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids string" * with_ids)
