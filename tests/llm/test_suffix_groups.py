"""Surroundings that neighbours leave open are compared many groups at a time."""

import random

import pyarrow as pa
import pytest

from gradecast.llm import suffixes


def spans_of(texts: list[bytes]) -> set[tuple[int, int]]:
    """Text and place of each byte that the operator's two Python steps find repeated."""
    anchors = [suffixes.byte_anchors([t])[1].tolist() for t in texts]
    batch = pa.RecordBatch.from_pydict({"place": range(len(texts)), "mark": [0] * len(texts), "text": texts, "anchors": anchors})
    sent = pa.Table.from_batches(suffixes._surroundings(200, 1)(iter([batch]))).sort_by("slot")
    found = [row for out in suffixes._matcher(200)(iter(sent.to_batches())) for row in out.to_pylist()]
    return {(row["place"], at) for row in found for at in range(row["begin"], row["until"])}


@pytest.mark.parametrize("at_once", [1, 256])
def test_many_small_groups_are_hashed_together(monkeypatch, at_once):
    monkeypatch.setattr(suffixes, "HASHED_AT_ONCE", at_once, raising=False)
    hashed, calls = suffixes.window_hashes, []
    monkeypatch.setattr(suffixes, "window_hashes", lambda *given: calls.append(1) or hashed(*given))
    rng = random.Random(5)
    made = lambda n: bytes(rng.choices(b"abcdefgh ", k=n))
    # Made-up passages, each in three texts whose other parts differ.
    texts = [made(150) + passage + made(150) for passage in (made(260) for _ in range(40)) for _ in range(3)]
    windows = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - 199):
            windows.setdefault(text[at : at + 200], []).append((i, at))
    want = {(i, at + k) for places in windows.values() if len(places) > 1 for i, at in places for k in range(200)}
    assert spans_of(texts) == want and want
    assert at_once == 1 or len(calls) < 10
