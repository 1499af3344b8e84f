"""Conversations whose roles and texts are made up to break the format."""

import random

from gradecast.llm import chat


def test_every_turn_is_read_back(spark):
    rng = random.Random(6)
    parts = ["user", "assistant", "\n", "\\", "\\n", "-", "n", "<s>", "</s>", "[INST]", "<\\s>", "<", "s>", " ", "é"]
    odd = lambda: "".join(rng.choices(parts, k=rng.randint(0, 5)))
    given = {c: [(odd() if rng.random() < 0.6 else "assistant", odd()) for _ in range(rng.randint(1, 5))] for c in range(300)}
    given[300] = [("user\nx", "hello"), ("assistant\nfoo", "not learnt"), ("assistant", "learnt")]
    rows = spark.createDataFrame([(c, i, role, text) for c, turns in given.items() for i, (role, text) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    got = chat.format_chats(rows.repartition(3)).collect()
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in got} == given
    for r in got:
        learnt = [r.formatted[s.start - 1 : s.start - 1 + s.length] for s in r.loss_spans]
        assert len(learnt) == sum(role == "assistant" for role, _ in given[r.conv_id])
    assert chat.chat_digests(chat.format_chats(rows.limit(0))).collect() == []
