"""Chat sequences read back exactly, with shared turns held once and correct attention."""

import random

import numpy as np

from tidewater.llm import chat_tree
from tidewater.llm.common import tokenizer_file

TOKENIZER = tokenizer_file("byte_bpe_50k.json")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, chat int"
# Chat turns made up for the tests, among them template marks inside texts.
MARKS = "</s>[INST] ok [/INST]<s>\\<\\s>[\\\\INST]"


def conversations():
    rng = random.Random(2)
    start = [("system", "Be brief."), ("user", "Hello there"), ("assistant", "Hi!")]
    out = {i: start[: rng.randrange(1, 4)] + [(rng.choice(["user", "assistant"]), f"text {rng.randrange(4)}") for _ in range(rng.randrange(4))] for i in range(80)}
    out |= {100: [("user", MARKS), ("assistant", MARKS)], 101: [("user", None), (None, "x"), ("assistant", "")], 102: [("user", "é " * 20_000)], 103: [("", "")]}
    return out


def rows(spark, told):
    turns = [(i, n, role, text, 7) for i, said in told.items() for n, (role, text) in enumerate(said)]
    random.Random(1).shuffle(turns)
    return spark.createDataFrame(turns, SCHEMA)


def test_marks_are_escaped_reversibly():
    rng = random.Random(1)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "<", "[", "\\", "/", "s>", "INST]", "a", "\n"]
    for _ in range(5000):
        said = [("".join(rng.choices(parts, k=3)), "".join(rng.choices(parts, k=6))) for _ in range(2)]
        written = "".join(chat_tree.OPEN + chat_tree.escape(r) + chat_tree.BODY + chat_tree.escape(t) + chat_tree.CLOSE for r, t in said)
        assert chat_tree.parse_turns(written) == said


def test_conversations_come_back(spark):
    told = conversations()
    got = {r.conv_id: r for r in chat_tree.format_chats(rows(spark, told), TOKENIZER, max_tokens=200).collect()}
    assert set(got) == set(told)
    for i, said in told.items():
        want = [(role or "", text or "") for role, text in said]
        assert [(t.role, t.text) for t in got[i].turns] == want
        assert got[i].loss_text == "".join(text for role, text in want if role == "assistant")
    assert chat_tree.format_chats(rows(spark, told).where("false"), TOKENIZER).count() == 0


def test_shared_turns_are_held_once_and_attended(spark):
    told = chat_tree.chats(rows(spark, {i: [("user", "same"), ("assistant", f"answer {i % 5}"), ("user", f"next {i % 10}")] for i in range(30)}))
    (sequence,) = chat_tree.chat_sequences(told.coalesce(1), TOKENIZER).collect() if told.count() else [None]
    assert len(sequence.nodes) == 1 + 5 + 10 and len(sequence.conversations) == 10
    for node in sequence.nodes:
        before = [i for span in node.attends for i in range(span.start, span.end)]
        assert node.position == len(before) and (not before or before[-1] < node.start)
    covered = np.concatenate([np.arange(n.start, n.end) for n in sequence.nodes])
    assert covered.tolist() == list(range(len(sequence.ids) // 4))
