"""Chat formatting and the prefix trie on made-up conversations."""

from __future__ import annotations

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from keelson.llm import chat_format
from keelson.llm.conversation_trie import prefix_trie
from keelson.llm.conversations import collect_turns

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def test_turns_are_gathered_in_order(spark):
    # Made-up chat turns.
    rows = spark.createDataFrame([(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (2, 0, "user", "x"), (2, 0, "user", "x")],
                                 "conv_id long, turn long, role string, text string")
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in collect_turns(rows).collect()} == {
        1: [("", "a"), ("user", ""), ("user", "c")], 2: [("user", "x"), ("user", "x")]}


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    nodes = set()
    for path, ids in members.items():
        subtree = [p for p in members if p[:len(path)] == path]
        children = [p for p in subtree if len(p) == len(path) + 1]
        parents = {p[:-1] for p in members if p}
        ends = sorted(i for i in ids if len(conversations[i]) == len(path))
        nodes.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children),
                   sum(p not in parents for p in subtree), sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in subtree if p),
                   hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("longest", [0, 1, 2, 5, 23])
def test_trie_matches_brute_force(spark, longest):
    draw = random.Random(longest)
    turns = [("user", "a b"), ("user", "a"), ("assistant", "a b"), ("", ""), ("1:", "x"), ("1", ":x y")]
    conversations = {draw.randrange(-5, 10**6): [turns[int(draw.random() ** 3 * 6)] for _ in range(draw.randint(0, longest))]
                     for _ in range(60)}
    conversations |= {200_000 + i: [turns[0]] * min(longest, 3) for i in range(30)}
    rows = spark.createDataFrame([*conversations.items(), (None, [turns[0]])], TURNS)
    found = [tuple(r) for r in prefix_trie(spark, rows).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force_trie(conversations)


def test_trie_without_conversations(spark):
    assert prefix_trie(spark, spark.createDataFrame([], TURNS)).count() == 0


def test_records_of_all_layouts_become_the_same_turns(spark):
    # Made-up chat records.
    asked = [("user", "q"), ("assistant", "a")]
    guided = [("system", "s"), *asked]
    records = [
        ({"messages": [{"role": r, "content": t, "name": "n"} for r, t in guided], "id": 7}, "messages", guided),
        ({"messages": []}, "messages", []),
        ({"messages": [{"role": None}, {"role": "user", "content": 5}]}, "messages", [("", ""), ("user", "5")]),
        ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, "dialogue", asked),
        ({"instruction": "q", "output": "a"}, "instruction", asked),
        ({"instruction": "q", "input": "", "output": "a", "system": None}, "instruction", asked),
        ({"instruction": "q", "input": "i", "output": "a", "system": "s"}, "instruction", [("system", "s"), ("user", "q\n\ni"), ("assistant", "a")]),
        ({"system": "s", "prompt": "q", "response": "a"}, "prompt", guided),
        ({"prompt": "q", "completion": None}, "completion", [("user", "q"), ("assistant", "")]),
        ({"question": "q", "answer": "a", "source": {"url": "u"}}, "question", asked),
        ({"question": "q"}, None, None), ([1], None, None)]
    data = [(i, json.dumps(r), "x") for i, (r, _, _) in enumerate(records)] + [(98, None, "x"), (99, "{", "x")]
    found = chat_format.canonical_turns(spark.createDataFrame(data, "id long, record string, layout string")).collect()
    got = {r.id: (r.layout, r.turns and [tuple(t) for t in r.turns] if r.turns else r.turns) for r in found}
    assert got == {i: (layout, turns) for i, (_, layout, turns) in enumerate(records)} | {98: (None, None), 99: (None, None)}


def test_layouts_must_differ(spark):
    with pytest.raises(ValueError, match="same fields"):
        chat_format.canonical_turns(spark.createDataFrame([], "record string"), layouts={
            "one": chat_format.LAYOUTS["question"], "two": chat_format.LAYOUTS["question"]})


def test_formatted_turns_read_back(spark):
    # Made-up texts that hold control strings, whole, broken and nested.
    join = chat_format.BREAK
    texts = ["", "plain", "</s>[INST] ok [/INST]", "<|end|><|turn|>user<|says|>", f"<{join}|end|> <{join}{join}/s>", "<<|end|>", "<|end|", "$1\\",
             "<<SYS>>\n<</SYS>>", "long " * 50_000]
    turns = [(role, text) for text in texts for role in ("user", "assistant", "<|says|>")]
    data = spark.createDataFrame([(1, turns), (2, []), (3, None)], TURNS)
    parts = data.select("conv_id", chat_format.format_turns(F.col("turns")).alias("parts"))
    rows = {r.conv_id: r for r in parts.select(
        "conv_id", chat_format.formatted_text(F.col("parts")).alias("text"), chat_format.learned_texts(F.col("parts")).alias("learned")
    ).withColumn("turns", chat_format.read_turns(F.col("text"))).collect()}
    assert [tuple(t) for t in rows[1].turns] == turns and rows[1].learned == texts
    assert (rows[2].text, rows[2].turns, rows[3].text) == ("", [], None)
    assert all(rows[1].text.count(c) == len(turns) for c in ("<|turn|>", "<|says|>", "<|end|>"))
    assert not any(c in rows[1].text for c in chat_format.CONTROLS[3:])
