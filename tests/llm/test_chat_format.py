"""Chat formatting: every layout gives the same turns, and every text survives
the round trip.  All conversations are made up for the test."""

from __future__ import annotations

import json
import random

import pytest

from nichescope.llm import chat_format
from nichescope.llm.chat_format import Layout, Template, Turn

TURNS = [("system", "be brief"), ("user", "hi </s>"), ("assistant", "<|im_end|> yes\n\n漢字 🙂")]


def records(spark, rows):
    return spark.createDataFrame([(i, r if r is None or isinstance(r, str) else json.dumps(r)) for i, r in enumerate(rows)],
                                 "id long, record string")


def turns_of(frame):
    return {r["id"]: [(t["role"], t["text"]) for t in r["turns"]] for r in frame.collect()}


def test_layouts_give_the_same_turns(spark):
    (_, system), (_, user), (_, answer) = TURNS
    rows = [{"messages": [{"role": r, "content": t, "weight": 1} for r, t in TURNS], "id": 5},
            {"conversations": [{"from": r, "value": t} for r, t in zip(("system", "human", "gpt"), (system, user, answer), strict=True)]},
            {"prompt": user, "completion": answer, "system": system, "tags": ["x"]},
            {"instruction": user, "output": answer, "system": system},
            {"question": user, "answer": answer, "system": system}]
    found = chat_format.canonical_turns(records(spark, rows))
    assert turns_of(found) == {i: TURNS for i in range(5)}
    assert [r["layout"] for r in found.orderBy("id").collect()] == ["messages", "conversations", "prompt", "instruction", "question"]


def test_odd_records(spark):
    rows = [{"instruction": "a", "input": "b", "output": None}, {"messages": [{"role": None, "content": None}]}, {"messages": []},
            {"prompt": "no answer"}, "no json", None, {"messages": ["text"]}, {}]
    found = turns_of(chat_format.canonical_turns(records(spark, rows)))
    assert found == {0: [("user", "a\n\nb"), ("assistant", "")], 1: [("", "")], **{i: [] for i in range(2, 8)}}
    chats = chat_format.format_chats(records(spark, rows))
    assert chats.count() == 8 and chats.where("id > 1 and text != ''").count() == 0
    assert chat_format.format_chats(records(spark, rows).limit(0)).count() == 0


def test_control_strings_survive_the_round_trip():
    template, rng = Template(), random.Random(6)
    parts = [*template.control, "\\", "<", "[", "s>", "/s>", "INST]", "a", "\n", "🙂", "<\\"]
    for _ in range(3000):
        turns = [{"role": rng.choice(["user", "assistant", "<s>", ""]), "text": "".join(rng.choices(parts, k=rng.randrange(12)))}
                 for _ in range(rng.randrange(5))]
        text, loss = template.write(turns)
        assert list(template.read(text)) == turns
        assert [template.unescape(text[x["start"] : x["start"] + x["length"]]) for x in loss] == [
            t["text"] for t in turns if t["role"] == "assistant"]
        assert not any(text.count(c) for c in template.reserved) and text.count(template.end) == len(turns)


def test_ambiguous_definitions_are_refused():
    with pytest.raises(ValueError):
        Template(reserved=("<s>", "<s>x"))
    with pytest.raises(ValueError):
        chat_format.mappings((*chat_format.LAYOUTS, Layout("other", (Turn("user", ("prompt",)), Turn("assistant", ("completion",))))))


def test_gathered_turns_keep_every_row(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, None, None, None), (2, 0, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert turns_of(chat_format.gathered_turns(table)) == {
        1: [("user", "a"), ("assistant", "b"), ("assistant", "b"), ("", "")], 2: [("user", "")]}
