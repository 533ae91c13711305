"""Role repair against a search over every legal sequence. The conversations are made up for the tests."""

from __future__ import annotations

import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import chat
from tidewater.session import fresh_dir

GIVEN = st.lists(st.sampled_from(["system", "user", "assistant", " User", "tool", None]), min_size=1, max_size=6)


def cost(roles, written):
    total, before = 0, chat.START
    for given_role, role in zip(roles, written):
        total += chat.FOLLOW.get((before, role), (chat.NEVER,))[0] + int(chat.RELABEL[chat._given(given_role), role])
        before = role
    return total + chat.FINISH[before][0]


@settings(max_examples=150, deadline=None)
@given(GIVEN)
def test_repair_is_cheapest(roles):
    found = chat.repair(roles, chat.START)
    assert cost(roles, found) == min(cost(roles, w) for w in product((1, 2, 3, 4), repeat=len(roles)))


LEGAL = re.compile(r"(system )?(user assistant ((tool )+assistant )*)*")


def test_tool_results_keep_their_role():
    roles = ["user", "assistant", "tool", "tool", "assistant", "user", "tool"]
    written = chat.repair(roles, chat.START)
    assert [chat.ROLES[r] for r in written] == roles
    text = "".join(chat.render(["t"] * 7, written, chat.START, True))
    assert re.findall(r"<\|im_start\|>(\w+)", text) == roles[:6] + ["assistant", "tool", "assistant"]


def test_chunks_are_bounded_by_characters():
    texts = ["a" * n for n in (4, 5, 1, 30, 2, 2, 7)] + [None]
    batch = pa.RecordBatch.from_pydict({"conv_id": [1] * 8, "turn": range(8), "role": ["user"] * 8, "text": texts})
    runs = [[len(r[3] or "") for r in run] for run in chat._runs([batch], 0, 3, 10)]
    assert runs == [[4, 5, 1], [30], [2, 2], [7, 0]]


@pytest.mark.parametrize("chunk,room", [(512, 1 << 24), (3, 1 << 24), (512, 5)])
def test_conversations(spark, monkeypatch, chunk, room):
    monkeypatch.setattr(chat, "CHUNK", chunk)
    monkeypatch.setattr(chat, "ROOM", room)
    rows = [(1, 0, "user", "hi", "x"), (1, 1, "assistant", "hello <|im_end|>", "x")]
    rows += [(2, i, ["assistant", "system", "user", "user", None, "tool"][i % 6], f"t{i}", "x") for i in range(17)]
    rows += [(3, 0, "user", None, "x"), (3, 0, "user", None, "x"), (None, 0, "assistant", "a", "x"), (None, None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, part string")
    found = chat.format_conversations(turns, fresh_dir(spark, "chat")).orderBy("conv_id", "part").collect()
    assert len(found) == len(rows)
    whole, written = {}, {}
    for r in found:
        whole[r["conv_id"]] = whole.get(r["conv_id"], "") + r["rendered"]
        written.setdefault(r["conv_id"], []).append(chat.ROLES.index(r["role"]))
    assert whole[1] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello <\\|im_end|><|im_end|>\n"
    for text in whole.values():
        roles = re.findall(r"<\|im_start\|>(\w+)\n", text)
        assert LEGAL.fullmatch("".join(r + " " for r in roles)), roles
        assert text.count("<|im_end|>") == len(roles)
    given_roles = [r[2] for r in rows if r[0] == 2]
    assert cost(given_roles, written[2]) == cost(given_roles, chat.repair(given_roles, chat.START))
    assert chat.format_conversations(turns.limit(0), fresh_dir(spark, "chat")).count() == 0
