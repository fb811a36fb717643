"""Formatted conversations read back.  All turns are made up for the tests."""

import hashlib
from itertools import product

import pytest
from pyspark.sql import functions as F

from staysearch.llm import chat_format, jobs
from staysearch.llm.chat_format import START, ChatTemplate, Role

TURNS = "conv_id long, turn long, role string, text string, segments int"


def formatted(spark, rows, template=chat_format.INSTRUCTIONS):
    turns = spark.createDataFrame([(*r, 0) for r in rows], TURNS)
    return {r.conv_id: r for r in chat_format.format_conversations(turns, template).select(
        "*", chat_format.formatted(F.col("segments")).alias("text"), chat_format.learned_text(F.col("segments"), template).alias("learned"))
        .select("*", chat_format.read_turns(F.col("text"), template).alias("turns")).collect()}


def test_marks_stand_around_texts(spark):
    found = formatted(spark, [(1, 1, "assistant", "hello"), (1, 0, "user", "hi"), (2, 0, "tool", "42"), (2, 1, "assistant", "<s>")])
    assert found[1].text == "[INST]hi[/INST]<s>hello</s>" and found[1].problem is None
    assert [(s.text, s.learned) for s in found[1].segments][3:] == [("<s>", False), ("hello", True), ("</s>", False)]
    assert found[2].text == "[ROLE]tool[TEXT]42[/TEXT]<s><~s></s>" and found[2].learned == "<s>"
    assert found[2].problem == "turn 0: tool after (start)"


def test_every_text_is_read_back(spark):
    """Marks, halves of marks and tildes in every combination, on both sides of other text."""
    pieces = ["<s>", "</s>", "[INST]", "<", "[", "~", "s>", "/INST]", "[TEXT]", "\n", "\\$0 é𝄞"]
    texts = ["".join(p) for p in product(pieces, repeat=3)] + [None, "", "x" * 200_000, "<~" * 20_000, "[/INST]" * 20_000]
    roles = ["user", "assistant", None, "tool[TEXT]"]
    rows = [(i // 9, i, roles[i % 4], t) for i, t in enumerate(texts)]
    found = formatted(spark, rows)
    for conv in {r[0] for r in rows}:
        mine = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in found[conv].turns] == mine
        assert found[conv].learned == "".join(text for role, text in mine if role == "assistant")


def test_order_of_roles(spark):
    orders = {1: "sua", 2: "ua", 3: "uaua", 4: "u", 5: "au", 6: "usa", 7: "uu", 8: "uaa"}
    names = {"s": "system", "u": "user", "a": "assistant"}
    found = formatted(spark, [(c, i, names[r], "t") for c, order in orders.items() for i, r in enumerate(order)])
    assert {c for c in orders if found[c].problem is None} == {1, 2, 3}
    assert found[4].problem == "turn 1: (end) after user" and found[6].problem == "turn 1: system after user"


def test_odd_rows(spark):
    rows = [(1, None, "assistant", "last"), (1, 5, "user", "b"), (1, 5, "user", "a"), (1, 5, "user", "a"), (None, 0, "user", "lost")]
    found = formatted(spark, rows)
    assert [t.text for t in found[1].turns] == ["a", "a", "b", "last"] and found[None].text == "[INST]lost[/INST]"
    assert formatted(spark, []) == {}


def test_other_templates(spark):
    pipes = ChatTemplate({"user": Role("<|user|>", "<|end_user|>", (START, "bot")), "bot": Role("<|bot|>", "<|end_bot|>", ("user",), True)}, ("bot", "user"))
    found = formatted(spark, [(1, 0, "user", "<|bot|>"), (1, 1, "bot", "<|~end_bot|>")], pipes)[1]
    assert found.problem is None and [t.text for t in found.turns] == ["<|bot|>", "<|~end_bot|>"] and found.learned == "<|~end_bot|>"
    for opening, closing in (("<a>", "<a>"), ("<a>", "x<a>"), ("<a>", ">b"), ("<", "</a>"), ("<~", "</a>")):
        with pytest.raises(ValueError):
            ChatTemplate({"user": Role(opening, closing, (START,))}, ("user",))


def test_digests_of_what_is_read_back(spark):
    rows = [(1, 0, "user", "hi", 0), (1, 1, "assistant", "é<s>", 0), (1, 2, "user", None, 0), (1, 3, "assistant", "b", 0)]
    row = jobs.conversation_texts(spark.createDataFrame(rows, TURNS)).first()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert row.turns_sha256 == sha("user\nhi\nassistant\né<s>\nuser\n\nassistant\nb\n") and row.n_turns == 4
    assert (row.loss_chars, row.loss_sha256) == (5, sha("é<s>b")) and row.formatted_chars == len("[INST]hi[/INST]<s>é<~s></s>[INST][/INST]<s>b</s>")
