"""Conversations as training text: each turn between its role's marks, and only chosen roles learned.

A template declares for every role the marks around its texts, which roles it
may follow, and whether a model learns its texts.  The roles and what may
follow what form a state machine that checks the order of turns.  Marks that a
text itself contains are escaped, so formatted text can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, functions as F

#: States before the first turn and behind the last.
START, END = "(start)", "(end)"


@dataclass(frozen=True)
class Role:
    """Marks around a role's texts, the states it may follow, and whether its texts are learned."""

    opening: str
    closing: str
    follows: tuple[str, ...]
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Roles by name, and those that may end a conversation.

    Turns of any other role are formatted too: their role stands between the
    first two marks of ``other``, their text between the last two.
    """

    roles: Mapping[str, Role]
    ends: tuple[str, ...]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    marks: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        marks = tuple(m for r in self.roles.values() for m in (r.opening, r.closing)) + self.other
        if len(set(marks)) < len(marks) or any(len(m) < 2 or "~" in m for m in marks):
            raise ValueError("marks must differ, have two characters or more and no tilde")
        for a, b in permutations(marks, 2):
            if a in b or any(a.endswith(b[:n]) for n in range(1, len(b))):
                raise ValueError(f"marks {a} and {b} overlap")
        object.__setattr__(self, "marks", marks)


INSTRUCTIONS = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", follows=(START,)),
        "user": Role("[INST]", "[/INST]", follows=(START, "system", "assistant")),
        "assistant": Role("<s>", "</s>", follows=("user",), learned=True),
    },
    ends=("assistant",),
)


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """One row per conversation: conv_id, segments and problem.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  ``segments`` are
    structs of text and learned; joined, their texts are the formatted
    conversation.  ``problem`` says which turn breaks the order of roles
    first, or is null.  Such conversations are formatted like the others.

    Turns stand in order of ``turn``, those without one last; equal ones are
    ordered by role and text, and repeated rows are turns of their own.  A null text or
    role is empty.  Rows without a conv_id form one conversation.  A
    conversation becomes one row, so it has to fit into one.
    """
    turn = F.struct(F.col("turn").isNull().alias("unplaced"), "turn",
                    *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        _order_problem(F.transform("turns", lambda t: t["role"]), template).alias("problem"))


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """The marks and the text of one turn, with whether each is learned."""
    segment = lambda text, learned=False: F.struct(text.alias("text"), F.lit(learned).alias("learned"))
    text = escape(turn["text"], template.marks)
    opening, middle, closing = map(F.lit, template.other)
    other = F.array(segment(F.concat(opening, escape(turn["role"], template.marks), middle)), segment(text), segment(closing))
    return _by_role(turn["role"], other, {
        name: F.array(segment(F.lit(r.opening)), segment(text, r.learned), segment(F.lit(r.closing)))
        for name, r in template.roles.items()})


def _by_role(role: Column, otherwise: Column, values: Mapping[str, Column]) -> Column:
    first, *rest = values.items()
    return reduce(lambda found, item: found.when(role == item[0], item[1]), rest, F.when(role == first[0], first[1])).otherwise(otherwise)


def _order_problem(roles: Column, template: ChatTemplate) -> Column:
    """Run the roles through the state machine of the template; say where it stops."""
    steps = [F.array(F.lit(before), F.lit(name)) for name, r in template.roles.items() for before in r.follows]
    ends = [F.array(F.lit(name), F.lit(END)) for name in template.ends]
    allowed = F.array(*steps, *ends)

    def step(state: Column, role: Column) -> Column:
        fits = F.array_contains(allowed, F.array(state["role"], role))
        stopped = F.concat(F.lit("turn "), state["turns"].cast("string"), F.lit(": "), role, F.lit(" after "), state["role"])
        return F.struct(role.alias("role"), (state["turns"] + 1).alias("turns"),
                        F.coalesce(state["problem"], F.when(~fits, stopped)).alias("problem"))

    start = F.struct(F.lit(START).alias("role"), F.lit(0).alias("turns"), F.lit(None).cast("string").alias("problem"))
    return F.aggregate(F.concat(roles, F.array(F.lit(END))), start, step, lambda state: state["problem"])


def escape(text: Column, marks: Iterable[str]) -> Column:
    """Put a tilde behind the first character of every mark in ``text``; marks that have tildes there get one more."""
    return F.regexp_replace(text, "|".join(f"{re.escape(m[0])}(?=~*{re.escape(m[1:])})" for m in marks), "$0~")


def unescape(text: Column, marks: Iterable[str]) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, "|".join(f"(?<={re.escape(m[0])})~(?=~*{re.escape(m[1:])})" for m in marks), "")


def formatted(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: ChatTemplate = INSTRUCTIONS) -> Column:
    """All text that is learned, as it was before it was formatted."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"], template.marks)), "")


def read_turns(text: Column, template: ChatTemplate = INSTRUCTIONS) -> Column:
    """The turns of a formatted conversation, as structs of role and text."""
    any_of = lambda marks: "(?:" + "|".join(map(re.escape, marks)) + ")"
    role_mark, text_mark, end_mark = template.other
    closings = any_of([r.closing for r in template.roles.values()] + [end_mark])
    openings = any_of([r.opening for r in template.roles.values()] + [role_mark])
    found = F.regexp_extract_all(text, F.lit(f"(?s){openings}.*?{closings}"), F.lit(0))

    def inner(turn: Column, opening: str, closing: str) -> Column:
        return unescape(F.substring(turn, F.lit(len(opening) + 1), F.length(turn) - len(opening) - len(closing)), template.marks)

    def read(turn: Column) -> Column:
        struct = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
        role = F.substring_index(turn, text_mark, 1)
        at = F.length(role) + len(text_mark)
        other = struct(unescape(F.substring(role, F.lit(len(role_mark) + 1), F.length(role)), template.marks),
                       unescape(F.substring(turn, at + 1, F.length(turn) - at - len(end_mark)), template.marks))
        kinds = [(r.opening, struct(F.lit(name), inner(turn, r.opening, r.closing))) for name, r in template.roles.items()]
        return reduce(lambda rest, kind: F.when(F.startswith(turn, F.lit(kind[0])), kind[1]).otherwise(rest), kinds, other)

    return F.transform(found, read)
