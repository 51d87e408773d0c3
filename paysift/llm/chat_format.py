"""Chat conversations as training text, with a loss flag for every segment.

A declarative template names the strings around a turn, the roles whose text is
learned, and the order in which roles may follow one another.  A finite-state
machine walks each conversation's roles and reports whether their order is
valid; every conversation is formatted either way.  Control strings inside
texts are escaped, so ``read_turns`` gives back exactly what went in.

Odd input: a null text or role counts as empty; turns are ordered by number,
then role, then text, and repeated rows are turns of their own; rows without a
conv_id form one conversation; an empty table gives an empty result; columns
other than conv_id, turn, role and text are not read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Strings that mark turns, the learned roles, and the roles allowed after each role."""

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last_roles: tuple[str, ...] = ("assistant",)

    def escapes(self) -> list[tuple[str, str]]:
        """Replacements in the order in which to apply them; the backslash comes first."""
        return [("\\", "\\b"), (self.turn_start, "\\s"), (self.turn_end.strip(), "\\e"),
                (self.role_end, "\\r")]


def _replace(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _unescape(text: Column, template: ChatTemplate) -> Column:
    return _replace(text, [(new, old) for old, new in reversed(template.escapes())])


def _order_is_valid(roles: Column, template: ChatTemplate) -> Column:
    steps = [(state, role) for state, after in template.next_roles.items() for role in after]

    def step(state: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for before, after in steps:
            allowed = allowed | ((state == before) & (role == after))
        return F.when(allowed, role).otherwise(F.lit("invalid"))

    return F.aggregate(roles, F.lit(""), step).isin(*template.last_roles)


def format_chats(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, valid_order, segments (text, learned) and formatted."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    # Role names end at the first role_end; in texts that string needs no escape.
    turns = rows.select(
        "conv_id", F.struct("turn", role.alias("role"),
                            _replace(text, template.escapes()[:3]).alias("body"),
                            _replace(role, template.escapes()).alias("name")).alias("turn"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def segment(value: Column, learned: Column) -> Column:
        return F.struct(value.alias("text"), learned.alias("learned"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn_start), t["name"], F.lit(template.role_end)), F.lit(False)),
        segment(t["body"], t["role"].isin(*template.learned_roles)),
        segment(F.lit(template.turn_end), F.lit(False)))))
    return (chats.select("conv_id", _order_is_valid(F.col("turns.role"), template).alias("valid_order"),
                         segments.alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    parts = F.split(formatted, re.escape(template.turn_end), -1)

    def turn(part: Column) -> Column:
        name = F.substring_index(part, template.role_end, 1)
        body = F.substring(part, F.length(name) + len(template.role_end) + 1, F.length(part))
        start = F.lit(len(template.turn_start) + 1)
        return F.struct(
            _unescape(F.substring(name, start, F.length(name)), template).alias("role"),
            _unescape(body, template).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: _unescape(s["text"], template)), "")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the formatted text."""
    chats = format_chats(rows).select(
        "conv_id", "valid_order", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars", "valid_order")
