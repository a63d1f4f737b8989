"""Chat formatting from a declarative template.

A template names the marks around turns, the roles whose words are learned, and
the order that turns may take, as a state machine over roles.  Control strings
inside the turns' own text are broken by a backslash, which can be undone, so a
formatted conversation always splits back into the turns it was made from.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written.

    A turn reads ``turn_mark role text_mark text end_mark``.  ``next_roles``
    maps a role, or ``start``, to the roles that may follow it, and
    ``final_roles`` may end a conversation.  ``other_controls`` are strings that
    a tokenizer treats specially besides the marks.
    """

    turn_mark: str = "<|turn|>"
    text_mark: str = "<|text|>"
    end_mark: str = "<|end|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    final_roles: tuple[str, ...] = ("assistant",)
    other_controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

    def _broken(self, slashes: str) -> str:
        """A pattern for ``slashes`` after the first character of any control string."""
        controls = (self.turn_mark, self.text_mark, self.end_mark, *self.other_controls)
        return "|".join(f"(?<={re.escape(c[0])}){slashes}(?=\\\\*{re.escape(c[1:])})" for c in controls)

    def escape(self, text: Column) -> Column:
        """``text`` with a backslash more after the first character of every control string."""
        return F.regexp_replace(text, self._broken(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._broken(r"\\"), "")


def _turn_error(turns: Column, template: ChatTemplate) -> Column:
    """The number, from 0, of the first turn out of order; the number of turns if the last may not end; else null."""
    allowed = F.create_map(*[x for state, roles in template.next_roles.items() for x in (F.lit(state), F.array(*map(F.lit, roles)))])
    start = F.struct(F.lit(START).alias("state"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("error"))

    def step(seen: Column, turn: Column) -> Column:
        known = F.coalesce(F.array_contains(F.try_element_at(allowed, seen["state"]), turn["role"]), F.lit(False))
        return F.struct(
            turn["role"].alias("state"),
            (seen["n"] + 1).alias("n"),
            F.when(seen["error"].isNull() & ~known, seen["n"]).otherwise(seen["error"]).alias("error"),
        )

    return F.aggregate(turns, start, step, lambda seen: F.when(seen["error"].isNull() & ~seen["state"].isin(*template.final_roles), seen["n"]).otherwise(seen["error"]))


def format_conversations(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (text, loss), ``formatted`` and ``turn_error``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    ordered by number, equal numbers by role and text; every row becomes a turn,
    repeated ones too.  Null texts and roles are written as empty; a null
    ``conv_id`` is a conversation of its own.  ``formatted`` is all segments in
    a row, and the loss flag marks the text to learn.  ``turn_error`` is null if
    the template's state machine accepts the roles, else the first turn that it
    rejects (the number of turns, if the conversation breaks off).
    """
    blank = F.lit("")
    turn = F.struct(F.col("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    turns = messages.select("conv_id", turn.alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        off = F.lit(False)
        head = F.concat(F.lit(template.turn_mark), template.escape(t["role"]), F.lit(template.text_mark))
        return F.array(segment(head, off), segment(template.escape(t["text"]), t["role"].isin(*template.learned_roles)), segment(F.lit(template.end_mark), off))

    segmented = turns.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"), _turn_error(F.col("turns"), template).alias("turn_error"))
    return segmented.select("conv_id", "segments", F.concat_ws("", F.transform("segments", lambda s: s["text"])).alias("formatted"), "turn_error")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made from."""
    pieces = F.split(formatted, re.escape(template.end_mark))

    def turn(piece: Column) -> Column:
        halves = F.split(F.substr(piece, F.lit(len(template.turn_mark) + 1)), re.escape(template.text_mark))
        return F.struct(template.unescape(halves[0]).alias("role"), template.unescape(halves[1]).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digest(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation, read back from its formatted text: its turns and the text under the loss mask, as counts and digests."""
    formatted = format_conversations(messages, template)
    learned = F.concat_ws("", F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])))
    read = formatted.select("conv_id", read_turns(F.col("formatted"), template).alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"), "turn_error")
    spoken = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        F.col("turn_error").isNull().alias("turns_in_order"),
    )
