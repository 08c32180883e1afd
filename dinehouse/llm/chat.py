"""Formats conversations for training after a declarative template.

A finite-state machine over the roles checks the order of turns.  The output is
a list of text segments, each with a flag that says whether its tokens count in
the loss.  Control strings inside texts are escaped, and can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, whose texts are learned, and which role may follow.

    `moves` maps a state and a role to the next state; `ends` are the states in
    which a conversation may stop.  `reserved` are further strings that mean
    something to the model.  All control strings start with ``<`` or ``[`` and
    hold neither of these again.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    learned: tuple[str, ...] = ("assistant",)
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "ready", ("start", "user"): "asked", ("ready", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked",
    })
    ends: tuple[str, ...] = ("answered",)

    def _rests(self) -> str:
        controls = (self.turn, self.text, self.end, *self.reserved)
        if any(c[0] not in "<[" or re.search(r"[<\[]", c[1:]) for c in controls):
            raise ValueError("control strings start with < or [ and hold neither of them again")
        return "|".join(re.sub(r"([^\w])", r"\\\1", c[1:]) for c in controls)

    def escaped(self, text: Column) -> Column:
        """One more backslash after the first character of each control string."""
        return F.regexp_replace(text, rf"([<\[])(\\*)({self._rests()})", r"$1\\$2$3")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"([<\[])\\(\\*)({self._rests()})", "$1$2$3")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row a conversation: ``conv_id, valid, segments``.

    `turns` has ``conv_id, turn, role, text``; turns of equal number stand in
    order of role and text, null first.  Null roles and texts count as empty.
    `valid` says whether the roles follow the template's machine from its start
    to an end; an invalid conversation is formatted all the same.
    """
    moves = F.create_map(*[F.lit(x) for (state, role), to in template.moves.items()
                           for x in (f"{state} {role}", to)])
    said = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ))).alias("said"))
    last = F.aggregate(
        "said", F.lit("start"),
        lambda state, t: F.coalesce(F.get(F.map_values(F.map_filter(
            moves, lambda k, _: k == F.concat(state, F.lit(" "), t["role"]))), F.lit(0)), F.lit("error")),
    )

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.turn), template.escaped(t["role"]), F.lit(template.text))
        parts = [(head, F.lit(False)), (template.escaped(t["text"]), t["role"].isin(*template.learned)),
                 (F.lit(template.end), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return said.select(
        "conv_id", last.isin(*template.ends).alias("valid"),
        F.flatten(F.transform("said", segments)).alias("segments"),
    )


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Reads formatted conversations back from their segments.

    Returns ``conv_id, valid, formatted, turns, learned``: the whole text, its
    turns with ``role`` and ``text``, and the texts under the loss mask.
    """
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    quoted = {k: rf"\Q{getattr(template, k)}\E" for k in ("turn", "text", "end")}

    def turn(part: Column) -> Column:
        halves = F.split(part, quoted["text"])
        return F.struct(
            template.unescaped(F.get(halves, F.lit(0))).alias("role"),
            template.unescaped(F.get(F.split(F.get(halves, F.lit(1)), quoted["end"]), F.lit(0))).alias("text"),
        )

    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescaped(s["text"]))
    return formatted.select("conv_id", "valid", whole.alias("formatted"), learned.alias("learned")).withColumn(
        "turns", F.transform(F.filter(F.split("formatted", quoted["turn"]), lambda _, i: i > 0), turn),
    )


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What a formatted conversation says, in digests read back from the output."""
    read = read_conversations(format_conversations(turns, template), template)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid",
    )
