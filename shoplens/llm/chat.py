"""Conversations as training text, with a mask that says which parts a model learns from.

A finite-state machine over the roles checks the order of the turns. A declarative template says
how each role's turn is marked and whether its text counts towards the loss. Everything runs as
DataFrame expressions.

A text may contain the template's own control strings. There, one more ``\\`` is put after the
first character of each (``[INST]`` becomes ``[\\INST]``, ``[\\INST]`` becomes ``[\\\\INST]``), so
texts never look like markup and are read back unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How one role's turns are written. Markers start with ``<`` or ``[``, which they hold once."""
    opens: str
    closes: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Marked turns by role, how other roles are written, and the allowed orders of roles.

    ``after`` maps each state of the machine to the roles it accepts; reading a role leads to the
    state of that name. ``start`` is the first state, and a conversation may end in any other.
    """
    turns: dict[str, Turn]
    other: Turn
    other_role: Turn
    after: dict[str, tuple[str, ...]]


CHAT = Template(
    turns={"system": Turn("[SYS]", "[/SYS]"), "user": Turn("[INST]", "[/INST]"),
           "assistant": Turn("<s>", "</s>", loss=True)},
    other=Turn("[TURN]", "[/TURN]"),
    other_role=Turn("[ROLE]", "[/ROLE]"),
    after={"start": ("system", "user"), "system": ("user", "assistant"), "user": ("assistant",),
           "assistant": ("user",)},
)


def _markers(template: Template) -> list[str]:
    return [m for t in (*template.turns.values(), template.other, template.other_role)
            for m in (t.opens, t.closes)]


def _any_of(strings: list[str]) -> str:
    return "|".join(f"\\Q{s}\\E" for s in strings)


def _control(template: Template, slashes: str) -> str:
    """Matches a control string, with ``slashes`` as pattern after its first character."""
    heads = sorted({m[0] for m in _markers(template)})
    return "|".join(f"(?<={_any_of([h])}){slashes}(?=\\\\*(?:{_any_of([m[1:] for m in _markers(template) if m[0] == h])}))"
                    for h in heads)


def escape(text: Column, template: Template = CHAT) -> Column:
    return F.regexp_replace(text, F.lit(_control(template, "")), F.lit(r"\\"))


def unescape(text: Column, template: Template = CHAT) -> Column:
    return F.regexp_replace(text, F.lit(_control(template, r"\\")), F.lit(""))


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text and loss flag, in order), ``text`` (all segments
    joined), ``n_turns`` and ``valid_order``.

    Turns are ordered by ``turn``, ties by role and text, nulls first; repeated rows stay. Null
    text and null roles count as empty. Conversations in an order that the template does not allow
    are formatted all the same, with ``valid_order`` false. Rows without ``conv_id`` form one
    conversation.
    """
    ordered = (turns.select(F.col("conv_id"), F.struct(
        F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).alias("t"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))

    allowed = F.array(*(F.lit(f"{state}>{role}") for state, roles in template.after.items() for role in roles))

    def step(state: Column, turn: Column) -> Column:
        move = F.concat(state, F.lit(">"), turn["role"])
        return F.when(F.array_contains(allowed, move), turn["role"]).otherwise(F.lit("rejected"))

    def segment(text: Column | str, loss: bool = False) -> Column:
        return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), F.lit(loss).alias("loss"))

    def written(turn: Column) -> Column:
        text, role = escape(turn["text"], template), escape(turn["role"], template)
        other = F.array(segment(template.other_role.opens), segment(role), segment(template.other_role.closes),
                        segment(template.other.opens), segment(text, template.other.loss),
                        segment(template.other.closes))
        for name, t in template.turns.items():
            other = F.when(turn["role"] == name, F.array(
                segment(t.opens), segment(text, t.loss), segment(t.closes))).otherwise(other)
        return other

    return (ordered.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        (F.aggregate("turns", F.lit("start"), step) != "rejected").alias("valid_order"),
        F.flatten(F.transform("turns", written)).alias("segments"))
        .withColumn("text", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_chats(text: Column, template: Template = CHAT) -> Column:
    """The turns (role and text) of a formatted conversation."""
    ends = [t.closes for t in (*template.turns.values(), template.other)]
    marked = F.filter(F.split(text, _any_of(ends)), lambda part: part != "")

    def turn(part: Column) -> Column:
        role_at, text_at = template.other_role, template.other
        role = F.substring_index(F.substring(part, len(role_at.opens) + 1, 2**31 - 1), role_at.closes, 1)
        body = F.substring(part, F.length(role) + len(role_at.opens + role_at.closes + text_at.opens) + 1,
                           F.lit(2**31 - 1))
        found = F.struct(unescape(role, template).alias("role"), unescape(body, template).alias("text"))
        for name, t in template.turns.items():
            found = F.when(F.startswith(part, F.lit(t.opens)), F.struct(
                F.lit(name).alias("role"),
                unescape(F.substring(part, len(t.opens) + 1, 2**31 - 1), template).alias("text"))).otherwise(found)
        return found

    return F.transform(marked, turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and describe what was read.

    ``turns_sha256`` covers the role and text of each turn, a line break after either;
    ``loss_chars`` and ``loss_sha256`` cover the texts that a model learns from, as they were
    before escaping; ``formatted_chars`` is the length of the formatted conversation.
    """
    chats = format_chats(turns)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    line = F.lit("\n")
    return (chats.withColumn("read", read_chats(F.col("text")))
            .withColumn("learned", F.array_join(learned, ""))
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("read", lambda t: F.concat(t["role"], line, t["text"], line)), ""), 256)
                    .alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("text").cast("long").alias("formatted_chars"), "valid_order"))
