"""Format conversations as training text with a loss mask.

A declarative template names, for each role, the strings that open and close
a turn and whether its text carries loss. A conversation becomes a list of
segments (text, loss), whose concatenation is the training text. Roles walk a
finite-state machine; ``valid`` says whether every step was an allowed one
and the last state may end a conversation. Conversations that break the order
are formatted all the same, for the caller to drop or keep.

Control strings that occur inside a text are escaped by a backslash after
their first character, one more than the text has there already, so that
formatted text always splits into the turns it was made of and every text
reads back exactly (:func:`read_turns`).

Nulls and odd rows: null texts and roles count as empty; turns without a
number come first; repeated rows are turns of their own, ordered by role and
text among equal turn numbers; turns with a null conversation id form one
conversation. Empty tables give empty results, further columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How one role's turns are written; ``loss`` marks text to learn from."""

    opens: str
    closes: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Roles, their marks, and the order in which they may speak."""

    turns: dict[str, Turn] = field(
        default_factory=lambda: {
            "system": Turn("[SYS]", "[/SYS]"),
            "user": Turn("[INST]", "[/INST]"),
            "assistant": Turn("<s>", "</s>", loss=True),
        }
    )
    #: Marks of a role that ``turns`` does not list: opening, between its name and text, closing.
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    #: Allowed steps of the state machine, from one role to the next.
    steps: tuple[tuple[str, str], ...] = (
        ("start", "system"),
        ("start", "user"),
        ("system", "user"),
        ("user", "assistant"),
        ("assistant", "user"),
    )
    #: Roles that may end a conversation.
    ends: tuple[str, ...] = ("user", "assistant")

    def controls(self) -> list[str]:
        return [m for t in self.turns.values() for m in (t.opens, t.closes)] + list(self.other)


CHAT = ChatTemplate()


def _quoted(text: str) -> str:
    return "".join(c if c.isalnum() or c == "/" else "\\" + c for c in text)


def escaped(text: Column, template: ChatTemplate = CHAT) -> Column:
    """``text`` without control strings: each gets one more backslash after its first character."""
    for first in sorted({c[0] for c in template.controls()}):
        rest = "|".join(_quoted(c[1:]) for c in template.controls() if c[0] == first)
        text = F.regexp_replace(text, rf"({_quoted(first)})(\\*)({rest})", r"$1\\$2$3")
    return text


def unescaped(text: Column, template: ChatTemplate = CHAT) -> Column:
    """The inverse of :func:`escaped`."""
    for first in sorted({c[0] for c in template.controls()}):
        rest = "|".join(_quoted(c[1:]) for c in template.controls() if c[0] == first)
        text = F.regexp_replace(text, rf"({_quoted(first)})\\(\\*)({rest})", r"$1$2$3")
    return text


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """Segments of one turn: opening, text, closing."""

    def parts(opens: Column, text: Column, closes: str, loss: bool) -> Column:
        piece = lambda c, on: F.struct(c.alias("text"), F.lit(on).alias("loss"))
        return F.array(piece(opens, False), piece(text, loss), piece(F.lit(closes), False))

    opens, between, closes = template.other
    name = F.concat(F.lit(opens), escaped(turn["role"], template), F.lit(between))
    text = escaped(turn["text"], template)
    known = [(turn["role"] == role, parts(F.lit(t.opens), text, t.closes, t.loss)) for role, t in template.turns.items()]
    out = F.when(*known[0])
    for condition, segments in known[1:]:
        out = out.when(condition, segments)
    return out.otherwise(parts(name, text, closes, False))


def _is_valid(roles: Column, template: ChatTemplate) -> Column:
    """Runs the state machine over the roles; a step that is not allowed leads to a state without exit."""
    allowed = F.array(*(F.lit(f"{a}>{b}") for a, b in template.steps))
    end = F.aggregate(roles, F.lit("start"), lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role).otherwise(F.lit("stuck")))
    return end.isin(*template.ends)


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per conversation: (conv_id, formatted, segments, valid).

    ``turns`` holds (conv_id, turn, role, text). ``segments`` are the pieces of
    ``formatted`` in order, each with its loss flag.
    """
    clean = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(clean)).alias("turns"))
    return talks.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        _is_valid(F.col("turns.role"), template).alias("valid"),
    ).select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "valid")


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns of a formatted text: array of (role, text)."""
    opens, between, closes = template.other
    roles = "|".join(rf"{_quoted(t.opens)}.*?{_quoted(t.closes)}" for t in template.turns.values())
    found = F.regexp_extract_all(formatted, F.lit(rf"(?s){roles}|{_quoted(opens)}.*?{_quoted(closes)}"), F.lit(0))

    def turn(piece: Column) -> Column:
        inner = lambda start, end: unescaped(F.substring(piece, F.lit(len(start) + 1), F.length(piece) - len(start) - len(end)), template)
        pair = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
        named = F.instr(piece, between)
        other = pair(
            unescaped(F.substring(piece, F.lit(len(opens) + 1), named - len(opens) - 1), template),
            unescaped(F.substring(piece, named + len(between), F.length(piece) - named - len(between) - len(closes) + 1), template),
        )
        known = [(F.startswith(piece, F.lit(t.opens)), pair(F.lit(role), inner(t.opens, t.closes))) for role, t in template.turns.items()]
        out = F.when(*known[0])
        for condition, value in known[1:]:
            out = out.when(condition, value)
        return out.otherwise(other)

    return F.transform(found, turn)


def conversation_digest(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """What the formatted conversations hold, read back from them.

    Per conversation: number of turns, hash of all roles and texts, length and
    hash of the text under the loss mask, length of the formatted text, and
    whether the roles kept their order.
    """
    read = format_conversations(turns, template).select(
        "conv_id",
        "valid",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("read"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "").alias("learned"),
    )
    plain = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(plain, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )
