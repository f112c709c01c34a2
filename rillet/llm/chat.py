"""Format conversations for training: a state machine over roles and a declarative template.

The template gives each role its opening and closing text, whether its turns
count for the loss, and which roles may follow.  Formatting emits segments:
pieces of text, each with a loss flag.  Control characters inside a text are
escaped, so no turn can imitate a marker and the formatted text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import ship_package


@dataclass(frozen=True)
class Template:
    """How turns are written and in which order they may come.

    ``opening`` holds ``{role}``.  ``follows`` maps a role to the roles that may
    come after it; "" stands for the start of a conversation.  ``mark`` is the
    first character of every marker and must not occur elsewhere in one.
    """

    opening: str = "<turn {role}>\n"
    closing: str = "</turn>\n"
    mark: str = "<"
    escape: str = "\\"
    learned: frozenset = frozenset({"assistant"})
    follows: dict = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def protect(self, text: str) -> str:
        """Escape the characters that could begin a marker or an escape, and ``>`` and line ends of role names."""
        return text.replace(self.escape, self.escape * 2).replace(self.mark, self.escape + self.mark)

    def restore(self, text: str) -> str:
        return re.sub(re.escape(self.escape) + "(.)", r"\1", text, flags=re.S)


CHAT = Template()


class Turns:
    """State machine over the roles of one conversation."""

    def __init__(self, template: Template):
        self.template, self.last, self.valid = template, "", True

    def take(self, role: str) -> None:
        if role not in self.template.follows.get(self.last, ()):
            self.valid = False
        self.last = role


def role_name(role: str, template: Template) -> str:
    """A role as it stands in an opening: also its ``>`` is escaped, which ends the name."""
    return template.protect(role).replace(">", template.escape + ">")


def segments(role: str, text: str, template: Template = CHAT) -> list[tuple[str, bool]]:
    """The segments of one turn and whether each counts for the loss."""
    return [(template.opening.replace("{role}", role_name(role, template)), False),
            (template.protect(text), role in template.learned), (template.closing, False)]


def read_turn(parts: list[str], template: Template = CHAT) -> tuple[str, str]:
    """Role and text of a formatted turn, given as its segments."""
    before, after = template.opening.split("{role}")
    whole = "".join(parts)
    start = len(before)
    end = re.compile(r"(?:" + re.escape(template.escape) + r".|[^" + re.escape(template.escape) + r"])*?"
                     + re.escape(after), re.S).match(whole, start).end()
    return template.restore(whole[start:end - len(after)]), template.restore(whole[end:-len(template.closing)])


def _as_text() -> Column:
    """Ids go to Python as text, because pandas would turn whole numbers beside a null into floats."""
    return F.col("conv_id").cast("string")


def format_chats(rows: DataFrame, template: Template = CHAT, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """Turn rows into segments: ``conv_id, position, segment, text, loss, valid``.

    ``position`` counts the conversation's turns from 0 and ``segment`` the
    segments of a turn.  ``valid`` is false from the first turn on that the
    template doesn't allow there; such turns are still written, so the caller
    decides about them.  Null texts and roles are empty ones.  Turns are ordered
    by number (null first), then role, then text; repeated rows are turns of their
    own, and rows without a conversation id form one conversation.

    A task reads its conversations turn by turn, sorted, and holds none whole.
    """
    ship_package(rows.sparkSession)
    sorted_rows = rows.select(
        F.col(conversation).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("conv_id", _as_text())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, turns, position = object(), Turns(template), 0
        for batch in batches:
            out = []
            for key, who, said in zip(batch["conv_id"], batch["role"], batch["text"]):
                if key != current:
                    current, turns, position = key, Turns(template), 0
                turns.take(who)
                out += [(key, position, i, part, loss, turns.valid)
                        for i, (part, loss) in enumerate(segments(who, said, template))]
                position += 1
            yield pd.DataFrame(out, columns=["conv_id", "position", "segment", "text", "loss", "valid"])

    return sorted_rows.mapInPandas(
        write, "conv_id string, position long, segment int, text string, loss boolean, valid boolean"
    ).withColumn("conv_id", F.col("conv_id").cast("long"))


def digest_chats(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """Read formatted conversations back and describe each by counts and checksums.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line end, text, line end
    per turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped text that
    counts for the loss), ``formatted_chars`` and ``valid``.
    """
    ship_package(formatted.sparkSession)
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position", "segment").withColumn("conv_id", _as_text())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict | None = None
        parts: list[str] = []

        def row() -> tuple:
            return (state["id"], state["turns"], state["all"].hexdigest(), state["chars"], state["loss"].hexdigest(),
                    state["written"], state["valid"])

        for batch in batches:
            out = []
            for key, segment, text, loss, valid in zip(
                    batch["conv_id"], batch["segment"], batch["text"], batch["loss"], batch["valid"]):
                if state is None or key != state["id"]:
                    if state is not None:
                        out.append(row())
                    state = {"id": key, "turns": 0, "chars": 0, "written": 0, "valid": True,
                             "all": hashlib.sha256(), "loss": hashlib.sha256()}
                state["written"] += len(text)
                state["valid"] &= bool(valid)
                parts.append(text)
                if loss:
                    plain = template.restore(text)
                    state["chars"] += len(plain)
                    state["loss"].update(plain.encode())
                if segment == 2:
                    role, said = read_turn(parts, template)
                    state["all"].update(f"{role}\n{said}\n".encode())
                    state["turns"] += 1
                    parts = []
            yield _digests(out)
        if state is not None:
            yield _digests([row()])

    return ordered.mapInPandas(read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long, valid boolean"
                               ).withColumn("conv_id", F.col("conv_id").cast("long"))


def _digests(rows: list[tuple]) -> pd.DataFrame:
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
    return pd.DataFrame(rows, columns=columns)
