r"""Chat logs folded into conversations and rendered for training.

A chat service logs events, not finished messages: a message appears, text is
streamed in deltas, a user edits a turn, an answer is generated anew. Events are
partitioned by conversation and sorted by sequence; folding them in that order
gives the messages as they finally stood. Each conversation is then written with
a template that marks its turns, together with the loss mask: the spans of the
assistant's texts.

Control strings inside a text are escaped so that reading the output back gives
the same turns: ``<|`` becomes ``<\|``, and every backslash already standing
between ``<`` and ``|`` gets one more. Other text stays as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
EVENTS = ("message", "delta", "edit", "regenerate")
CHAT = "conv_id long, formatted string, loss_spans array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_out(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_in(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Conversation:
    """Messages of one conversation while its events are applied."""

    def __init__(self):
        self.turns: list = []
        self.roles: list[str] = []
        self.texts: list[list[str]] = []

    def apply(self, kind: str, turn, role: str | None, text: str | None) -> None:
        """``message`` adds a message. The others work on the last message of their
        turn and add it if there is none: ``delta`` appends text, ``edit`` replaces
        the text, ``regenerate`` does so too and drops all later messages."""
        at = None
        if kind != "message":
            at = next((i for i in range(len(self.turns) - 1, -1, -1) if self.turns[i] == turn), None)
        if at is None:
            self.turns.append(turn), self.roles.append(role or ""), self.texts.append([text or ""])
        elif kind == "delta":
            self.texts[at].append(text or "")
        else:
            self.texts[at] = [text or ""]
            if kind == "regenerate":
                del self.turns[at + 1 :], self.roles[at + 1 :], self.texts[at + 1 :]

    def render(self) -> tuple[str, list[dict]]:
        """The formatted conversation and the spans of the assistant's texts."""
        out, spans, size = [], [], 0
        for role, parts in zip(self.roles, self.texts):
            head, text = f"{START}{_role_out(role)}\n", escape("".join(parts))
            if role == "assistant":
                spans.append({"start": size + len(head), "end": size + len(head) + len(text)})
            out += [head, text, END]
            size += len(head) + len(text) + len(END)
        return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.partition("\n")
        turns.append((_role_in(role), unescape(text.removesuffix(END))))
    return turns


def message_events(conversations: DataFrame) -> DataFrame:
    """Events for a table of finished turns (conv_id, turn, role, text)."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text")


def format_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) per conversation, from events (conv_id,
    seq, kind, turn, role, text). Spans count code points, their end is outside.

    Events of equal ``seq`` apply in the order of turn, role, kind and text; a null
    sorts first. Null texts and roles are empty, an unknown kind counts as a
    ``message``. Repeated events apply again. Events without a conv_id form one
    conversation. Other columns are ignored. Events stream through a task in their
    order, and only one conversation is in memory at a time.
    """
    ship_package(events.sparkSession)
    kind = F.when(F.col("kind").isin(*EVENTS), F.col("kind")).otherwise(F.lit("message")).alias("kind")
    columns = [F.col("conv_id").cast("long"), F.col("seq").cast("long"), kind, F.col("turn").cast("string"), "role", "text"]
    ordered = events.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "seq", F.col("turn").cast("long"), "role", "kind", "text")

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, kind, turn, role, text in zip(batch.conv_id, batch.kind, batch.turn, batch.role, batch.text):
                conv = None if pd.isna(conv) else int(conv)
                if state is None or conv != current:
                    if state is not None:
                        done.append((current, *state.render()))
                    current, state = conv, Conversation()
                state.apply(kind, turn, role, text)
            yield pd.DataFrame(done, columns=["conv_id", "formatted", "loss_spans"])
        if state is not None:
            yield pd.DataFrame([(current, *state.render())], columns=["conv_id", "formatted", "loss_spans"])

    return ordered.mapInPandas(fold, CHAT)
