"""Conversations rebuilt from event logs and rendered for training.

A chat log records how messages came about, not what they are: text arrives in streamed
pieces, users edit what they wrote, assistants answer again. Folding the events of each
message in their order gives its final text; the messages of a conversation are then
rendered with a template that marks turns and the text to learn from.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.llm.frames import map_rows

#: Kinds of events. The first adds to a message's text; the others start it anew.
DELTA, EDIT, REGENERATE, START = "delta", "edit", "regenerate", "start"

_TURN, _END = "<|turn|>", "<|end|>"
#: Strings that steer some model or this template; inside texts they are broken up.
CONTROL = (_TURN, _END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROL))


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more into those that look escaped."""
    return _PLAIN.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def render(turns: list[tuple[str, str]], learn: tuple[str, ...] = ("assistant",)) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the places of the texts to learn from."""
    parts, at, mask = [], 0, []
    for role, text in turns:
        head, text = f"{_TURN}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n", escape(text)
        at += len(head)
        if role in learn:
            mask.append((at, at + len(text)))
        at += len(text) + len(_END)
        parts += head, text, _END
    return "".join(parts), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for part in formatted.split(_TURN)[1:]:
        role, _, text = part.removesuffix(_END).partition("\n")
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)))
    return turns


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of the events ``(conv_id, message, seq, kind, role, text)``.

    The events of a message are taken by ``seq``. ``start``, ``edit`` and ``regenerate``
    replace its text by theirs, ``delta`` adds to it; its role is the last one given. The
    text of an event may be null, which adds nothing. Events that repeat in all columns
    count once; of other events with equal ``seq``, replacing ones come first, then by text.
    Returns ``(conv_id, message, role, text)``. A message is put together by itself, so a long
    conversation does not meet in one place here.
    """
    key = ["conv_id", "message"]
    adds = F.coalesce(F.col("kind") == DELTA, F.lit(False))
    event = F.struct("seq", adds.alias("adds"), F.coalesce("text", F.lit("")).alias("text"), F.col("role").alias("role"))
    folded = events.groupBy(*key).agg(F.sort_array(F.collect_set(event)).alias("events"))
    size, restart = F.size("events"), F.array_position(F.reverse(F.col("events.adds")), False)
    since = F.when(restart > 0, size - restart + 1).otherwise(1)
    text = F.array_join(F.slice(F.col("events.text"), since.cast("int"), size), "")
    roles = F.array_compact(F.col("events.role"))
    return folded.select(*key, F.when(F.size(roles) > 0, F.element_at(roles, -1)).alias("role"), text.alias("text"))


def format_conversations(messages: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation of ``(conv_id, message, role, text)``: its formatted text.

    Messages stand in the order of ``message``, nulls first, then by role and text. A null
    role or text is empty. ``mask`` lists the places (first character, end) of the texts of
    the roles in ``learn``; they hold escaped text and no marks.
    """
    turn = F.struct("message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def make():
        def work(rows: pa.RecordBatch) -> list:
            done = [render([(t["role"], t["text"]) for t in turns], learn) for turns in rows.column(1).to_pylist()]
            mask = [[{"start": a, "end": b} for a, b in places] for _, places in done]
            return [pa.array([text for text, _ in done], pa.string()), pa.array(mask, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]

        return work

    return map_rows(chats, make, "formatted string, mask array<struct<start: int, end: int>>").drop("turns")
