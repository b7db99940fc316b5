"""Rebuild conversations from an event log and format them for training.

The log records how each message came about: streamed deltas, edits that replace
the text, and regenerations that start it afresh. Events are folded in order of
sequence number into final messages, each of which is then rendered with marks
around its role and text. Messages are folded and rendered apart, so a very long
conversation never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
#: Kinds of events after which only their own text and later deltas count.
RESTARTS = ("edit", "regenerate")


def fold(events: DataFrame) -> DataFrame:
    """Final messages ``(conv_id, message, role, text)`` of a log.

    ``events(conv_id, message, seq, kind, role, text)`` number the messages of
    a conversation and the events of the log. The text of a message is that of
    its last ``edit`` or ``regenerate`` event, or nothing, and of all later
    ``delta`` events, in order of ``seq``. An event delivered twice counts
    once. The role is the latest one given. Null texts and roles are empty.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    restart = F.max(F.when(F.col("kind").isin(*RESTARTS), F.col("seq")))
    grouped = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_set(event)).alias("events"),
        restart.alias("restart"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"),
    )
    counted = F.filter("events", lambda e: F.col("restart").isNull() | (e["seq"] >= F.col("restart")))
    return grouped.select(
        "conv_id",
        "message",
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(counted, lambda e: e["text"]), "").alias("text"),
    )


def escaped(text: Column) -> Column:
    """``text`` with a backslash before every backslash and every mark's opening."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("\\<|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\s\S])", "$1")


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Format messages; a conversation's training text is its segments in order of ``message``.

    Returns ``(conv_id, message, segment, loss_start, loss_chars)``. The last
    two give the stretch of the segment, in code points, on which a model is
    trained: the text of ``learned_role``, and nothing for other roles.
    """
    head = F.concat(F.lit(TURN), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    body = escaped(F.col("text"))
    return messages.select(
        "conv_id",
        "message",
        F.concat(head, body, F.lit(END + "\n")).alias("segment"),
        F.length(head).alias("loss_start"),
        F.when(F.col("role") == learned_role, F.length(body)).otherwise(0).alias("loss_chars"),
    )


def parse(segments: DataFrame) -> DataFrame:
    """Read messages back: ``(conv_id, message, role, text, loss_text)``, all unescaped."""
    # The possessive repeat takes a role of any length without recursion.
    pattern = r"^<\|turn\|>((?:\\[\s\S]|[^\\\n])*+)\n([\s\S]*)<\|end\|>\n$"
    loss = F.substring("segment", F.col("loss_start") + 1, F.col("loss_chars"))
    return segments.select(
        "conv_id",
        "message",
        unescaped(F.regexp_extract("segment", pattern, 1)).alias("role"),
        unescaped(F.regexp_extract("segment", pattern, 2)).alias("text"),
        unescaped(loss).alias("loss_text"),
    )
