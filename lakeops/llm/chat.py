"""Chat logs folded into final messages and rendered as training text.

A log holds events in sequence: streamed pieces of a message, edits that replace what a
message said, and regenerations that start it anew. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


def final_messages(events: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has conv_id, message (its place in the conversation), seq, action, role and
    text. In order of ``seq``, a ``delta`` appends to its message; an ``edit`` or a
    ``regenerate`` drops what the message said before and starts it with its own text.
    NULL texts are empty; the role is that of the first event that has one, or empty.
    Events of one sequence number are taken in order of their text.
    """
    text = F.coalesce("text", F.lit(""))
    folded = events.groupBy("conv_id", "message").agg(
        F.max(F.when(F.col("action") != "delta", F.col("seq"))).alias("restart"),
        F.sort_array(F.collect_list(F.struct("seq", text.alias("text")))).alias("pieces"),
        F.coalesce(F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
    )
    lasting = F.filter("pieces", lambda p: F.col("restart").isNull() | (p["seq"] >= F.col("restart")))
    return folded.select("conv_id", "message", "role", F.array_join(lasting["text"], "").alias("text"))


def escaped(text: Column) -> Column:
    """The text without ``<`` and ``"``, which only the template itself may contain."""
    for sign, name in (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(sign), F.lit(name))
    return text


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    for sign, name in (('"', "&quot;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(name), F.lit(sign))
    return text


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    Every turn is ``<turn role="...">text</turn>`` and a line feed. ``loss_spans`` are the
    (start, length) ranges of the assistant's texts in ``formatted``, in code points.
    """
    head = F.concat(F.lit('<turn role="'), escaped(F.col("role")), F.lit('">'))
    body = escaped(F.col("text"))
    turns = messages.select(
        "conv_id", "message", (F.col("role") == "assistant").alias("learned"), F.length(head).alias("head_size"),
        F.length(body).alias("body_size"), F.concat(head, body, F.lit(TURN_END)).alias("turn"),
    )
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("turn_start", F.coalesce(F.sum(F.length("turn").cast("long")).over(before), F.lit(0)))
    span = F.struct((F.col("turn_start") + F.col("head_size")).alias("start"), F.col("body_size").alias("length"))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", "turn", F.when(F.col("learned"), span).alias("span")))).alias("turns")
    )
    return whole.select(
        "conv_id", F.array_join(F.col("turns")["turn"], "").alias("formatted"),
        F.filter(F.col("turns")["span"], lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    turns = F.split(formatted, TURN_END)
    return F.transform(
        F.slice(turns, F.lit(1), F.size(turns) - 1),
        lambda t: F.struct(
            unescaped(F.regexp_extract(t, '^<turn role="([^"]*)"', 1)).alias("role"),
            unescaped(F.substr(t, F.instr(t, ">") + 1)).alias("text"),
        ),
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as the assistant wrote it."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, s["length"]))), ""
    )
