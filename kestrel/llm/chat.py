"""Chat formatting: conversation event logs folded into final messages and rendered with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Kinds of events. All but a delta replace what their message held before.
MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"


def escape(text: Column) -> Column:
    """Text without any ``|``, which only the template's own marks contain."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)``: the messages that a log of events leaves.

    ``events`` has ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and ``text``. In order of ``seq``,
    a ``message``, ``edit`` or ``regenerate`` event sets the text of its message and a ``delta`` appends to it;
    a null text is empty. A message stands where its first event stood and has the role of its last event
    that names one. Events of equal ``seq`` are taken in order of message, kind, role and text, nulls
    first, so the result is always the same. Each conversation is shuffled once.
    """
    kept = events.select("conv_id", "seq", "message_id", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    message = Window.partitionBy("conv_id", "message_id").orderBy("seq", "kind", "role", "text")
    numbered = kept.repartition("conv_id").withColumn("at", F.row_number().over(message))
    whole = message.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    restart = F.max(F.when(F.col("kind") != DELTA, F.col("at"))).over(whole)
    parts = numbered.select(
        "conv_id", "message_id", "at", "text", F.first("seq").over(whole).alias("seq"),
        F.last("role", ignorenulls=True).over(whole).alias("role"), restart.alias("restart"),
    )
    texts = parts.where("restart is null or at >= restart").groupBy("conv_id", "message_id").agg(
        F.first("seq").alias("seq"), F.first("role").alias("role"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda p: p["text"]), "").alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy("seq", "role", "text", "message_id")
    return texts.select("conv_id", F.row_number().over(order).alias("position"), "role", "text")


def render_conversations(messages: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans)``: one text for each conversation.

    A turn reads ``<|role|>text<|end|>`` with role and text escaped; a null role is empty. ``loss_spans``
    lists start (from 1) and length, in characters, of the texts of ``learnt_role``.
    """
    marked = messages.select("conv_id", "position", "role", F.concat(F.lit("<|"), escape(F.coalesce("role", F.lit(""))), F.lit("|>")).alias("head"), escape(F.col("text")).alias("body"))
    turn = F.length("head") + F.length("body") + F.lit(len("<|end|>"))
    before = Window.partitionBy("conv_id").orderBy("position")
    placed = marked.withColumn("start", (F.sum(turn).over(before) - turn + F.length("head") + 1).cast("int"))
    learnt = F.when(F.col("role") == learnt_role, F.struct("start", F.length("body").alias("length")))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "head", "body"))), lambda t: F.concat(t["head"], t["body"], F.lit("<|end|>"))), "").alias("formatted"),
        F.array_sort(F.collect_list(learnt)).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """``array<struct<role, text>>``: the turns read back from a rendered conversation."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(F.substr(t, F.lit(3)), "|>", 1)).alias("role"),
            unescape(F.substring_index(t, "|>", -1)).alias("text"),
        ),
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format conversations from their events and describe each result by what is read back from it:
    turns, text under the loss mask, and lengths."""
    rendered = render_conversations(final_messages(events))
    learnt = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"], s["length"])))
    read = rendered.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learnt, "").alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
