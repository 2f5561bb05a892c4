"""Chat logs as training text: rebuild messages from their events, then render them with a loss mask.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
# What marks turns in common chat templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>,
# <start_of_turn>, <end_of_turn>. A backslash after the first character takes the meaning away.
CONTROL = r"(<(?=\||/?s>|</?SYS>>|start_of_turn>|end_of_turn>)|\[(?=/?INST\]))"


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` restores it."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Rebuild final messages from an event log: ``conv_id``, ``message`` (from 1), ``role`` and ``text``.

    ``events`` has ``conv_id``, ``seq``, ``kind``, ``role`` and ``text``. A ``message`` event opens a
    message with its text, a ``delta`` adds to the latest one, an ``edit`` replaces its text, and
    ``regenerate`` drops it in favour of what follows. Null texts count as empty. Events with the
    same ``seq`` are ordered by kind, openings first, then role and text; events before the first
    opening make a message of their own. Other columns are ignored.
    """
    text, opens = F.coalesce(F.col("text"), F.lit("")), F.coalesce(F.col("kind") == "message", F.lit(False))
    order = ["seq", "follows", "role", "text"]
    log = events.select("conv_id", "seq", "kind", "role", text.alias("text"), (~opens).cast("int").alias("follows"))
    by_log = Window.partitionBy("conv_id").orderBy(*order)
    ordered = log.withColumn("step", F.row_number().over(by_log)).withColumn(
        "message", F.greatest(F.lit(1), F.sum(1 - F.col("follows")).over(by_log.rowsBetween(Window.unboundedPreceding, 0))))
    starts = F.when(F.col("kind").isin("message", "edit", "regenerate"), F.col("step"))
    by_message = Window.partitionBy("conv_id", "message")
    return (ordered.withColumn("since", F.coalesce(F.max(starts).over(by_message), F.lit(0)))
            .withColumn("role", F.first("role").over(by_message.orderBy("step")))
            .where(F.col("step") >= F.col("since")).groupBy("conv_id", "message").agg(
                F.first("role").alias("role"),
                F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("step", "text"))), lambda e: e["text"]), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    A turn is its start mark, the role, a line break, the text and the end mark. Control strings in
    texts and roles are escaped, line breaks in roles become spaces, and a null role is empty.
    ``loss_spans`` holds start and end, in characters of ``formatted``, of every assistant text.
    """
    head = F.concat(F.lit(START), escaped(F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")), F.lit("\n"))
    parts = messages.select("conv_id", "message", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    length = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("at", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head"))
    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.length("body")).alias("end"))
    turns = F.array_sort(F.collect_list(F.struct("message", F.concat("head", "body", F.lit(END)).alias("turn"))))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(turns, lambda t: t["turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("role") == TRAINED_ROLE, span))).alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, F.lit(r"<\|im_end\|>\n")), lambda part: part != "")
    return F.transform(turns, lambda part: F.struct(
        unescaped(F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(part, F.instr(part, "\n") + 1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Whole turns as events; rows that repeat a turn stay messages of their own."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result, one row each.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_chars`` and
    ``loss_sha256`` describe the text under the loss mask. An empty table gives no rows.
    """
    rendered = render(fold_events(conversation_events(conversations)))
    read = rendered.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
                           loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
