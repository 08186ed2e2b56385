"""Formatting conversations as one training string each, with Spark expressions.

A conversation's turns are collected, sorted and written in this template,
in which adjacent turns of one role share a block::

    <|im_start|>user<|im_sep|>first text<|im_turn|>second text<|im_end|>
    <|im_start|>assistant<|im_sep|>reply<|im_end|>

(without the line break).  Inside roles and texts every ``<``, ``[`` and
backslash is followed by a backslash, so no control string of this or another
template survives in them (``</s>`` becomes ``<\\/s>``), none can arise where
text meets template, and the original comes back exactly.

The formatted string is also given as segments with a loss label, so a trainer
can mask everything but the assistant's own words without counting characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, NEXT_TURN, END = "<|im_start|>", "<|im_sep|>", "<|im_turn|>", "<|im_end|>"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def split_at(text: Column, control: str) -> Column:
    return F.split(text, control.replace("|", r"\|"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of rows (conv_id, turn, role, text).

    Turns are ordered by turn (null first), then role, then text, so rows
    that share a turn number have a fixed order; repeated rows all stay.  A
    null role or text is empty, and a null conv_id is a conversation of its
    own.  Other columns are ignored.

    Returns conv_id, ``segments`` (array of text and whether it carries loss)
    and ``formatted``, the segments' texts joined.
    """
    collected = (
        turns.select(
            "conv_id",
            F.struct(
                F.col("turn"),
                F.coalesce("role", F.lit("")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text"),
            ).alias("said"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
    )

    def written(turn: Column, at: Column) -> Column:
        """Template before the turn, depending on whose turn was before it; then its text."""
        before = F.get(F.col("said"), at - 1)["role"]
        header = F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR))
        lead = (
            F.when(at == 0, header)
            .when(before == turn["role"], F.lit(NEXT_TURN))
            .otherwise(F.concat(F.lit(END), header))
        )
        return F.array(
            F.struct(lead.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == LOSS_ROLE).alias("loss")),
        )

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = collected.select(
        "conv_id", F.concat(F.flatten(F.transform("said", written)), closing).alias("segments")
    )
    return segments.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string as an array of (role, text)."""

    def of_block(block: Column) -> Column:
        parts = split_at(block, SEPARATOR)
        role = unescape(F.replace(parts[0], F.lit(START), F.lit("")))
        return F.transform(
            split_at(parts[1], NEXT_TURN),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    blocks = F.filter(split_at(formatted, END), lambda block: block != "")
    return F.flatten(F.transform(blocks, of_block))


def read_loss_text(segments: Column) -> Column:
    """All text that carries loss, as it was before escaping."""
    masked = F.filter(segments, lambda segment: segment["loss"])
    return unescape(F.array_join(F.transform(masked, lambda segment: segment["text"]), ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what each formatted conversation holds, read back from it.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn and
    ``loss_sha256`` the text under the loss mask, so two corpora or two
    versions of a template can be compared without their texts.
    """
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return (
        format_conversations(turns)
        .select(
            "conv_id",
            read_turns(F.col("formatted")).alias("turns"),
            read_loss_text(F.col("segments")).alias("loss_text"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
