"""Logged conversations as training texts, without the snapshots that longer ones continue.

A chat log often stores a conversation again after every turn. A rolling hash over the turns
names every beginning of every conversation; those that are the beginning of a longer one,
or copies of another, are left out before the rest are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.common import stored, table

# Turns per rendered row. A longer conversation gives several rows, so that no row grows
# without bound.
PART_TURNS = 1000
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their position from 1 and two hashes of role and text."""
    content = [F.xxhash64(F.lit(seed), "role", F.col("role").isNull(), "text", F.col("text").isNull()) for seed in (1, 2)]
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", "role", "text", content[0].alias("h1"), content[1].alias("h2")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "h1", "h2")
    return turns.withColumn("position", F.row_number().over(order))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are no beginning of a longer one.

    Of equal conversations the least ``conv_id`` stays.
    """
    order = Window.partitionBy("conv_id").orderBy("position")
    rolling = [F.bit_xor(F.xxhash64("position", h)).over(order).alias(f"prefix_{h}") for h in ("h1", "h2")]
    begun = stored(
        numbered_turns(conversations).select("conv_id", "position", "h1", "h2").select(
            "conv_id", "position", *rolling, F.lead("position").over(order).isNull().alias("ended")
        ),
        "conversation-prefixes",
    )
    prefix = ["position", "prefix_h1", "prefix_h2"]
    whole = begun.where("ended").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(begun.where("not ended").select(*prefix).distinct(), prefix, "left_anti").select("conv_id")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between its marks; marks inside role or text are broken up by a space.

    A role is one line: line breaks in it become spaces.
    """

    def safe(column: Column, absent: str) -> Column:
        return F.replace(F.coalesce(column, F.lit(absent)), F.lit("<|"), F.lit("< |"))

    name = F.translate(safe(role, "unknown"), "\r\n", "  ")
    return F.concat(F.lit(OPEN), name, F.lit("\n"), safe(text, ""), F.lit(f"{CLOSE}\n"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """The maximal conversations as texts: ``(conv_id, part, n_turns, text)``.

    Turns follow their number, nulls first, then role; repeated rows are repeated turns. A
    null role reads ``unknown``, a null text is empty. Rows without a conv_id belong to no
    conversation and are left out. Every 1,000 turns begin a new part; the parts of a
    conversation joined in order are its whole text. Other columns are ignored.
    """
    turns = numbered_turns(conversations).join(maximal_conversations(conversations), "conv_id", "left_semi")
    part = F.floor((F.col("position") - 1) / PART_TURNS).cast("int").alias("part")
    line = F.struct("position", rendered_turn(F.col("role"), F.col("text")).alias("line"))
    lines = F.sort_array(F.collect_list(line))
    return turns.groupBy("conv_id", part).agg(
        F.count(F.lit(1)).alias("n_turns"), F.array_join(lines["line"], "").alias("text")
    )


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """All logged conversations as training texts."""
    return format_chats(table(spark, root, "conversations"))
