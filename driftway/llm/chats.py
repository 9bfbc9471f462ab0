"""Logged chats as training text, each conversation once.

A chat client that logs after every reply writes the same conversation again and again, each time a
little longer.  Only the longest snapshot is worth keeping.  Every turn gets a rolling hash of the
conversation up to it; a conversation whose last hash occurs as an inner hash of another one is a
prefix of that one and is dropped by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of the conversations that are no prefix of a longer one.

    ``turns`` has conv_id, turn, role and text.  Turns are compared in order of turn number, by role and
    text, whatever the numbers are; repeated rows of a turn count once.  Of equal conversations the one
    with the smallest conv_id stays, and n_copies counts them.  Turns without conv_id belong to no
    conversation and are left out.
    """
    numbered = (turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.isnull("role"), "role", F.isnull("text"), "text").alias("said")).distinct())
    in_order = Window.partitionBy("conv_id").orderBy("turn", "said")
    until = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The position is part of each turn's hash, so the sum depends on the order of the turns.
    hashed = (numbered.withColumn("position", F.row_number().over(in_order))
              .withColumn("prefix", F.sum(F.xxhash64("position", "said").cast("decimal(38,0)")).over(until))
              .withColumn("last", F.lead("said").over(in_order).isNull()))
    whole = hashed.filter("last").groupBy("position", "prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    inner = hashed.filter("NOT last").select("position", "prefix").distinct()
    return (whole.join(inner, ["position", "prefix"], "left_anti")
            .select("conv_id", F.col("position").cast("long").alias("n_turns"), "n_copies"))


def render_conversations(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """(conv_id, n_turns, n_copies, chat): each maximal conversation as one text.

    A turn is written as its start mark and role, a line feed, the text, the end mark and a line feed.
    A missing role is written as ``unknown``, a missing text as nothing.  Marks inside a text lose their
    first character, so no text can open or close a turn.
    """
    text = F.coalesce("text", F.lit(""))
    for mark in (start, end):
        text = F.replace(text, F.lit(mark), F.lit(mark[1:]))
    written = turns.select("conv_id", "turn", F.xxhash64(F.isnull("role"), "role", F.isnull("text"), "text").alias("said"), F.concat(
        F.lit(start), F.coalesce("role", F.lit("unknown")), F.lit("\n"), text, F.lit(end + "\n")).alias("written"))
    kept = written.join(maximal_conversations(turns), "conv_id")
    return (kept.groupBy("conv_id", "n_turns", "n_copies")
            .agg(F.array_sort(F.collect_set(F.struct("turn", "said", "written"))).alias("turns"))
            .select("conv_id", "n_turns", "n_copies", F.array_join("turns.written", "").alias("chat")))
