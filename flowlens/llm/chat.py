"""Render logged conversations as chat text, each conversation once.

Chat systems log the whole conversation again after every turn, so short logs are the beginnings of
longer ones.  A hash of each turn and its number is folded into a running hash of all turns so
far.  A conversation whose last running hash occurs inside a longer one is dropped; equal
conversations leave the one with the smallest id.

Turns are handled in blocks of ``BLOCK_TURNS`` turn numbers, so a conversation that makes up much
of the log is still spread over many tasks and rendered in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from flowlens.llm.common import materialize, start, table

BLOCK_TURNS = 512


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that begin no longer one, with ``n_turns`` and ``n_copies``.

    ``turns`` has ``id``, ``turn``, ``block`` and ``h1``, ``h2``, two hashes of each turn.  Running
    hashes are exclusive ors, so blocks can be folded first and their turns later."""
    folded = [F.count(F.lit(1)).alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2")]
    blocks = turns.groupBy("id", "block").agg(*folded)
    totals = blocks.groupBy("id").agg(F.sum("n").alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    earlier = W.partitionBy("id").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy("id")
    before = blocks.select(
        "id", "block", F.sum("n").over(whole).alias("total"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
        *(F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"{h}0") for h in ("h1", "h2")))
    upto = W.partitionBy("id", "block").orderBy("turn")  # turns of one number end together
    begun = turns.join(before, ["id", "block"]).select(
        "total", (F.col("n0") + F.count(F.lit(1)).over(upto)).alias("n"),
        *(F.col(f"{h}0").bitwiseXOR(F.bit_xor(h).over(upto)).alias(h) for h in ("h1", "h2")))
    begun = begun.where("n < total").select("n", "h1", "h2").distinct()
    distinct = totals.groupBy("n", "h1", "h2").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_copies"))
    return distinct.join(begun, ["n", "h1", "h2"], "left_anti").select("id", F.col("n").alias("n_turns"), "n_copies")


def render_conversations(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Chat text of every conversation that is not the beginning of a longer one.

    Returns the id, ``part`` (from 0; all but very long conversations have one), ``text``,
    ``n_turns`` and ``n_copies`` (equal conversations that this one stands for).  A turn is written as ``<|role|>``, a line
    break, its text and ``<|end|>``; ``<|`` inside a text is written ``< |``.

    Turns follow their numbers, then role and text; turns without a number come last.  Repeated
    rows count once.  A null role is ``unknown``, a null text is empty, and rows without a
    conversation id belong to no conversation and are left out.  Other columns are ignored."""
    start(conversations.sparkSession)
    turns = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.coalesce(F.col(turn_col).cast("long"), F.lit(2**62)).alias("turn"),
        F.coalesce(role_col, F.lit("unknown")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    ).withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    hashes = turns.select("id", "turn", "block", F.xxhash64("turn", "role", "text").alias("h1"),
                          F.xxhash64("text", "role", "turn", F.lit(1)).alias("h2")).distinct()
    hashes, _ = materialize(hashes, "turns")
    kept, _ = materialize(maximal_conversations(hashes), "conversations")
    line = F.transform(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))), lambda t: F.concat(
        F.lit("<|"), t["role"], F.lit("|>\n"), F.replace(t["text"], F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n")))
    parts = turns.join(kept, "id").groupBy("id", "block", "n_turns", "n_copies").agg(F.array_join(line, "").alias("text"))
    part = F.row_number().over(W.partitionBy("id").orderBy("block")) - 1
    return parts.select(F.col("id").alias(id_col), part.alias("part"), "text", "n_turns", "n_copies")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations as chat text, without those that a longer log repeats."""
    return render_conversations(table(spark, data_dir, "conversations"))
