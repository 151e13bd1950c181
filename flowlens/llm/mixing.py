"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key and divides it by its quality weight; taking
documents in key order up to a budget is a weighted sample (Efraimidis and Spirakis).  A source whose
target exceeds its size is taken whole as often as it fits, and only the rest is sampled.

Running sums follow the keys through ranges that each hold about one in ``PARTS`` of a source's
documents at most: totals of the ranges are summed first, so a source that holds most of the
corpus is still sorted by many tasks.  Everything
is a DataFrame expression; no row passes through Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from flowlens.llm.common import materialize, start, table

PARTS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def clean_share(text: Column) -> Column:
    """Quality weight of a text: the share of letters and spaces, 0.1 at least."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(1 - F.try_divide(other, F.length(text)), F.lit(0.1)))


def key_range(key: Column) -> Column:
    """The number of a key's range, rising with the key.

    The logarithm of an exponential draw has a density of 1 / e at most, whatever weight it is
    divided by, so ranges of e / ``PARTS`` of the logarithm stay small for any mix of weights."""
    return F.floor(F.log(key) * (PARTS / math.e)).cast(T.IntegerType())


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Each source's ``target`` (``source, source_size``; one row per source).

    Sources by name, null last, take the weights in turn and split ``share`` times the total
    size.  No target exceeds ``most`` times its source's size; what is over is shared again.
    Sources fill up in the order of limit / weight, which gives the common level directly."""
    everything = W.partitionBy()
    order = everything.orderBy(F.col("source").asc_nulls_last())
    limited = sizes.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1),
        "limit": F.col("source_size") * float(most),
        "total": F.sum("source_size").over(everything) * float(share),
    }).withColumn("full_at", F.col("limit") / F.col("weight"))
    before = everything.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = limited.withColumn("level", level)
    open_level = F.min_by(F.when(F.col("full_at") > F.col("level"), F.col("level")),
                          F.when(F.col("full_at") > F.col("level"), F.col("full_at"))).over(everything)
    target = F.least("limit", F.coalesce(F.col("weight") * open_level, F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 7) -> DataFrame:
    """How often each document enters a mix of ``share`` times the words of all sources.

    Returns one row per input row: id, source, ``size`` in words, ``source_size``, ``target``
    (both of its source), ``copies`` and ``taken`` (``copies * size``).  The document at the
    edge of a budget is taken if more than half of it fits.  The draw depends on the id, the
    text and the seed only, so reruns agree.  A null source is a source; a null or empty text
    has size 0.  Repeated rows are mixed as rows of their own.  Other columns are ignored."""
    start(docs.sparkSession)
    text = F.col(text_col)
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        word_count(text).alias("size"), (-F.log(draw) / clean_share(text)).alias("key"),
    ).withColumn("part", key_range(F.col("key")))
    sized, _ = materialize(sized, "sizes")

    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, most)
    earlier = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    parts = parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
    parts = parts.select("p.source", "p.part", "before", "source_size", "target")

    rows = sized.alias("d").join(
        parts.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.part") == F.col("p.part"))
    ).select("d.*", "before", "source_size", "target")
    inside = W.partitionBy("source", "part").orderBy("key", "id", "size").rowsBetween(W.unboundedPreceding, -1)
    position = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rows = rows.withColumn("epochs", epochs)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    copies = (F.col("epochs") + F.when(position < rest, 1).otherwise(0)).cast("int")
    return rows.withColumn("copies", copies).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all documents whose sources weigh 5, 2 and 1 in turn."""
    mixed = mix_sources(table(spark, data_dir, "documents"), [5, 2, 1])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
