"""Prepare a document table for training: filter, de-duplicate, mask, mix and encode it.

``run(spark, folder)`` applies ``STAGES`` to ``documents`` of the folder.  A stage takes the
session, the documents its predecessor kept and the folder, and returns documents with the
same columns; the last one adds each text's piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import materialize, table
from flowlens.llm.jaccard import jaccard_components
from flowlens.llm.mixing import mix_sources
from flowlens.llm.personal import mask_personal_data
from flowlens.llm.pieces import default_model, encode_pieces
from flowlens.llm.quality import score_quality, train_quality


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely of poor quality than not, as ``labels`` marks it."""
    model = train_quality(docs, table(spark, data_dir, "labels"))
    return score_quality(docs, model, score_col="_score").where("_score >= 0.5").drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80% of their five-word shingles, keep the one with the smallest
    id.  Different texts under one id are compared like any others, so both stay unless they are
    near duplicates; of equal rows one stays.  Documents without an id all stay."""
    rows = docs.where("doc_id IS NOT NULL").withColumn("_row", F.xxhash64(*docs.columns))
    groups = jaccard_components(rows, id_col="_row", words=5, percent=80).select("_row", "component_id")
    groups = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
    first = groups.agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    kept = rows.join(first, "_row", "left_semi").dropDuplicates(["_row"])
    return kept.select(docs.columns).union(docs.where("doc_id IS NULL"))


def mask_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def repeat_by_source_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice.
    Rows that share an id are taken equally often."""
    copies = mix_sources(docs, [5, 2, 1]).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    taken = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return taken.select(*(F.col(f"d.{c}") for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the sub-word ids of every text as ``piece_ids``."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal),
    ("mixing", repeat_by_source_weight),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages, each to what the one before wrote to the shared checkpoint folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs, _ = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
