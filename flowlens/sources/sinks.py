"""Writers for cleaned tables, rank files and evaluation results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  dynamic: bool = False) -> None:
    """Write Parquet, replacing earlier output.

    With ``dynamic`` only the partitions present in ``df`` are replaced, so a job that
    writes some days leaves the other days of the folder as they were.
    """
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_rank_csv(ranks: DataFrame, path: str) -> None:
    """Save ``(id, pagerank)`` as CSV without a header, replacing earlier output."""
    ranks.select("id", "pagerank").write.mode("overwrite").option("header", False).csv(path)


RANK_CSV_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("pagerank", T.DoubleType())])

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("accuracy", T.ArrayType(T.DoubleType())),
        T.StructField("f1_score", T.ArrayType(T.DoubleType())),
    ]
)


def write_metrics_json(metrics: DataFrame, path: str, order_by: str = "order") -> None:
    """Save one row per scenario as one JSON document of parallel lists.

    ``metrics`` holds ``scenario, accuracy, weighted_f1`` and an ordering column; the
    scenario table is a handful of rows, so one output file is written.
    """
    ordered = F.sort_array(
        F.collect_list(F.struct(F.col(order_by), "scenario", "accuracy", "weighted_f1"))
    )
    doc = metrics.agg(ordered.alias("rows")).select(
        F.col("rows.scenario").alias("labels"),
        F.col("rows.accuracy").alias("accuracy"),
        F.col("rows.weighted_f1").alias("f1_score"),
    )
    doc.coalesce(1).write.mode("overwrite").json(path)


def read_metrics_json(spark: SparkSession, path: str) -> DataFrame:
    """Read saved scenario results back as ``scenario, accuracy, weighted_f1`` rows."""
    doc = spark.read.schema(METRICS_SCHEMA).json(path)
    zipped = F.arrays_zip(F.col("labels"), F.col("accuracy"), F.col("f1_score"))
    return doc.select(F.inline(zipped)).select(
        F.col("labels").alias("scenario"),
        F.col("accuracy"),
        F.col("f1_score").alias("weighted_f1"),
    )
