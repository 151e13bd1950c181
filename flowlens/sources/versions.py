"""A flow table that is loaded file by file and stays readable while it changes.

Under the table's folder, ``data`` holds the rows of every load by capture file, and each
``versions/<n>`` lists which load holds the rows of each capture file.  A load writes its rows first
and then publishes the next list in one step.  Readers take the last list, so they see a load
as a whole or not at all, and a load that fails midway changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import path_exists, publish_folder

LIST = "capture_file string, load string, delivery string, rows long"


def _latest(spark: SparkSession, table: str) -> int:
    """The number of the last version, 0 before the first load."""
    version = 0
    while path_exists(spark, f"{table}/versions/{version + 1}"):
        version += 1
    return version


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """The capture files of the table: each one's load, delivery and number of rows."""
    version = _latest(spark, table)
    return spark.read.schema(LIST).parquet(f"{table}/versions/{version}") if version else spark.createDataFrame([], LIST)


def loaded_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """The names of all deliveries loaded so far, also of those that later ones replaced."""
    version = _latest(spark, table)
    return spark.read.schema("delivery string").parquet(f"{table}/deliveries/{version}") if version else \
        spark.createDataFrame([], "delivery string")


def load_delivery(rows: DataFrame, table: str, delivery: str) -> DataFrame | None:
    """Load a delivery of whole capture files, each replacing what the table held for that file.

    ``rows`` has ``capture_file``, which is never null.  A delivery of this name that was loaded before is
    skipped, and gives None.  Otherwise returns ``capture_file``, ``rows_added`` and ``rows_replaced``."""
    spark = rows.sparkSession
    if loaded_deliveries(spark, table).where(F.col("delivery") == delivery).take(1):
        return None
    version, load = _latest(spark, table), uuid.uuid4().hex
    before = loaded_files(spark, table)
    data = f"{table}/data/load={load}"
    rows.hint("rebalance", "capture_file").write.partitionBy("capture_file").parquet(data)
    written = spark.read.schema(rows.schema).parquet(data).groupBy("capture_file").agg(F.count(F.lit(1)).alias("rows"))
    new = written.select("capture_file", F.lit(load).alias("load"), F.lit(delivery).alias("delivery"), "rows")
    after = before.join(new.select("capture_file"), "capture_file", "left_anti").unionByName(new)

    names = loaded_deliveries(spark, table).union(spark.createDataFrame([(delivery,)], "delivery string"))
    names.write.mode("overwrite").parquet(f"{table}/deliveries/{version + 1}")  # counts once the version is there
    after.write.parquet(f"{table}/loading-{load}")
    publish_folder(spark, f"{table}/loading-{load}", f"{table}/versions/{version + 1}")
    return new.join(before.select("capture_file", F.col("rows").alias("old")), "capture_file", "left").select(
        "capture_file", F.col("rows").alias("rows_added"), F.coalesce("old", F.lit(0)).alias("rows_replaced"))


def read_versioned(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the last version, with the ``delivery`` that each came from.  The join prunes the
    folders of rows that were replaced."""
    files = loaded_files(spark, table).where("rows > 0").select("load", "capture_file", "delivery")
    return spark.read.parquet(f"{table}/data").join(files, ["load", "capture_file"]).drop("load")
