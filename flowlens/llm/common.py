"""Session settings and small helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import checkpoint_root, materialize
from flowlens.sources.tables import read_table

__all__ = ["checkpoint_root", "fold_of", "materialize", "start", "table"]


def start(spark: SparkSession) -> None:
    """Bound the Arrow batches that carry whole texts to Python workers by bytes and rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    start(spark)
    return read_table(spark, data_dir, name)


def fold_of(key: Column, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key's text modulo ``folds``."""
    return F.crc32(key.cast("string")) % folds
