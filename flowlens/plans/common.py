"""Helpers shared by the jobs in ``flowlens.plans``."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowlens.session import scratch_path, use_utc
from flowlens.sources.tables import flow_records, model_scores

log = logging.getLogger("flowlens")

Report = Callable[[str], None]


def report_to_log(message: str) -> None:
    log.info(message)


def start(spark: SparkSession) -> None:
    """Every job reads and writes times in UTC."""
    use_utc(spark)


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return flow_records(spark, data_dir)


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return model_scores(spark, data_dir)


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """The caller's output folder, or a fresh one under the checkpoint root."""
    return output if output else scratch_path(spark, name)


def show_text(df: DataFrame, n: int | None = 20) -> str:
    """A result rendered as text for a report line: its first ``n`` rows, or all of a table that
    has a row for each class or pair of classes."""
    rows = df.collect() if n is None else df.take(n)
    return "\n".join(str(r.asDict()) for r in rows)
