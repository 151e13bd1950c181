"""Headed CSV flow exports.

Flow exporters write one headed CSV file per capture, with headers that may carry
outer spaces and inner runs of spaces.  ``read_flow_csv`` reads every column as text in
one pass (no schema inference job) so that cleaning can cast with ``try_cast`` and turn
unparsable text into null rather than failing or silently turning the column to text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.timeutil import utc_text

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def first_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The first line of each text file that has one: ``file``, ``line``.

    All files are read in one step, in which the task of a large file stops after the first rows."""
    place = F.col("_metadata")
    decoded = F.url_decode(F.replace(place["file_path"], F.lit("+"), F.lit("%2B")))
    rest = place["file_size"] - place["file_block_start"] - place["file_block_length"]
    lines = spark.read.text(paths).select(
        decoded.alias("file"), F.col("value").alias("line"), (place["file_block_start"] == 0).alias("begins"),
        (rest > 0).alias("alone"))

    def first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for frame in frames:
            new = frame[frame["file"] != frame["file"].shift(fill_value=last or "")]
            yield new.loc[new["begins"], ["file", "line"]]
            last = frame["file"].iloc[-1] if len(frame) else last
            if frame["alone"].any():  # a block that does not end its file has a task to itself
                return

    return lines.mapInPandas(first, "file string, line string")


def read_flow_csv(spark: SparkSession, paths: str | Iterable[str], infer_schema: bool = False) -> DataFrame:
    """Read many headed CSV files as one table; values stay text unless ``infer_schema``.

    Columns are matched by their header, whatever their order in a file; outer spaces of a
    header do not count.  A column that a file lacks is null in its rows.

    Outer spaces of values are kept (labels such as ``' BENIGN'`` survive), and an empty
    field reads as null.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", infer_schema)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    paths = [paths] if isinstance(paths, str) else list(paths)
    headers = first_lines(spark, paths).groupBy("line").agg(F.count("file").alias("files"), F.min("file").alias("example"))
    known = headers.collect()  # a row for each layout, not for each file
    if len(known) < 2:
        return reader.csv(paths)
    layouts: dict[tuple[str, ...], list[str]] = {}
    for header in known:
        columns = tuple(spark.read.option("header", True).csv(header["example"]).columns)
        same = first_lines(spark, paths).where(F.col("line") == header["line"]).select("file")
        layouts.setdefault(columns, []).extend(file for (file,) in same.collect())
    names: dict[str, str] = {}
    tables = []
    for columns, files in layouts.items():
        common = [names.setdefault(c.strip(), c) for c in columns]
        tables.append(reader.csv(files).toDF(*common))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def write_flow_csv(df: DataFrame, path: str, headers: Mapping[str, str] | None = None,
                   files: int | None = None) -> None:
    """Write a flow table as headed CSV files, replacing earlier output.

    ``headers`` maps column names to the header text written for them.  Timestamps are
    written as UTC text with microseconds; doubles are written so they read back exactly.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = utc_text(c, CSV_TIMESTAMP_FORMAT)
        cols.append(c.alias((headers or {}).get(field.name, field.name)))
    out = df.select(*cols)
    if files:
        out = out.repartition(files)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
