"""Tables and topics that grow while jobs run: versions, restarts and broken loads.  All rows are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from flowlens.plans import training_matrix
from flowlens.schema import FEATURES
from flowlens.sources import versions


def test_delivery_replaces_its_files_once(spark, scratch):
    table = f"{scratch}/table"

    def delivered(file: str, n: int):
        return spark.range(n).select(F.lit(file).alias("capture_file"), "id")

    def rows():
        return {(r.capture_file, r.delivery): r["count"] for r in
                versions.read_versioned(spark, table).groupBy("capture_file", "delivery").count().collect()}

    versions.load_delivery(delivered("a", 3).union(delivered("b", 4)), table, "one")
    changed = versions.load_delivery(delivered("b", 5).union(delivered("c", 1)), table, "two")
    assert sorted(map(tuple, changed.collect())) == [("b", 5, 4), ("c", 1, 0)]
    expected = {("a", "one"): 3, ("b", "two"): 5, ("c", "two"): 1}
    assert rows() == expected
    assert versions.load_delivery(delivered("a", 9), table, "one") is None
    broken = delivered("a", 9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made to fail"):
        versions.load_delivery(broken, table, "three")
    assert rows() == expected
    assert versions.load_delivery(delivered("a", 2), table, "three").first().rows_replaced == 3


VALUES = ['{" Label ":" x ","Label":"y","n":"1\\"2"}', "{cut", None, "[1]", '{"\\tkey":"é\\n"}', "{}"]


def test_matrix_keeps_equal_flows_together(spark, scratch):
    said = []
    draws = spark.range(400).select(F.col("id").alias("record_id"), F.when(F.col("id") < 390, " A ").alias("label"), *(
        F.when(F.col("id") % 50 == i + 40, float("nan")).when(F.col("id") % 4 == 0, -0.0).when(F.col("id") % 4 == 1, 0.0)
        .otherwise(F.col("id").cast("double")).alias(c) if i < 2 else F.lit(1.0).alias(c) for i, c in enumerate(FEATURES)))
    rows = training_matrix.export_matrix(draws, scratch, report=said.append).collect()
    usable = [i for i in range(390) if i % 50 not in (40, 41)]
    assert {r.record_id for r in rows} == set(usable) and "'no label': 10, 'invalid feature': 14" in said[0]
    assert len({r.part for r in rows if r.record_id % 4 < 2}) == 1
    assert all(r.features[2] == 0 and r.label_index == 0 for r in rows)
    train = [r.features[0] for r in rows if r.part == "train"]
    assert abs(sum(train)) < 1e-6 and abs(sum(x * x for x in train) / (len(train) - 1) - 1) < 1e-9
