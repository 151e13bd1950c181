"""Small API operators: feature selection, traffic filters, file round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from flowlens.operators import cleaning
from flowlens.plans.flow_tables import CLEAN_COLUMNS, clean_flow_export
from flowlens.schema import FEATURES
from flowlens.sources.csv_io import write_flow_csv
from flowlens.sources.sinks import read_metrics_json, write_metrics_json
from flowlens.sources.tables import flow_records


def test_select_features_excludes_identity_and_text(spark):
    df = flow_records(spark, data_dir("sf0.001"))
    assert cleaning.select_features(df) == list(FEATURES)
    spaced = df.withColumnRenamed("source_ip", "Source IP")
    assert "Source IP" not in cleaning.select_features(spaced, exclude=["Source_IP", "label", "record_id"])


def test_filter_traffic(spark):
    df = spark.createDataFrame([(" BENIGN",), ("DoS Hulk ",), (None,), ("BENIGN",)], "label string")
    assert cleaning.filter_traffic(df, attacks=True).count() == 1
    assert cleaning.filter_traffic(df, attacks=False).count() == 2


def test_metrics_json_round_trip(spark):
    rows = [("in_domain", 0, 0.99, 0.98), ("moderate_drift", 1, 0.9, 0.89), ("heavy_drift", 2, 0.8, 0.7)]
    df = spark.createDataFrame(rows, "scenario string, order int, accuracy double, weighted_f1 double")
    path = os.path.join(tempfile.mkdtemp(prefix="flowlens-json-"), "metrics")
    write_metrics_json(df, path)
    back = [(r.scenario, r.accuracy, r.weighted_f1) for r in read_metrics_json(spark, path).collect()]
    assert back == [(s, a, f) for s, _, a, f in rows]


def test_csv_export_round_trip_with_padded_headers(spark):
    # Headers padded with spaces, as exporters write them; the values are the test table's own.
    df = flow_records(spark, data_dir("sf0.001"))
    headers = {c: "  " + c.replace("_", "   ") + " " for c in df.columns}
    base = tempfile.mkdtemp(prefix="flowlens-csv-")
    write_flow_csv(df, os.path.join(base, "export"), headers, files=3)
    cleaned = clean_flow_export(spark, os.path.join(base, "export", "*.csv"), os.path.join(base, "clean"),
                                report=lambda _: None)
    assert cleaned.columns == [*CLEAN_COLUMNS, *FEATURES]
    assert cleaned.count() == df.count()
    labels = sorted((r.record_id, r.label or "") for r in cleaned.select("record_id", "label").collect())
    original = sorted((r.record_id, r.label or "") for r in df.select("record_id", "label").collect())
    assert labels == original
    assert cleaned.filter(F.isnan("flow_bytes_s") | (F.abs("flow_bytes_s") == float("inf"))).count() == 0


def test_colliding_headers_fail(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    base = tempfile.mkdtemp(prefix="flowlens-csv-")
    write_flow_csv(df, os.path.join(base, "export"), {"a": "flow  id", "b": " flow id"})
    try:
        clean_flow_export(spark, os.path.join(base, "export"), os.path.join(base, "clean"))
    except ValueError as exc:
        assert "normalise" in str(exc)
    else:
        raise AssertionError("colliding headers were accepted")
