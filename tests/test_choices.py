"""Choices that jobs leave to the caller: detectors, invalid rows, a fixed victim, other sinks."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowlens.operators import envelope, roles, rules
from flowlens.operators.features import feature_pipeline

FLOW = "record_id long, ts timestamp, source_ip string, destination_ip string, destination_port int, flow_duration long, label string"


def test_rows_with_missing_features_can_be_skipped(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", float("nan")), ("a", None)], "label string, x double")
    _, _, scaled = feature_pipeline(df, ["x"], invalid="skip")
    assert sorted(round(r.features[0], 6) for r in scaled.collect()) == [-0.707107, 0.707107]


def test_victim_without_flows_is_a_node(spark):
    flows = spark.createDataFrame([(1, None, "10.0.0.1", "10.0.0.2", 80, 5, "DoS Hulk")], FLOW)
    for victim, hosts in (("10.0.0.9", 3), ("10.0.0.2", 2)):
        nodes = {r.ip: r.type for r in roles.role_graph(flows, victim=victim)[0].collect()}
        assert len(nodes) == hosts and nodes[victim] == "Victim" and nodes["10.0.0.1"] == "Attacker"


def test_probe_with_another_detector(spark):
    df = spark.createDataFrame([(100, 1, "x"), (100, 9, "x"), (None, 9, "x")],
                               "flow_duration long, total_fwd_packets long, label string")
    row = rules.evasion_probe(df, 0.5, detector=lambda duration, packets: F.when(duration >= 100, "alert")).first()
    assert (row.flows, row.alerts_before, row.alerts_after, row.evaded, row.new_alerts) == (3, 2, 0, 2, 0)


def test_layers_with_another_detector(spark):
    key = bytes(range(16))  # made up for the test
    flows = spark.createDataFrame([(i, None, "10.0.0.1", "10.0.0.2", port, 5, "x") for i, port in enumerate((22, 80))], FLOW)
    arrivals = envelope.seal_records(flows, key).withColumn("arrival", F.col("record_id")).checkpoint()
    found = envelope.layered_verdicts(arrivals, key, detector=lambda df: df.withColumn("alert", F.col("payload")["record_id"] == 0))
    assert {r.record_id: r.verdict for r in found.collect()} == {0: "alert", 1: "benign"}
