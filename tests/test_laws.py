"""Laws of the jobs that SQL cannot state exactly: samples, approximations, models, exports."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from flowlens.operators import sampling
from flowlens.plans import experiments, flow_tables
from flowlens.sources.tables import flow_records

SF = "sf0.01"


def test_sample_independent_of_partitioning_and_nested(spark):
    df = flow_records(spark, data_dir(SF))
    a = {r.record_id for r in sampling.sample_flows(df, 0.1).select("record_id").collect()}
    b = {r.record_id for r in sampling.sample_flows(df.repartition(7, "label"), 0.1).select("record_id").collect()}
    small = {r.record_id for r in sampling.sample_flows(df, 0.05).select("record_id").collect()}
    n = df.count()
    assert a == b and small <= a
    kept = sampling.sample_flows(df, 0.1).count()
    assert abs(kept - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_split_disjoint_exhaustive(spark):
    df = flow_tables.train_test_split(spark, data_dir(SF))
    sides = df.groupBy("record_id").agg(F.count_distinct("split").alias("k")).agg(F.max("k")).first()[0]
    assert sides == 1
    n = df.count()
    test = df.filter(F.col("split") == "test").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(n * 0.16)


@pytest.mark.parametrize("scale", [SF, "odd"])
def test_stratified_sample_exact(spark, scale):
    out = flow_tables.stratified_flow_sample(spark, data_dir(scale))
    counts = {r.stratum: r["count"] for r in out.groupBy("stratum").count().collect()}
    assert counts == {"attack": 100, "benign": 50}
    rows = out.select("record_id", "label", "stratum").collect()
    assert all((r.label.strip() == "BENIGN") == (r.stratum == "benign") for r in rows)
    originals = {r.record_id for r in flow_records(spark, data_dir(scale)).select("record_id").collect()}
    assert {r.record_id for r in rows} <= originals


def test_stratified_sample_does_not_depend_on_buckets(spark):
    df = flow_records(spark, data_dir("sf0.001"))
    drawn = [sorted(r.record_id for r in sampling.stratified_sample(df, 30, 20, bucket_rows=n).collect()) for n in (50, 1_000_000)]
    assert len(drawn[0]) == 50 and drawn[0] == drawn[1]


def test_stratified_sample_empty_stratum(spark):
    df = flow_records(spark, data_dir(SF)).filter(F.trim("label") == "BENIGN")
    out = sampling.stratified_sample(df, 100, 50)
    assert {r.stratum: r["count"] for r in out.groupBy("stratum").count().collect()} == {"benign": 50}


def test_index_rows_consecutive(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("k", (F.col("id") * 7919) % 1000)
    out = sampling.index_rows(df, ["k"], "pos").collect()
    assert sorted(r.pos for r in out) == list(range(1, 1001))
    assert all(r.pos == r.k + 1 for r in out)


def test_endpoints_uniform(spark):
    out = flow_tables.assign_pseudo_endpoints(spark, data_dir(SF))
    n = out.count()
    freq = out.groupBy("src").count().collect()
    expected = n / 255
    sd = math.sqrt(n * (1 / 255) * (254 / 255))
    assert all(abs(r["count"] - expected) <= 4 * sd for r in freq)
    two = sampling.assign_endpoints(flow_records(spark, data_dir(SF)).select("record_id"), "two").first()
    assert two.src.startswith("192.168.") and two.dst.startswith("10.0.")


def test_score_all_rows_and_reload(spark):
    scored = experiments.score_flows_batch(spark, data_dir(SF))
    assert scored.count() == flow_records(spark, data_dir(SF)).count()
    assert scored.filter(F.col("confidence").between(0, 1)).count() == scored.count()
    row = experiments.model_save_reload(spark, data_dir(SF)).first()
    assert row.mismatches == 0 and row.rows_scored == scored.count()


def test_drift_and_cross_validation_shapes(spark):
    drift = {r.scenario: r for r in experiments.drift_evaluation(spark, data_dir(SF)).collect()}
    assert set(drift) == {"in_domain", "moderate_drift", "heavy_drift"}
    assert len({r.rows for r in drift.values()}) == 1 and drift["in_domain"].weighted_f1 > 0.9
    cv = experiments.forest_cross_validation(spark, data_dir(SF)).collect()
    sample = sampling.sample_flows(experiments.labelled_flows(spark, data_dir(SF)), 0.05).count()
    assert sorted(r.fold for r in cv) == [0, 1, 2, 3, 4]
    assert sum(r.test_rows for r in cv) == sample
    assert all(r.train_rows + r.test_rows == sample for r in cv)
    assert len({r.passed for r in cv}) == 1
