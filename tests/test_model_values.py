"""Values of perturbations, comparisons and importances, computed again from rows in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from conftest import data_dir
from flowlens.operators import sampling
from flowlens.plans import experiments


def draw(salt: str, key: str) -> float:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_drift_formulas_and_draws_of_copies(spark):
    rows = [(1, 10.0, -4.0), (2, 0.0, 7.5), (2, 0.0, 7.5), (2, 0.0, 7.5), (3, None, 1.0)]
    df = sampling.number_copies(spark.createDataFrame(rows, "record_id long, a double, b double"))
    assert sorted(r.copy_key for r in df.collect()) == ["1", "2", "2#2", "2#3", "3"]
    before = {r.copy_key: r for r in df.collect()}
    for r in sampling.drift_scale(df, ["a", "b"], seed=9, key="copy_key").collect():
        for c in "ab":
            x = before[r.copy_key][c]
            assert r[c] == (None if x is None else pytest.approx(x * (0.5 + draw(f"9:drift:{c}", r.copy_key))))
    heavy = sampling.drift_scale_noise(df, ["a", "b"], seed=9, key="copy_key").collect()
    for r in heavy:
        for c in "ab":
            x, scale, noise = before[r.copy_key][c], *(draw(f"9:heavy-{k}:{c}", r.copy_key) for k in ("scale", "noise"))
            assert r[c] == (None if x is None else pytest.approx(x * (0.25 + 1.5 * scale) + 10 * (noise - 0.5)))
    assert len({r.b for r in heavy}) == len(rows)


def test_perturbed_copies_are_added(spark):
    df = spark.createDataFrame([(1, 100.0, 3.0), (2, 0.0, 0.0)], "record_id long, flow_duration double, total_fwd_packets double")
    found = {(r.record_id, r.augmented): (r.flow_duration, r.total_fwd_packets)
             for r in sampling.augment_adversarial(df, 0.05, 1.0, 7).collect()}
    assert found == {(1, False): (100.0, 3.0), (2, False): (0.0, 0.0), (2, True): (0.0, 1.0),
                     (1, True): (pytest.approx(100 * (1 + 0.05 * draw("7:augment", "1"))), 4.0)}


def plain_scores(pairs: list[tuple[str, str]]) -> tuple[float, float]:
    actual, predicted, hits = Counter(a for a, _ in pairs), Counter(p for _, p in pairs), Counter(a for a, p in pairs if a == p)
    f1 = {c: 2 * hits[c] / (n + predicted[c]) for c, n in actual.items()}
    return sum(hits.values()) / len(pairs), sum(f1[c] * n for c, n in actual.items()) / len(pairs)


def test_retrained_forest_is_compared_on_the_same_rows(spark):
    found = {(r.model, r.test_set): r for r in experiments.adversarial_retrain(spark, data_dir("sf0.01")).collect()}
    assert set(found) == {(m, t) for m in ("original", "retrained") for t in ("clean", "probed")}
    assert len({r.rows for r in found.values()}) == 1
    for model in ("original", "retrained"):
        clean, probed = found[model, "clean"], found[model, "probed"]
        assert clean.changed == 0 and 0 <= probed.changed <= probed.rows
        # Accuracy can only move on rows whose verdict changed.
        assert abs(clean.accuracy - probed.accuracy) * clean.rows <= probed.changed + 1e-6
        assert clean.weighted_f1 > 0.85
