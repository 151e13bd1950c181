"""Exposure, recent traffic, incidents, drift and threshold curves on small made-up flows with ties."""

from __future__ import annotations

import datetime as dt
import random

from flowlens.operators import drift

START = dt.datetime(2024, 3, 4, 12)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def flows_of(spark, rows):
    """``(source, destination, minutes, label)`` as flows with an id, a port and a size."""
    full = [(i, s, d, i % 3, at(m), label, 10) for i, (s, d, m, label) in enumerate(rows)]
    return spark.createDataFrame(full, "record_id long, source_ip string, destination_ip string, destination_port int, "
                                       "ts timestamp, label string, total_length_fwd_packets long")


def test_edges_of_equal_values_count_once(spark):
    values = [(float(v), 1.0 if i % 2 else -0.0) for i, v in enumerate([1, 1, 1, 1, 1, 2, 2, 3, 4, 5])]
    edges = drift.decile_edges(spark.createDataFrame(values, "a double, b double"), ["a", "b"])
    assert edges == {"a": [1.0, 2.0, 3.0, 4.0], "b": [0.0, 1.0]}
