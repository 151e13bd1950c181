"""The guarded stream of sealed flows: a status for every arrival, over stops and restarts."""

from __future__ import annotations

import pytest

from conftest import data_dir
from flowlens.plans import experiments, sealed_records

KEY = bytes(range(16))  # made up for the test


def test_a_key_of_wrong_length_is_refused(spark, scratch):
    model = experiments.save_flow_model(spark, data_dir("sf0.001"), f"{scratch}/model")
    with pytest.raises(ValueError, match="16 or 32 bytes"):
        sealed_records.start_sealed_detection(spark, scratch, b"short", model, f"{scratch}/out", f"{scratch}/checkpoint")
