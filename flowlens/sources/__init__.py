"""Readers and writers for flow data."""

from flowlens.sources.csv_io import read_flow_csv, write_flow_csv
from flowlens.sources.sinks import (
    read_metrics_json,
    write_metrics_json,
    write_parquet,
    write_rank_csv,
)
from flowlens.sources.tables import flow_messages, flow_records, model_scores, read_table

__all__ = [
    "read_flow_csv",
    "write_flow_csv",
    "read_metrics_json",
    "write_metrics_json",
    "write_parquet",
    "write_rank_csv",
    "flow_messages",
    "flow_records",
    "model_scores",
    "read_table",
]
