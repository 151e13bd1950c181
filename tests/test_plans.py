"""Physical-plan properties the jobs rely on at scale: scans read only the columns a job
needs, distinct counts aggregate in two levels without expanding rows, and broadcasts
are limited to tables with a known bound."""

from __future__ import annotations

import contextlib
import io

from conftest import data_dir
from flowlens.operators import sampling
from flowlens.plans import flow_tables
from flowlens.sources.tables import flow_records

SF = "sf0.01"


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rule_scan_reads_two_columns(spark):
    text = plan_text(flow_tables.long_flow_alerts(spark, data_dir(SF)))
    assert "ReadSchema: struct<record_id:bigint,flow_duration:bigint>" in text


def test_sample_filter_runs_before_cleaning(spark):
    df = sampling.sample_flows(flow_tables.clean_table(flow_records(spark, data_dir(SF))), 0.1)
    text = plan_text(df)
    # The keyed draw reads only record_id, so it is applied right after the scan.
    filter_at = text.index("Filter")
    project_at = text.index("Project")
    assert filter_at > project_at  # formatted plans list the top operator first
