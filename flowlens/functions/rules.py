"""The defence layer's detection rules as column expressions.

Rules see raw values; clean non-finite values first, since ``NaN > 10000`` is true in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_FLOW_DURATION = 10000
SLOW_DOS_PACKETS = 5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_flow_verdict(duration: str | Column = "flow_duration", threshold: float = LONG_FLOW_DURATION,
                      unknown: str | None = None) -> Column:
    """'alert' when the duration is strictly above the threshold, else 'benign'.

    A null duration gives ``unknown`` (null unless a label is given)."""
    d = _col(duration)
    verdict = F.when(d > F.lit(threshold), F.lit("alert")).when(d.isNotNull(), F.lit("benign"))
    return verdict.otherwise(F.lit(unknown)) if unknown is not None else verdict


def slow_dos_verdict(duration: str | Column = "flow_duration", packets: str | Column = "total_fwd_packets",
                     threshold: float = LONG_FLOW_DURATION, max_packets: float = SLOW_DOS_PACKETS) -> Column:
    """'alert' for long flows with few forward packets (duration > 10000 and packets < 5)."""
    hit = (_col(duration) > F.lit(threshold)) & (_col(packets) < F.lit(max_packets))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit("alert")).otherwise(F.lit("benign"))
