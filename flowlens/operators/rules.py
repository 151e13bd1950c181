"""Rule-based detection over flow tables, and probes of how rules react to evasion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.labels import trimmed_label
from flowlens.functions.rules import LONG_FLOW_DURATION, long_flow_verdict, slow_dos_verdict
from flowlens.schema import LABEL


def rule_long_flow(df: DataFrame, duration: float = LONG_FLOW_DURATION, col: str = "flow_duration") -> DataFrame:
    """Adds ``verdict``: 'alert' when the duration is strictly above the threshold."""
    return df.withColumn("verdict", F.coalesce(long_flow_verdict(col, duration), F.lit("benign")))


def rule_slow_dos(df: DataFrame, duration: float = LONG_FLOW_DURATION, packets: float = 5,
                  dur_col: str = "flow_duration", pkt_col: str = "total_fwd_packets") -> DataFrame:
    """Adds ``verdict``: 'alert' when duration > threshold and forward packets < ``packets``."""
    return df.withColumn("verdict", slow_dos_verdict(dur_col, pkt_col, duration, packets))


def evasion_probe(df: DataFrame, factor: float = 9999 / 12000, label: str = LABEL,
                  dur_col: str = "flow_duration", pkt_col: str = "total_fwd_packets",
                  detector: Callable[[Column, Column], Column] = slow_dos_verdict) -> DataFrame:
    """Per trimmed label: flows, alerts before and after scaling durations by ``factor``,
    alerts that disappeared (evaded) and alerts that appeared.

    ``detector`` gives the verdict, 'alert' or another, from duration and forward packets;
    by default it is the slow-DoS rule."""
    before = F.coalesce(detector(F.col(dur_col), F.col(pkt_col)) == "alert", F.lit(False))
    after = F.coalesce(detector(F.col(dur_col) * F.lit(factor), F.col(pkt_col)) == "alert", F.lit(False))
    return df.groupBy(trimmed_label(label).alias("label")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(before).alias("alerts_before"),
        F.count_if(after).alias("alerts_after"),
        F.count_if(before & ~after).alias("evaded"),
        F.count_if(after & ~before).alias("new_alerts"),
    )


def changed_verdicts(before: Column, after: Column) -> Column:
    """True where two verdict columns differ."""
    return ~before.eqNullSafe(after)
