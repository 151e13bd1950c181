"""How far the distribution of each feature has moved since a base day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.timeutil import utc_day
from flowlens.operators.running import running_totals
from flowlens.schema import FEATURES


def decile_edges(flows: DataFrame, features: Sequence[str] = FEATURES, parts: int = 10) -> dict[str, list[float]]:
    """The distinct values below which lie 1, 2 .. ``parts`` - 1 equal parts of the rows, for each feature.

    Edge ``k`` is the smallest value that at least ``k / parts`` of the rows do not exceed.  Equal values
    are counted first and ranked by running totals over ranges of values, for all features together."""
    values = flows.select(F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                             for c in features))))
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, ["feature"], "value", {"upto": "n"})
    total = ranked.groupBy("feature").agg(F.max("upto").alias("rows"))
    # How many parts end at or before this value, and how many before it.
    ended, before = (F.expr(f"least({rows} * {parts} div rows, {parts - 1})") for rows in ("upto", "(upto - n)"))
    edges = ranked.join(total, "feature").where(ended > before).select("feature", "value")
    found: dict[str, list[float]] = {c: [] for c in features}
    for feature, value in edges.orderBy("feature", "value").limit(parts * len(features)).collect():
        found[feature].append(value)
    return found


def daily_drift(flows: DataFrame, features: Sequence[str] = FEATURES, ts: str = "ts") -> DataFrame:
    """The population stability index of each feature and UTC day against the earliest day.

    ``flows`` holds finite features, one row for each flow.  The deciles of the earliest day make the bins,
    with an edge in the bin below it, and half a row is added to each bin's count.  Returns ``feature``,
    ``day``, ``rows`` and ``psi``; an empty table gives no rows."""
    dated = flows.withColumn("day", utc_day(ts))
    base_day = dated.agg(F.min("day")).first()[0]
    if base_day is None:
        return flows.sparkSession.createDataFrame([], "feature string, day date, rows long, psi double")
    edges = decile_edges(dated.where(F.col("day") == F.lit(base_day)), features)
    bins = [F.struct(F.lit(c).alias("feature"), F.lit(len(edges[c]) + 1).alias("bins"),
                     sum(((F.col(c) > edge).cast("int") for edge in edges[c]), F.lit(0)).alias("bin")) for c in features]
    counts = dated.select("day", F.inline(F.array(*bins))).groupBy("feature", "bins", "day", "bin").agg(
        F.count(F.lit(1)).alias("n"))
    days = counts.groupBy("feature", "bins", "day").agg(
        F.sum("n").alias("rows"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("of"))
    shares = F.expr("transform(sequence(0, bins - 1), b -> (coalesce(of[b], 0) + 0.5D) / (rows + 0.5D * bins))")
    days = days.select("feature", "day", "rows", shares.alias("shares"))
    base = days.where(F.col("day") == F.lit(base_day)).select("feature", F.col("shares").alias("base"))
    psi = F.expr("aggregate(zip_with(shares, base, (a, b) -> (a - b) * ln(a / b)), 0D, (total, x) -> total + x)")
    return days.join(base, "feature").select("feature", "day", "rows", psi.alias("psi"))
