"""Profiles of a flow table: sizes, invalid values, classes, traffic over time.

All of these are single-pass aggregations.  Per-feature reports compute every column's
statistics in one aggregate over the scan and unpivot the one-row result, rather than
scanning the table once per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.labels import is_attack, trimmed_label
from flowlens.functions.timeutil import utc_day, utc_day_start, utc_hour
from flowlens.operators.cleaning import INF, clean_flows
from flowlens.schema import FEATURES, LABEL
from flowlens.session import cut_lineage


def _unpivot(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate holding one struct per item into one row per item."""
    return one_row.select(F.inline(F.array(*structs)))


def flow_profile(df: DataFrame, features: Sequence[str] = FEATURES, key: str = "record_id") -> DataFrame:
    """rows, feature count, rows with no null or NaN feature (infinities count as complete),
    and distinct records."""
    complete = F.lit(True)
    for c in features:
        x = F.col(c)
        ok = x.isNotNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            ok = ok & ~F.isnan(x)
        complete = complete & ok
    # Two levels instead of a distinct aggregate: rows collapse per key (combined map-side),
    # then keys are counted, so no row is expanded and no key needs one task.
    per_key = df.groupBy(F.col(key).alias("__key")).agg(
        F.count(F.lit(1)).alias("__rows"), F.count_if(complete).alias("__complete")
    )
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(len(features)).cast("int").alias("features"),
        F.coalesce(F.sum("__complete"), F.lit(0)).cast("bigint").alias("complete_rows"),
        F.count("__key").alias("distinct_records"),
    )


def feature_quality_report(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: nulls, NaN, +/-Infinity, finite negatives and the finite range."""
    types = dict(df.dtypes)
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        floating = types[c] in ("double", "float")
        nan = F.isnan(x) if floating else F.lit(False)
        finite = x.isNotNull() & ~nan & (F.abs(x) != F.lit(INF)) if floating else x.isNotNull()
        aggs.append(
            F.struct(
                F.lit(c).alias("feature"),
                F.count_if(F.col(c).isNull()).alias("nulls"),
                F.count_if(nan).alias("nans"),
                F.count_if(x == F.lit(INF)).alias("pos_inf"),
                F.count_if(x == F.lit(-INF)).alias("neg_inf"),
                F.count_if(finite & (x < 0)).alias("negatives"),
                F.min(F.when(finite, x)).alias("min_finite"),
                F.max(F.when(finite, x)).alias("max_finite"),
            ).alias(f"f{i}")
        )
    one = df.agg(*aggs)
    return _unpivot(one, [F.col(f"f{i}") for i in range(len(features))])


def feature_standardization(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature of a cleaned table: rows, mean, sample standard deviation, constant flag."""
    aggs = []
    for i, c in enumerate(features):
        sd = F.stddev_samp(F.col(c))
        aggs.append(
            F.struct(
                F.lit(c).alias("feature"),
                F.count(F.col(c)).alias("rows"),
                F.avg(F.col(c)).alias("mean"),
                sd.alias("stddev"),
                (sd == F.lit(0.0)).alias("constant"),
            ).alias(f"f{i}")
        )
    one = df.agg(*aggs)
    return _unpivot(one, [F.col(f"f{i}") for i in range(len(features))])


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Flows per trimmed label; null labels form one row."""
    return df.groupBy(trimmed_label(label).alias("label")).agg(F.count(F.lit(1)).alias("flows"))


def attack_ratio(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Benign, attack and unlabelled totals with their shares of all flows."""
    t = trimmed_label(label)
    out = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(t == F.lit("BENIGN")).alias("benign"),
        F.count_if(is_attack(label)).alias("attack"),
        F.count_if(t.isNull()).alias("unlabelled"),
    )
    return out.withColumns(
        {
            "benign_share": F.try_divide(F.col("benign").cast("double"), F.col("total")),
            "attack_share": F.try_divide(F.col("attack").cast("double"), F.col("total")),
        }
    )


def attack_band(pct: Column, low: float = 10.0, medium: float = 30.0) -> Column:
    """'low' under 10 percent, 'medium' under 30, else 'high'."""
    return F.when(pct < low, "low").when(pct < medium, "medium").otherwise("high")


def attack_share_by_period(df: DataFrame, period: str = "day", ts: str = "ts", label: str = LABEL) -> DataFrame:
    """Flow volume and attack percentage per UTC day or per capture file, banded."""
    if period == "day":
        key = utc_day(ts).alias("day")
    elif period == "capture_file":
        key = F.col("capture_file")
    else:
        raise ValueError(f"unknown period {period!r}")
    out = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(is_attack(label)).alias("attack_flows"),
    )
    pct = F.lit(100.0) * F.col("attack_flows") / F.col("flows")
    return out.withColumn("attack_pct", pct).withColumn("band", attack_band(F.col("attack_pct")))


def _label_counts(df: DataFrame, label: str) -> DataFrame:
    t = trimmed_label(label)
    return df.filter(t.isNotNull()).groupBy(t.alias("label")).agg(F.count(F.lit(1)).alias("flows"))


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Balancing weight per labelled class: total / (classes * class count)."""
    counts = cut_lineage(_label_counts(df, label))
    weight = counts.agg(F.sum("flows") / F.count(F.lit(1))).scalar()
    return counts.withColumn("weight", weight / F.col("flows"))


def label_index_table(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Labels numbered from 0 by falling frequency, ties by code-point order.

    The window runs over the class table, one row per label, not over flows."""
    counts = _label_counts(df, label)
    order = Window.orderBy(F.col("flows").desc(), F.col("label"))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))


def hourly_traffic_profile(df: DataFrame, ts: str = "ts", label: str = LABEL) -> DataFrame:
    """Per UTC hour: flows, attack flows, bytes both ways, distinct sources, attack share.

    Flows collapse per (hour, source) first, so a busy hour is combined map-side."""
    per_source = df.groupBy(utc_hour(ts).alias("hour"), F.col("source_ip")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(is_attack(label)).alias("attack_flows"),
        F.sum(F.col("total_length_fwd_packets") + F.col("total_length_bwd_packets")).alias("bytes"),
    )
    out = per_source.groupBy("hour").agg(
        F.sum("flows").cast("bigint").alias("flows"),
        F.sum("attack_flows").cast("bigint").alias("attack_flows"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count("source_ip").alias("sources"),
    )
    return out.withColumn("attack_pct", F.lit(100.0) * F.col("attack_flows") / F.col("flows"))


CAPTURE_FILE_PATTERN = r"^capture_(\d{4}-\d{2}-\d{2})_(am|pm)\.csv$"


def capture_window_violations(df: DataFrame, ts: str = "ts", file_col: str = "capture_file") -> DataFrame:
    """Per capture file: rows before and after the file's half-day UTC window.

    ``capture_YYYY-MM-DD_am.csv`` covers [00:00, 12:00) and ``_pm`` [12:00, 24:00) of that
    date; a name of another form gives null counts."""
    f = F.col(file_col)
    day = F.try_to_date(F.regexp_extract(f, CAPTURE_FILE_PATTERN, 1), "yyyy-MM-dd")
    half = F.regexp_extract(f, CAPTURE_FILE_PATTERN, 2)
    start = utc_day_start(day, F.when(half == "pm", 12).otherwise(0))
    end = utc_day_start(day, F.when(half == "pm", 24).otherwise(12))
    valid = f.rlike(CAPTURE_FILE_PATTERN) & day.isNotNull()
    t = F.col(ts)
    return df.groupBy(f.alias("capture_file")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum(F.when(valid, F.when(t < start, 1).otherwise(0))).cast("bigint").alias("early_rows"),
        F.sum(F.when(valid, F.when(t >= end, 1).otherwise(0))).cast("bigint").alias("after_rows"),
        F.min(t).alias("min_ts"),
        F.max(t).alias("max_ts"),
    )


def destination_skew(df: DataFrame, key: str = "destination_ip") -> DataFrame:
    """Rows per key, each key's share, and 100 * (max - min) / mean over keys.

    The per-key table (one row per key) is computed once and checkpointed; the overall
    statistics are one scalar subquery over it, so no step gathers keys in one task and
    the flows are read once."""
    per_key = cut_lineage(df.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias("flows")))
    stats = per_key.agg(F.struct(
        F.sum("flows").alias("total"),
        (F.lit(100.0) * (F.max("flows") - F.min("flows")) / F.avg("flows")).alias("skew_pct"),
    )).scalar()
    return per_key.select(
        F.col(key),
        F.col("flows"),
        (F.col("flows") / stats["total"]).alias("share"),
        stats["skew_pct"].alias("skew_pct"),
    )


def partition_skew(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Rows that a hash partitioning by ``key`` would give each of ``partitions`` parts, empty
    ones included, with each part's share and 100 * (max - min) / mean.

    The parts are computed as the shuffle would, so no row has to move to be counted."""
    part = F.pmod(F.hash(key), F.lit(partitions)).cast("int")
    counts = df.groupBy(part.alias("partition")).agg(F.count(F.lit(1)).alias("n"))
    every = df.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition"))
    rows = cut_lineage(every.join(counts, "partition", "left").select("partition", F.coalesce("n", F.lit(0)).alias("flows")))
    stats = rows.agg(F.struct(
        F.sum("flows").alias("total"),
        F.try_divide(F.lit(100.0) * (F.max("flows") - F.min("flows")), F.avg("flows")).alias("skew_pct"),
    )).scalar()
    return rows.select("partition", "flows", F.try_divide(F.col("flows"), stats["total"]).alias("share"),
                       stats["skew_pct"].alias("skew_pct"))


def duration_quantiles(df: DataFrame, value: str = "flow_duration", label: str = LABEL,
                       accuracy: int = 10000) -> DataFrame:
    """Per labelled class: exact flow count and approximate p50, p90 and p99.

    ``percentile_approx`` merges per-partition sketches, so a dominant class costs no
    more than any other; its rank error is at most n / accuracy."""
    t = trimmed_label(label)
    q = F.percentile_approx(F.col(value), [0.5, 0.9, 0.99], accuracy)
    out = df.filter(t.isNotNull()).groupBy(t.alias("label")).agg(
        F.count(F.lit(1)).alias("flows"), q.alias("q")
    )
    return out.select(
        "label",
        "flows",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def cleaned_standardization(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Scaling statistics of the zero-cleaned features."""
    return feature_standardization(clean_flows(df.select(*features), features), features)
