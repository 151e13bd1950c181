"""Repeatable sampling, splitting, pseudo-addresses and feature perturbation.

Draws are keyed (``flowlens.functions.draws``): a row's draw depends on its key, a seed
and the draw's purpose, never on partitioning, so a sample or split is the same on any
cluster and rows sharing a key always land together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.draws import keyed_uniform, salt
from flowlens.functions.labels import is_attack, is_benign
from flowlens.schema import FEATURES
from flowlens.session import cut_lineage

PARTITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def sample_flows(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = "record_id") -> DataFrame:
    """Bernoulli sample keeping each key with probability ``fraction``.

    A smaller fraction with the same seed keeps a subset of a larger one."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.filter(keyed_uniform(key, salt(seed, "sample")) < F.lit(fraction))


def split_column(weights: Sequence[float] = (0.8, 0.2), seed: int = 42, key: str = "record_id",
                 names: Sequence[str] = ("train", "test")) -> Column:
    """Which side of a split each key goes to, by ranges of one keyed draw."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = keyed_uniform(key, salt(seed, "split"))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for bound, name in zip(bounds, names[:-1]):
        expr = F.when(u < F.lit(bound), F.lit(name)) if expr is None else expr.when(u < F.lit(bound), F.lit(name))
    return F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))


def train_test_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                     key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive train and test sets."""
    side = split_column(weights, seed, key)
    tagged = df.withColumn("__split", side)
    return (
        tagged.filter(F.col("__split") == "train").drop("__split"),
        tagged.filter(F.col("__split") == "test").drop("__split"),
    )


def fold_column(folds: int = 5, seed: int = 42, key: str = "record_id") -> Column:
    """Cross-validation fold 0..folds-1 of each key."""
    u = keyed_uniform(key, salt(seed, "fold"))
    return F.least(F.floor(u * F.lit(folds)).cast("int"), F.lit(folds - 1))


def index_rows(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` without moving the table into one task.

    The table is range-partitioned and sorted; each row gets a partition-local id, the
    per-partition row counts (one row per partition) give offsets, and a broadcast join
    adds them.  The sorted table is checkpointed so the ids are computed once."""
    ranked = cut_lineage(df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("__mid"), PARTITION_BITS)
    counts = ranked.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    from pyspark.sql import Window

    # One row per partition: a bounded table, so a global window over it is cheap.
    offsets = counts.withColumn(
        "__offset", F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__part", F.coalesce(F.col("__offset"), F.lit(0)).alias("__offset"))
    local = F.col("__mid") - F.shiftleft(part, PARTITION_BITS)
    out = ranked.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    return out.withColumn(name, F.col("__offset") + local + 1).drop("__mid", "__part", "__offset")


def stratified_sample(df: DataFrame, attacks: int = 100, benign: int = 50, seed: int = 42,
                      label: str = "label", key: str = "record_id", bucket_rows: int = 1_000_000) -> DataFrame:
    """Exactly ``attacks`` attack rows and ``benign`` benign rows, drawn uniformly with
    replacement; an empty stratum gives no rows.  Adds ``stratum``.

    Rows stand in the order of their keys' hashes, of which buckets of about ``bucket_rows`` rows are
    ranges, so the size of the buckets does not change which rows are drawn.  Bucket sizes give
    each bucket's first position within its stratum; draw ``j`` of a stratum of n rows
    picks position ``floor(u_j * n)``, which falls in one bucket.  Only the buckets holding
    a draw (at most attacks + benign of them) are read again and numbered, so the table is
    never sorted as a whole and no task holds more than one bucket."""
    spark = df.sparkSession
    stratum = F.when(is_attack(label), F.lit("attack")).when(is_benign(label), F.lit("benign"))
    tagged = df.withColumn("stratum", stratum).filter(F.col("stratum").isNotNull())
    buckets = max(1, -(-tagged.count() // bucket_rows))
    tagged = tagged.withColumn("__hash", F.shiftrightunsigned(F.xxhash64(F.col(key)), 33))
    tagged = tagged.withColumn("__bucket", F.shiftright(F.col("__hash") * F.lit(buckets), 31))
    sizes = tagged.groupBy("stratum", "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    from pyspark.sql import Window

    # One row per (stratum, bucket): a small table, so a window per stratum over it is cheap.
    within = Window.partitionBy("stratum").orderBy("__bucket")
    starts = sizes.withColumns({
        "__start": F.coalesce(F.sum("__size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "__total": F.sum("__size").over(Window.partitionBy("stratum")),
    })
    wanted = spark.createDataFrame([("attack", attacks), ("benign", benign)], "stratum string, k long")
    draws = wanted.select("stratum", F.explode(F.sequence(F.lit(1), F.greatest(F.col("k"), F.lit(1)))).alias("draw"),
                          "k").filter(F.col("draw") <= F.col("k"))
    draw_key = F.concat_ws(":", F.col("stratum"), F.col("draw").cast("string"))
    totals = starts.select("stratum", "__total").distinct()
    positions = draws.join(totals, "stratum").select(
        "stratum", "draw", F.floor(keyed_uniform(draw_key, salt(seed, "stratified")) * F.col("__total")).alias("__pos")
    )
    # The draw table holds attacks + benign rows, a bound set by the caller.
    d = F.broadcast(positions).alias("d")
    b = starts.alias("b")
    picks = d.join(b, (F.col("d.stratum") == F.col("b.stratum")) & (F.col("d.__pos") >= F.col("b.__start"))
                   & (F.col("d.__pos") < F.col("b.__start") + F.col("b.__size"))).select(
        F.col("d.stratum").alias("stratum"), F.col("b.__bucket").alias("__bucket"),
        (F.col("d.__pos") - F.col("b.__start") + 1).alias("__local"),
    )
    picks = cut_lineage(picks)
    chosen = tagged.join(F.broadcast(picks.select("stratum", "__bucket").distinct()), ["stratum", "__bucket"],
                         "left_semi")
    order = [F.col("__hash"), F.col(key)] + [F.col(c) for c in df.columns if c != key]
    numbered = chosen.withColumn(
        "__local", F.row_number().over(Window.partitionBy("stratum", "__bucket").orderBy(*order))
    )
    out = numbered.join(F.broadcast(picks), ["stratum", "__bucket", "__local"])
    return out.drop("__hash", "__bucket", "__local")


def assign_endpoints(df: DataFrame, layout: str = "one", hosts: int = 255, seed: int = 42,
                     key: str = "record_id") -> DataFrame:
    """Stand-in addresses ``src`` and ``dst`` for flows without addresses.

    ``one``: both are 192.168.1.h with h uniform on 0..hosts-1.  ``two``: src is
    192.168.a.b and dst 10.0.c.d with each part uniform on 0..254."""

    def part(name: str, n: int) -> Column:
        return F.floor(keyed_uniform(key, salt(seed, f"endpoint:{name}")) * F.lit(n)).cast("int").cast("string")

    if layout == "one":
        src = F.concat(F.lit("192.168.1."), part("src", hosts))
        dst = F.concat(F.lit("192.168.1."), part("dst", hosts))
    elif layout == "two":
        src = F.concat(F.lit("192.168."), part("a", 255), F.lit("."), part("b", 255))
        dst = F.concat(F.lit("10.0."), part("c", 255), F.lit("."), part("d", 255))
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return df.withColumns({"src": src, "dst": dst})


def number_copies(df: DataFrame, key: str = "record_id", name: str = "copy_key") -> DataFrame:
    """Add a key that tells repeated rows apart: ``key`` and, from its second row on, the row's number."""
    from pyspark.sql import Window

    number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    first = F.col(key).cast("string")
    return df.withColumn("__n", number).withColumn(
        name, F.when(F.col("__n") == 1, first).otherwise(F.concat_ws("#", first, "__n"))).drop("__n")


def drift_scale(df: DataFrame, cols: Sequence[str] = FEATURES, seed: int = 42, key: str = "record_id") -> DataFrame:
    """Moderate drift: every feature x becomes x * (0.5 + u), u uniform per row and feature."""
    return df.withColumns(
        {c: F.col(c) * (F.lit(0.5) + keyed_uniform(key, salt(seed, f"drift:{c}"))) for c in cols}
    )


def drift_scale_noise(df: DataFrame, cols: Sequence[str] = FEATURES, seed: int = 42,
                      key: str = "record_id") -> DataFrame:
    """Heavy drift: x * (0.25 + 1.5 * u1) + 10 * (u2 - 0.5), independent draws per row and feature."""
    out = {}
    for c in cols:
        u1 = keyed_uniform(key, salt(seed, f"heavy-scale:{c}"))
        u2 = keyed_uniform(key, salt(seed, f"heavy-noise:{c}"))
        out[c] = F.col(c) * (F.lit(0.25) + F.lit(1.5) * u1) + F.lit(10.0) * (u2 - F.lit(0.5))
    return df.withColumns(out)


def augment_adversarial(df: DataFrame, scale: float = 0.05, shift: float = 1.0, seed: int = 42,
                        key: str = "record_id", duration: str = "flow_duration",
                        packets: str = "total_fwd_packets") -> DataFrame:
    """The rows plus a perturbed copy of each: duration * (1 + scale * u), packets + shift.

    Adds ``augmented`` (false on originals)."""
    u = keyed_uniform(key, salt(seed, "augment"))
    copies = df.withColumns(
        {
            duration: F.col(duration) * (F.lit(1.0) + F.lit(scale) * u),
            packets: F.col(packets) + F.lit(shift),
        }
    )
    return df.withColumn("augmented", F.lit(False)).unionByName(copies.withColumn("augmented", F.lit(True)))
