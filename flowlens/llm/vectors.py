"""Near-duplicate vectors by cross-polytope hashing.

A random rotation followed by "which axis is nearest" sends close vectors to the same axis
with high probability.  Rotations are three rounds of random signs and a fast Hadamard
transform.  Each of ``TABLES`` tables joins the axes of ``ROTATIONS`` rotations to one bucket;
vectors also visit the buckets that their second-nearest axes give, one change at a time.

Buckets only have to show which vectors hang together: all links of a vector lie within its
connected group, so every group is then compared in full and in double precision.

A bucket or group of more than ``BLOCK_ROWS`` vectors is dealt over blocks, and every pair of its
blocks is compared, so no pair of it is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import materialize, start, table
from flowlens.llm.components import connected_components
from flowlens.llm.jaccard import star_edges, whole_groups
from flowlens.llm.words import mix

TABLES = 6
ROTATIONS = 2
BLOCK_ROWS = 4000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / math.sqrt(width)


def buckets(vectors: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Bucket keys, one row for each vector; each table's own bucket and then its neighbours."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    rows = np.arange(len(vectors))
    keys = []
    for number in range(TABLES):
        random = np.random.Generator(np.random.PCG64([width, number]))
        nearest, second = [], []
        for _ in range(ROTATIONS):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width))
            size = np.abs(turned)
            for axes in (nearest, second):
                axis = size.argmax(axis=1)
                axes.append((2 * axis + (turned[rows, axis] > 0)).astype(np.uint64))
                size[rows, axis] = -1
        choices = [nearest] + [[*nearest[:k], second[k], *nearest[k + 1 :]] for k in range(ROTATIONS)]
        for axes in choices:
            key = mix(label.astype(np.int64).view(np.uint64) + np.uint64((number + 1) << 40))
            for axis in axes:
                key = mix(key + axis)
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def tie(unit: np.ndarray, rows: np.ndarray, columns: np.ndarray, limit: float) -> np.ndarray:
    """Components of the vectors, tied where one of ``rows`` and one of ``columns`` have a cosine of
    ``limit`` or more."""
    component = np.arange(len(unit))
    for k in range(0, len(rows), 256):
        some = rows[k : k + 256]
        near = unit[some] @ unit[columns].T >= limit
        for i in np.flatnonzero((near & (component[columns] != component[some][:, None])).any(axis=1)):
            merged = np.unique(component[np.r_[some[i], columns[near[i]]]])
            if len(merged) > 1:
                component[np.isin(component, merged)] = merged[0]
    return component


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", least: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is ``least`` or more.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that is the
    row's own id, so keeping these rows leaves one of each group).  Rows without a label, and
    vectors that are null, empty, zero or hold a null or non-finite component, link with
    nothing; vectors of different lengths never link.  Equal vectors are compared once."""
    start(vectors.sparkSession)
    x = F.col(vector_col)
    usable = (F.col(label_col).isNotNull() & x.isNotNull()
              & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
              & F.exists(x, lambda v: v != 0))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(x, lambda v: v.cast("double")).alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"),
    )
    rows = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "vector")))
    distinct = rows.where("usable").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector"))
    distinct, _ = materialize(distinct.withColumn("width", F.size("vector")), "vectors")

    def publish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby("width", sort=False):
                unit = unit_rows(part["vector"])
                keys = buckets(unit, part["label"].to_numpy())
                coarse = np.round(unit * (127 / np.abs(unit).max(axis=1, keepdims=True))).astype(np.int8)
                yield pd.DataFrame({"key": keys.ravel(), "node": np.repeat(part["node"].to_numpy(), keys.shape[1]),
                                    "coarse": [c for c in map(bytes, coarse.view(np.uint8)) for _ in keys[0]]})

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limit = math.cos(math.acos(least) + 0.03)  # room for the rounding of coarse vectors
        for frame in whole_groups(frames, ["key", "low", "high"]):
            for _, part in frame.groupby(frame["coarse"].str.len(), sort=False):
                key, low, high, own, node = (part[c].to_numpy() for c in ("key", "low", "high", "own", "node"))
                begins = np.flatnonzero(np.r_[True, (np.diff(key) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)])
                n = np.diff(np.r_[begins, len(key)])
                unit = unit_rows([np.frombuffer(c, dtype=np.int8) for c in part["coarse"]])
                left = begins[n == 2]
                left = left[np.einsum("ij,ij->i", unit[left], unit[left + 1]) >= limit]
                yield pd.DataFrame({"a": node[left], "b": node[left + 1]})
                for begin, size in zip(begins[n > 2], n[n > 2], strict=True):
                    group = slice(begin, begin + size)
                    sides = (np.flatnonzero(own[group] == side[begin]) for side in (low, high))
                    yield star_edges(node[group], tie(unit[group], *sides, limit))

    keyed = distinct.mapInPandas(publish, "key long, node long, coarse binary")
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK_ROWS)
    keyed = keyed.join(crowded, "key", "left")
    keyed = keyed.withColumn("blocks", F.expr(f"cast(ceil(coalesce(n, 1) / {BLOCK_ROWS}) AS int)"))
    keyed = keyed.withColumn("own", F.expr("cast(pmod(xxhash64(node, key), blocks) AS int)"))
    keyed = keyed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    keyed = keyed.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "own", "node", "coarse")
    keyed = keyed.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    group = connected_components(keyed.mapInPandas(meet, "a long, b long")).withColumnRenamed("component", "group")

    members = distinct.join(group, "node")
    members = members.join(members.groupBy("group").agg(F.count(F.lit(1)).alias("n")), "group")
    members = members.withColumn("blocks", F.expr(f"cast(ceil(n / {BLOCK_ROWS}) AS int)"))
    members = members.withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) AS int)"))
    # Every block of a large group meets every other one: as the side that counts, then as the side counted.
    members = members.withColumn("cell", F.explode(F.expr("""array_union(
        transform(sequence(0, blocks - 1), other -> struct(own AS counts, other AS counted)),
        transform(sequence(0, blocks - 1), other -> struct(other AS counts, own AS counted)))""")))
    members = members.select("group", "cell.*", "own", "node", "copies", "vector")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["group", "counts", "counted"]
        for frame in whole_groups(frames, keys):
            for _, cell in frame.groupby(keys, sort=False):
                unit, node, own = unit_rows(cell["vector"]), cell["node"].to_numpy(), cell["own"].to_numpy()
                rows, columns = (np.flatnonzero(own == cell[side].iloc[0]) for side in ("counts", "counted"))
                copies = cell["copies"].to_numpy()[columns]
                links = [(unit[rows[k : k + 256]] @ unit[columns].T >= least) @ copies for k in range(0, len(rows), 256)]
                yield pd.DataFrame({"a": node[rows], "b": node[rows], "links": np.concatenate(links)})
                yield star_edges(node, tie(unit, rows, columns, least)).assign(links=0)

    members = members.repartition("group", "counts", "counted").sortWithinPartitions("group", "counts", "counted")
    compared, _ = materialize(members.mapInPandas(compare, "a long, b long, links long"), "links")
    component = connected_components(compared.select("a", "b"))
    counts = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = distinct.select("node", "copies").join(counts, "node", "left").join(component, "node", "left")
    found = rows.select("id", "node").join(nodes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = found.where("node IS NOT NULL").groupBy("component").agg(F.min("id").alias("smallest"))
    found = found.join(smallest, "component", "left").withColumn("smallest", F.coalesce("smallest", "id"))
    return found.select(
        F.col("id").alias(id_col), F.coalesce(F.col("links") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.col("smallest").alias("component_id"), F.col("id").eqNullSafe(F.col("smallest")).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings of the same label with a cosine of 0.93 or more."""
    return similar_vectors(table(spark, data_dir, "embeddings"))
