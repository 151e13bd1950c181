"""Exact inner-product search with a table of distances to pivots.

For a query ``q``, a vector ``x`` and any pivot ``p``, ``|d(q, p) - d(x, p)| <= d(q, x)``.  The
largest such difference over all pivots bounds the distance from below, and with it the
inner product ``(|q|^2 + |x|^2 - d(q, x)^2) / 2`` from above.  Vectors are tried in the order of
that bound until none that is left can reach the results found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from flowlens.llm.common import materialize, start, table

PIVOTS = 32
VECTOR_BLOCK = 20_000
QUERY_BLOCK = 2_000


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * (x @ pivots.T)
    return np.sqrt(np.maximum(square, 0))


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's best ``k`` among whole-number vectors."""
    norms = (x.astype(float) ** 2).sum(axis=1)
    table, own = _distances(x.astype(float), pivots), _distances(queries.astype(float), pivots)
    exact = max(norms.max(), float((queries.astype(float) ** 2).sum(axis=1).max())) < 2.0**52
    x, queries = (x.astype(float), queries.astype(float)) if exact else (x, queries)
    found = []
    for query_id, query, to_pivots in zip(query_ids, queries, own, strict=True):
        apart = np.abs(table - to_pivots).max(axis=1)
        square = float(query.astype(float) @ query.astype(float))
        bound = (square + norms - apart**2) / 2 + 1 + 1e-6 * (square + norms)
        bound[ids == query_id] = -np.inf
        order, tried = np.argsort(-bound), 0
        order = order[: len(order) - int((ids == query_id).sum())]
        kept, scores, step = order[:0], np.zeros(0, dtype=x.dtype), max(64, 4 * k)
        while tried < len(order) and (len(kept) < k or bound[order[tried]] >= scores.min()):
            more = order[tried : tried + step]
            kept, scores = np.r_[kept, more], np.r_[scores, x[more] @ query]
            best = np.lexsort((ids[kept], -scores))[:k]
            kept, scores = kept[best], scores[best]
            tried, step = tried + step, 2 * step
        found.append((np.full(len(kept), query_id), ids[kept], scores.astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def search_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` selects.

    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers and
    exact.  Returns ``query_id``, ``rank`` from 1, the id and ``score``; ties go to the smaller
    id, and a row never finds its own id.  Vectors take no part if they or their id are null,
    if they are empty, hold a null or non-finite component, or are so long that a score might
    not fit a bigint.  Only vectors of one length are compared.  Repeated rows count once.

    Queries and vectors meet in blocks, each read by one task; blocks are cut by hashes of ids."""
    start(vectors.sparkSession)
    x = F.transform(F.col(vector_col), lambda v: F.floor(v.cast("double") * scale))
    usable = F.forall(F.col(vector_col), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < 2.0**31 / scale))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & usable)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), x.alias("x"), is_query.alias("asks"))
    length = F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    rows, _ = materialize(rows.where(length < 2.0**62).withColumn("width", F.size("x")).distinct(), "vectors")

    sizes = {r["width"]: r for r in rows.groupBy("width").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asked")).orderBy(F.desc("n")).limit(1000).collect()}
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS * 8).select("x").collect()
    pivots = {w: np.array([r[0] for r in sample if len(r[0]) == w][:PIVOTS] or [[0] * w], dtype=float) for w in sizes}
    n = max((s["n"] for s in sizes.values()), default=1)
    asked = max((s["asked"] for s in sizes.values()), default=1)
    blocks, asking = -(-n // VECTOR_BLOCK), max(1, -(-asked // QUERY_BLOCK))

    def block(count: int) -> Column:
        return F.expr(f"cast(pmod(xxhash64(id, 1), {count}) AS int)")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def search(found: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asks):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        best = search_block(found["id"].to_numpy(), np.stack(found["x"].tolist()), asks["id"].to_numpy(),
                            np.stack(asks["x"].tolist()), pivots[int(found["width"].iloc[0])], k)
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), best, strict=True)))

    keys = ["width", "block", "asking"]
    left = rows.select("id", "x", "width", block(blocks).alias("block"), every(asking).alias("asking"))
    right = rows.where("asks").select("id", "x", "width", every(blocks).alias("block"), block(asking).alias("asking"))
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    return search_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
