"""Vector operators against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import topk, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n long, id string"


def sample(seed: int = 1) -> list[tuple]:
    draw = np.random.default_rng(seed)
    rows = []
    for family in range(40):
        center = draw.normal(size=24)
        for _ in range(1 + family % 6):
            rows.append((center + draw.normal(size=24) * draw.choice([0.02, 0.2]), family % 3))
    rows += [(rows[5][0], rows[5][1]), (rows[5][0], None), (rows[5][0] * 7, rows[5][1])]
    table = [(i, [float(np.float32(v)) for v in x], label, 0, "x") for i, (x, label) in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24, [1.0, 2.0], [1.0, 2.0]]
    return table + [(1000 + i, x, 0, 0, "x") for i, x in enumerate(odd)]


def usable(x) -> bool:
    return bool(x) and all(v is not None and np.isfinite(v) for v in x)


@pytest.mark.parametrize("block", [4000, 3])
def test_vector_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rows = sample()
    links = {r[0]: {r[0]} for r in rows}
    for i, a, label, *_ in rows:
        for j, b, other, *_ in rows:
            if i != j and label is not None and label == other and usable(a) and usable(b) and len(a) == len(b) and any(a) and any(b):
                if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                    links[i].add(j)
    reach = {i: min(near) for i, near in links.items()}
    for _ in rows:
        reach = {i: min(reach[j] for j in near) for i, near in links.items()}
    found = vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (len(near) - 1, reach[i], reach[i] == i) for i, near in links.items()}


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    """Vectors with a common direction fill few buckets, each far larger than a block."""
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 20)
    draw = np.random.default_rng(5)
    first = 1.5 * draw.normal(size=16) + draw.normal(size=(300, 16))
    apart = 0.3 * np.linalg.norm(first, axis=1, keepdims=True) * vectors.unit_rows(draw.normal(size=(300, 16)))
    x = np.concatenate([first, first + apart]).astype(np.float32)
    unit = vectors.unit_rows(x)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 0, 0, "x") for i, v in enumerate(x)], SCHEMA)
    found = {r.vec_id: r.n_links for r in vectors.similar_vectors(table).collect()}
    assert found == dict(enumerate(links.tolist()))


@pytest.mark.parametrize("block", [20_000, 17])
def test_search_is_exact(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", block)
    monkeypatch.setattr(topk, "QUERY_BLOCK", block // 4)
    rows = sample(2)
    whole = {i: np.floor(1024 * np.array(x, dtype=float)).astype(np.int64) for i, x, *_ in rows if usable(x)}
    wanted = {}
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q and len(x) == len(whole[q]))
        wanted |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    found = topk.search_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == wanted


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert vectors.similar_vectors(nothing).count() == 0
    assert topk.search_vectors(nothing, F.col("vec_id") % 5 == 0).count() == 0
