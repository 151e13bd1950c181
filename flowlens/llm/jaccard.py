"""Exact similarity join of documents on word shingles, by distances to pivot documents.

Jaccard distance is a metric: if two documents lie within ``r`` of each other, their
distances to any third one, a pivot, differ by at most ``r``.  Two unrelated texts share
nothing, so distances to far pivots are all 1 and tell nothing; pivots must come from the
neighbourhood.  The join therefore has two steps.

1. Regions.  Two linked sets differ in at most ``T`` shingles, ``T`` being known from their
   sizes.  Shingle hashes are cut into more than ``T`` slices, so at least some slices are equal
   in both, and sets meet at the rarest of them.  Where they meet, pivots and counts
   of shingles in ``SKETCH`` coarse parts, which also differ by at most ``T`` in all, tell
   apart the sets that only share a passage.  What stays together is a region; no linked pair
   is ever split.
2. Pivots.  Within a region, documents are measured against one pivot after another.  A
   document needs no further comparison once all documents whose distance to some pivot
   lies within ``r`` of its own are known to be in its own component.

A region of more than ``REGION_ROWS`` documents is dealt over several tasks that share its
pivots; only if that leaves it in more than one piece, pairs of its blocks are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import materialize, start, table
from flowlens.llm.components import connected_components
from flowlens.llm.words import mix, shingle_sets, text_groups
from flowlens.session import remove_own_folder

REGION_ROWS = 2000
SHARED_PIVOTS = 8
SKETCH = 32


def size_classes(most: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First set size of each class up to one above ``most``, and by how many shingles two
    linked sets can differ if neither is above the class.  Linked sets lie in the same class
    or in neighbouring ones."""
    first = [1]
    while first[-1] <= most or len(first) < 4:
        first.append(max(first[-1] + 1, -(-first[-1] * 100 // percent)))
    first.append(max(first[-1] + 1, -(-first[-1] * 100 // percent)))
    last = np.array(first[1:]) - 1
    return np.array(first[:-1]), 2 * last * (100 - percent) // (100 + percent)


def slice_keys(values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The owner (its position) and the key of every slice by which linked sets can meet, and how
    many of the owner's most frequent keys it can do without.

    Of ``S`` slices, linked sets share at least ``S - T``.  If all sets leave out the first
    ``S - T - 1`` of their slices in one common order, the last slice that two linked sets share
    is still left in both.  Empty slices come first in that order, so most need no key."""
    first, differ = size_classes(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(first, sizes, side="right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    owners, keys, spares = [], [], []
    for step in (0, 1):
        size_class = np.maximum(own, 0) + step
        reach = differ[size_class]
        slices = reach + 4 + reach // 5
        used = reach[owner] > 0
        at, value = owner[used], values[used]
        if not len(at):
            continue
        part = ((value >> np.uint64(32)) * slices[at].astype(np.uint64)) >> np.uint64(32)
        begins = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (part[1:] != part[:-1])])
        content = np.add.reduceat(mix(value), begins)
        at, part = at[begins], part[begins]
        salt = mix(size_class.astype(np.uint64) << np.uint64(32))
        spare = slices - reach - 1 - (slices - np.bincount(at, minlength=len(sizes)))
        owners.append(at)
        keys.append(mix(content + mix(salt[at] + part)))
        spares.append(np.maximum(spare, 0)[at])
        for i in np.flatnonzero((spare < 0) & (reach > 0) & (sizes > 0)):
            empty = np.setdiff1d(np.arange(slices[i]), part[at == i])[spare[i] :].astype(np.uint64)
            owners.append(np.full(len(empty), i))
            keys.append(mix(mix(salt[i] + empty)))
            spares.append(np.zeros(len(empty), dtype=np.int64))
    if not owners:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return np.concatenate(owners), np.concatenate(keys), np.concatenate(spares)


def pivot_components(component: np.ndarray, measure: Callable[[int], tuple[np.ndarray, np.ndarray]],
                     radius: np.ndarray) -> np.ndarray:
    """Merge components until every linked pair is in one.

    ``component`` names each member's component so far by a number; ``measure(pivot)``
    gives all distances to a member and which members are linked to it; ``radius`` bounds
    how far from each member the members linked to it can lie."""
    component = component.copy()
    done = np.full(len(component), len(component) < 2)
    while not done.all():
        pivot = int(np.argmin(done))
        distance, linked = measure(pivot)
        merged = np.unique(component[linked])
        component[np.isin(component, merged)] = component[pivot]
        order = np.argsort(distance)
        near, mine, reach = distance[order], component[order], radius[order] + 1e-9
        changes = np.r_[0, np.cumsum(mine[1:] != mine[:-1])]
        low = np.searchsorted(near, near - reach)
        high = np.searchsorted(near, near + reach, side="right") - 1
        done[order[changes[low] == changes[high]]] = True
        done[pivot] = True
    return component


def link_sets(values: np.ndarray, sizes: np.ndarray, percent: int, component: np.ndarray) -> np.ndarray:
    """Components of shingle sets by Jaccard distance, starting from known ones."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    names, shingle = np.unique(values, return_inverse=True)
    begins = np.cumsum(sizes) - sizes

    def measure(pivot: int) -> tuple[np.ndarray, np.ndarray]:
        has = np.zeros(len(names), dtype=bool)
        has[shingle[begins[pivot] : begins[pivot] + sizes[pivot]]] = True
        shared = np.bincount(owner[has[shingle]], minlength=len(sizes))
        union = sizes + sizes[pivot] - shared
        return 1 - shared / union, 100 * shared >= percent * union

    return pivot_components(component, measure, np.full(len(sizes), (100 - percent) / 100))


def sketches(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles of each set fall into each coarse part, 255 at most."""
    part = (mix(values) % np.uint64(SKETCH)).astype(np.int64)
    cell = np.repeat(np.arange(len(sizes)), sizes) * SKETCH + part
    return np.minimum(np.bincount(cell, minlength=len(sizes) * SKETCH), 255).reshape(-1, SKETCH).astype(np.uint8)


def most_apart(sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """By how many shingles linked sets of these sizes can differ."""
    return (sizes + others) * (100 - percent) / (100 + percent)


def link_sketches(counts: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Components of sets that may be linked by what their sketches tell."""
    counts = counts.astype(np.int64)

    def measure(pivot: int) -> tuple[np.ndarray, np.ndarray]:
        apart = np.abs(counts - counts[pivot]).sum(axis=1)
        return apart, apart <= most_apart(sizes, sizes[pivot], percent)

    return pivot_components(np.arange(len(sizes)), measure, most_apart(sizes, sizes * 100 / percent, percent))


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``keys``, cut anew so that no group is split between two."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        begin = len(frame) if last.all() else int(np.flatnonzero(~last)[-1]) + 1
        same = rest and (rest[-1][keys].iloc[-1] == frame[keys].iloc[0]).all()
        if last.all() and same:
            rest.append(frame)
            continue
        if last.all():
            if rest:
                yield pd.concat(rest)
            rest = [frame]
            continue
        yield pd.concat([*rest, frame.iloc[:begin]])
        rest = [frame.iloc[begin:]]
    if rest:
        yield pd.concat(rest)


def set_names(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit number for each whole set, equal for equal sets."""
    total = np.r_[np.uint64(0), np.cumsum(mix(values))]
    ends = np.cumsum(sizes)
    return mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def star_edges(node: np.ndarray, component: np.ndarray) -> pd.DataFrame:
    """Ties every node to the first one of its component."""
    _, first, which = np.unique(component, return_index=True, return_inverse=True)
    hub = node[first][which]
    return pd.DataFrame({"a": node[hub != node], "b": hub[hub != node]})


def _links(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``a, b`` that tie together the linked sets of each ``(region, block)``.

    ``rows`` also holds each set's ``node``, its ``text`` and its component so far."""

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["region", "block"]):
            for _, group in frame.groupby(["region", "block"], sort=False):
                group = group.drop_duplicates(["node", "text"])
                if len(group) > 1:
                    node = group["node"].to_numpy()
                    values, sizes = shingle_sets(group["text"].tolist(), words)
                    right = set_names(values, sizes) == node  # another text may stand under a repeated id
                    values, sizes, group = values[np.repeat(right, sizes)], sizes[right], group[right]
                    yield star_edges(node[right], link_sets(values, sizes, percent, group["component"].to_numpy()))

    dealt = rows.select("region", "block", "node", "component", "text").repartition("region", "block")
    return dealt.sortWithinPartitions("region", "block").mapInPandas(link, "a long, b long")


def _blocks(rows: DataFrame, blocks: str) -> DataFrame:
    """One row for each block of the array expression ``blocks`` that a set takes part in."""
    return rows.withColumn("block", F.explode(F.expr(blocks)))


def _join_regions(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges that connect the linked sets of every region (``region, members, node, text``)."""
    rows = rows.withColumn("blocks", F.expr(f"cast(ceil(members / {REGION_ROWS}) AS int)"))
    rows = rows.withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) AS int)"))
    shared = f"blocks > 1 AND pmod(xxhash64(node, 1), members) < {SHARED_PIVOTS}"
    first = _blocks(rows, f"if({shared}, sequence(0, blocks - 1), array(own))").withColumn("component", F.col("node"))
    links, _ = materialize(_links(first, words, percent), "links")

    # Regions dealt over several tasks: sets outside the largest component still have to meet the others.
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return links
    large = large.join(connected_components(links), "node", "left")
    large, _ = materialize(large.withColumn("component", F.coalesce("component", "node")), "large-regions")
    parts = large.groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.groupBy("region").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                        (F.sum("n") - F.max("n")).alias("outside"))
    parts = parts.where("outside > 0").withColumn("parts", F.expr(f"cast(ceil(outside / {REGION_ROWS}) AS int)"))
    large = large.join(parts, "region").withColumn("part", F.expr("cast(pmod(xxhash64(node, 2), parts) AS int)"))
    meet = _blocks(large, """if(component = largest,
        transform(sequence(0, parts - 1), p -> p * blocks + own),
        concat(transform(sequence(0, blocks - 1), b -> part * blocks + b),
               transform(sequence(0, parts - 1),
                         p -> parts * blocks + least(p, part) * parts + greatest(p, part))))""")
    return links.union(_links(meet, words, percent))


def _near_sets(measured: DataFrame, keys: DataFrame, percent: int) -> tuple[DataFrame, list[str]]:
    """Edges ``a, b`` between sets that share a key and may be linked by their sketches, and the
    folders that can go once the edges are used."""
    meet = keys.selectExpr("key", "node", "spare", "min(node) OVER (PARTITION BY key) AS low",
                           "max(node) OVER (PARTITION BY key) AS high").where("low <> high")
    meet = meet.select("key", "node", "spare").distinct().withColumn("members", F.expr("count(1) OVER (PARTITION BY key)"))
    # Keys that many sets share mostly stem from common passages; every set leaves out its most frequent ones.
    place = "row_number() OVER (PARTITION BY node, spare ORDER BY members DESC, key)"
    meet = meet.withColumn("place", F.expr(place)).where("place > spare")
    meet = meet.selectExpr("key", "node", "min(node) OVER (PARTITION BY key) AS low",
                           "count(1) OVER (PARTITION BY key) AS members")
    meet, meet_folder = materialize(meet.where("members > 1"), "meetings")
    sets = measured.groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            left, right = (np.frombuffer(b"".join(frame[c]), dtype=np.uint8).reshape(-1, SKETCH).astype(np.int64)
                           for c in ("sketch", "low_sketch"))
            apart = np.abs(left - right).sum(axis=1)
            near = apart <= most_apart(frame["n"].to_numpy(), frame["low_n"].to_numpy(), percent)
            yield frame[["node", "low"]].assign(near=near)

    # Most groups are one family around their smallest set.
    pairs = meet.where("node <> low").select("node", "low").distinct().join(sets, "node")
    pairs = pairs.join(sets.toDF("low", "low_n", "low_sketch"), "low")
    pairs, pairs_folder = materialize(pairs.mapInPandas(compare, "node long, low long, near boolean"), "pairs")

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["key"]):
            for _, group in frame.groupby("key", sort=False):
                counts = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint8).reshape(-1, SKETCH)
                yield star_edges(group["node"].to_numpy(), link_sketches(counts, group["n"].to_numpy(), percent))

    # The others are mixed: all of their sets are measured against pivots.
    mixed = meet.where("members > 2").join(pairs.where("NOT near"), ["node", "low"]).select("key").distinct()
    mixed = meet.join(mixed, "key").join(sets, "node").select("key", "node", "n", "sketch")
    mixed = mixed.repartition("key").sortWithinPartitions("key").mapInPandas(split, "a long, b long")
    edges = pairs.where("near").selectExpr("node AS a", "low AS b").union(mixed)
    return edges, [meet_folder, pairs_folder]


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` or more.

    Two documents are linked when ``100 * intersection >= percent * union``.  Returns one row
    per input row: the id, ``n_shingles`` and ``component_id``, the smallest id reachable by
    links.  Documents with equal sets are compared once.  A null or blank text has no
    shingles and no links; a text of fewer words counts as one shingle.  Repeated rows are
    kept.  A row with a null id gets a null component.  Other columns are ignored."""
    start(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low, high in text_groups(texts := frame["text"].tolist()):
                values, sizes = shingle_sets(texts[low:high], words)
                yield pd.DataFrame({"id": frame["id"][low:high], "n_shingles": sizes,
                                    "node": set_names(values, sizes),
                                    "sketch": [c.tobytes() for c in sketches(values, sizes)]})

    def publish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        published = np.zeros(0, dtype=np.int64)
        for frame in frames:
            for low, high in text_groups(texts := frame["text"].tolist()):
                values, sizes = shingle_sets(texts[low:high], words)
                node = set_names(values, sizes)
                fresh = np.zeros(len(node), dtype=bool)
                fresh[np.unique(node, return_index=True)[1]] = True
                fresh &= ~np.isin(node, published)
                published = np.concatenate([published, node[fresh]])
                owner, key, spare = slice_keys(values[np.repeat(fresh, sizes)], sizes[fresh], percent)
                yield pd.DataFrame({"key": key.view(np.int64), "node": node[fresh][owner], "spare": spare})

    measured, _ = materialize(
        docs.mapInPandas(measure, "id long, n_shingles long, node long, sketch binary"), "sets"
    )
    keys = docs.where("id IS NOT NULL").select("text").mapInPandas(publish, "key long, node long, spare int")
    near, used = _near_sets(measured, keys, percent)
    region = connected_components(near).withColumnRenamed("component", "region")
    for folder in used:
        remove_own_folder(docs.sparkSession, folder)

    members = measured.where("id IS NOT NULL").groupBy("node").agg(F.min("id").alias("id")).join(region, "node")
    members = members.join(members.groupBy("region").agg(F.count(F.lit(1)).alias("members")), "region")
    rows, _ = materialize(members.join(docs, "id").drop("id"), "regions")

    component = connected_components(_join_regions(rows, words, percent))
    found = measured.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = found.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    found = found.join(smallest, "component", "left")
    return found.select(
        F.col("id").alias(id_col), "n_shingles",
        F.expr("if(n_shingles > 0 AND id IS NOT NULL, smallest, id)").alias("component_id"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that share 85% of their four-word shingles."""
    return jaccard_components(table(spark, data_dir, "documents"))
