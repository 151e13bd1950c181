"""Counts of many distinct whole numbers behind a minimal perfect hash.

The hash gives each of ``n`` known keys its own place from 0 to ``n - 1`` with a few bits a key: a
key sets a bit that no other key hits, and keys that collide try again in the next, smaller level;
the number of bits set before its own is the key's place.  Unknown keys get some place too, so the
keys are stored in order of their places and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrays import open_array, save_array
from flowlens.llm.words import mix
from flowlens.session import scratch_path

BUCKET_KEYS = 2_000_000
FAN_IN = 16  # vectors that are added in one task
SPREAD = 1.5  # bits for each key of a level


def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Places of known keys: the sizes of the levels in bits, all bits in words of 64, and the
    number of bits set before each word."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray, before: np.ndarray):
        self.sizes, self.words, self.before = sizes, words, before

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct keys."""
        sizes, bits = [], []
        while len(keys):
            size = -(-int(SPREAD * len(keys) + 1) // 64) * 64
            at = _bit(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            keys = keys[~alone[at]]
            sizes.append(size)
            bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
        words = np.concatenate(bits) if bits else np.zeros(0, dtype=np.uint64)
        ones = np.bitwise_count(words).astype(np.uint32)
        return cls(np.array(sizes, dtype=np.int64), words, np.cumsum(ones, dtype=np.uint32) - ones)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; -1 for some of the unknown keys."""
        found, left, first = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = _bit(keys[left], level, size) + first
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[left[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(lower)
            left, first = left[~hit], first + size
        return found


@dataclass
class KeyCounts:
    """Counts in files of the shared folder, in buckets by the key's remainder."""

    folder: str
    buckets: int
    opened: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": {}}

    def part(self, bucket: int, what: str):
        if (bucket, what) not in self.opened:
            if what == "hash":
                value = PerfectHash(*(open_array(self.folder, f"{bucket}-{name}") for name in ("sizes", "words", "before")))
            else:
                value = open_array(self.folder, f"{bucket}-{what}")
            self.opened[bucket, what] = value
        return self.opened[bucket, what]

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 if it was never counted."""
        result = np.zeros(len(keys), dtype=np.int64)
        bucket_of = keys % self.buckets
        for bucket in np.unique(bucket_of).tolist():
            at = np.flatnonzero(bucket_of == bucket)
            places = self.part(bucket, "hash").places(keys[at])
            at, places = at[places >= 0], places[places >= 0]
            same = self.part(bucket, "keys")[places] == keys[at]
            result[at[same]] = self.part(bucket, "counts")[places[same]]
        return result


def count_keys(counts: DataFrame, rows: int) -> KeyCounts:
    """Add up ``key, n`` rows of a written table, which has at most ``rows`` rows.

    Keys are bigints of 0 or more.  Distinct keys are hashed in buckets; then each task adds its
    rows into one vector a bucket, and the vectors are added in a tree of ``FAN_IN`` branches."""
    spark = counts.sparkSession
    table = KeyCounts(scratch_path(spark, "counts"), 1 + rows // BUCKET_KEYS)
    bucket = F.expr(f"cast(key % {table.buckets} AS int)").alias("bucket")

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        keys, name = frame["key"].to_numpy(), int(frame["bucket"].iloc[0])
        known = PerfectHash.of(keys)
        ordered = np.empty_like(keys)
        ordered[known.places(keys)] = keys
        for what, values in (("sizes", known.sizes), ("words", known.words), ("before", known.before), ("keys", ordered)):
            save_array(table.folder, f"{name}-{what}", values)
        return pd.DataFrame({"bucket": [name]})

    def add_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        task = 0
        for frame in frames:
            for name, rows in frame.groupby("bucket"):
                if name not in totals:
                    totals[name] = np.zeros(len(table.part(name, "keys")), dtype=np.int64)
                np.add.at(totals[name], table.part(name, "hash").places(rows["key"].to_numpy()), rows["n"].to_numpy())
                task = int(rows["task"].iloc[0])
        for name, total in totals.items():
            yield pd.DataFrame({"bucket": [name], "branch": [task], "total": [total.tobytes()]})

    def add(frame: pd.DataFrame) -> np.ndarray:
        return sum(np.frombuffer(total, dtype=np.int64) for total in frame["total"])

    def add_branch(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.iloc[:1].assign(total=[add(frame).tobytes()])

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        save_array(table.folder, f"{frame['bucket'].iloc[0]}-counts", add(frame))
        return frame[["bucket"]].iloc[:1]

    counts.select("key").distinct().select("key", bucket).groupBy("bucket").applyInPandas(build, "bucket int").count()
    form = "bucket int, branch int, total binary"
    sums = counts.select("key", "n", bucket, F.spark_partition_id().alias("task")).mapInPandas(add_rows, form)
    for _ in range(2):
        sums = sums.withColumn("branch", F.expr(f"branch div {FAN_IN}").cast("int"))
        sums = sums.groupBy("bucket", "branch").applyInPandas(add_branch, form)
    sums.groupBy("bucket").applyInPandas(finish, "bucket int").count()
    return table
