"""Numpy arrays and sets of numbers in the shared checkpoint folder.

Tasks write them and map them into memory, so neither the driver nor a worker holds them whole.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import local_path, scratch_path

SET_ROWS = 4_000_000


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(os.path.abspath(local_path(folder)) if "://" not in folder else folder)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array to the shared folder; a repeated task replaces the file as a whole."""
    store, path = _store(folder)
    store.create_dir(path)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        np.lib.format.write_array(out, np.ascontiguousarray(values), allow_pickle=False)
    store.move(part, f"{path}/{name}.npy")


def open_array(folder: str, name: str) -> np.ndarray:
    """Map an array of the shared folder into memory, by way of an unnamed local copy if it is remote."""
    store, path = _store(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.asarray(np.load(f"{path}/{name}.npy", mmap_mode="r"))
    with tempfile.NamedTemporaryFile() as copy:  # the mapping outlives the file's name
        with store.open_input_stream(f"{path}/{name}.npy") as source:
            while block := source.read(1 << 24):
                copy.write(block)
        copy.flush()
        return np.asarray(np.load(copy.name, mmap_mode="r"))


@dataclass
class KeySet:
    """A set of bigints in sorted files, each known by its first number."""

    folder: str
    firsts: np.ndarray
    opened: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": {}}

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted numbers belong to the set."""
        found = np.zeros(len(keys), dtype=bool)
        limits = np.r_[np.searchsorted(keys, self.firsts), len(keys)]
        for i in np.flatnonzero(np.diff(limits)).tolist():
            if i not in self.opened:
                self.opened[i] = open_array(self.folder, str(self.firsts[i]))
            part, wanted = self.opened[i], keys[limits[i] : limits[i + 1]]
            at = np.minimum(np.searchsorted(part, wanted), len(part) - 1)
            found[limits[i] : limits[i + 1]] = part[at] == wanted
        return found


def save_set(keys: DataFrame) -> KeySet:
    """Write the distinct bigints of the column ``key`` of a written table, in ranges of about
    ``SET_ROWS``."""
    folder = scratch_path(keys.sparkSession, "keys")

    def save(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = np.concatenate([np.zeros(0, dtype=np.int64), *(f["key"].to_numpy() for f in frames)])
        if len(values):
            save_array(folder, str(values[0]), values)
        yield pd.DataFrame({"first": values[:1]})

    dealt = keys.repartitionByRange(1 + keys.count() // SET_ROWS, "key").sortWithinPartitions("key")
    firsts = dealt.select("key").mapInPandas(save, "first long").orderBy(F.col("first")).toPandas()
    return KeySet(folder, firsts["first"].to_numpy(dtype=np.int64))
