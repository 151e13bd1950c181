"""An n-gram language model as a trie of compact levels that workers map into memory.

Level 1 lists the words, and level ``n`` the n-grams, as sorted whole numbers: an n-gram is its
context's position in the level before, times the number of words, plus the position of its
last word.  Following the coding of Elias and Fano, the high bits of a sorted list become
rising pointers and only the low bits are stored for each entry.  A look-up goes from a
context to its range and searches the successor there.

Each task counts its texts and deals the counts by ranges of contexts; the task that gets a range
adds them up, sorts them and writes them as a file of the level under the shared checkpoint folder.
Workers open these files without reading them whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.arrays import open_array, save_array
from flowlens.llm.common import fold_of, start, table
from flowlens.llm.words import text_groups, word_hashes
from flowlens.session import scratch_path

FILE_ROWS = 2_000_000  # counted tokens for each file of a level
HELD_ROWS = 3_000_000  # counts that a task holds before it deals them
DISCOUNT = 0.75
LOG_STEPS = 4096  # quantised probabilities: steps of one 4096th in the decimal logarithm
END = np.uint64(0x5BD1E995_00000001)


def encode_sorted(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Pointers and low bits of rising whole numbers, about eight entries for each pointer."""
    span = int(keys[-1] - keys[0]) + 1
    shift = max(0, (8 * span // len(keys)).bit_length() - 1)
    relative = keys - keys[0]
    high = relative >> np.uint64(shift)
    kind = next(t for bits, t in ((8, "u1"), (16, "u2"), (32, "u4"), (64, "u8")) if shift <= bits)
    return {
        "head": np.array([keys[0], shift, len(keys)], dtype=np.uint64),
        "pointers": np.searchsorted(high, np.arange(int(high[-1]) + 2, dtype=np.uint64)).astype(np.uint32),
        "low": (relative & np.uint64((1 << shift) - 1)).astype(kind),
    }


class SortedKeys:
    """Look-ups in an encoded list."""

    def __init__(self, folder: str, name: str):
        self.low, self.pointers = open_array(folder, f"{name}-low"), open_array(folder, f"{name}-pointers")
        first, shift, n = open_array(folder, f"{name}-head").tolist()
        self.first, self.shift, self.n = np.uint64(first), np.uint64(shift), int(n)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        relative = keys - self.first
        high = relative >> self.shift
        inside = np.flatnonzero((keys >= self.first) & (high < len(self.pointers) - 1))
        high = high[inside].astype(np.int64)
        wanted = (relative[inside] & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(self.low.dtype)
        at = self.pointers[high].astype(np.int64)
        size = self.pointers[high + 1] - at
        filled = size > 0
        inside, wanted, at, size = inside[filled], wanted[filled], at[filled], size[filled]
        while size.max(initial=0) > 1:  # the last entry up to the wanted one is among ``size`` from ``at``
            half = size >> 1
            at = np.where(self.low[at + half] <= wanted, at + half, at)
            size -= half
        hit = self.low[at] == wanted
        found = np.full(len(keys), -1, dtype=np.int64)
        found[inside[hit]] = at[hit]
        return found


@dataclass
class Level:
    """Files of one level in the order of their keys: each file's first key and context, and size."""

    folder: str
    files: pd.DataFrame
    opened: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": {}}

    def _part(self, number: int, what: str):
        if (number, what) not in self.opened:
            name = f"{self.files['name'][number]}-{what}"
            self.opened[number, what] = SortedKeys(self.folder, name) if what == "keys" else open_array(self.folder, name)
        return self.opened[number, what]

    def _each(self, values: np.ndarray, firsts: str, kind: type, look_up: Callable) -> np.ndarray:
        """What ``look_up`` gives for a file's number and the values of that file, by the files' first
        values.  Each different value is looked up once, from the smallest to the largest, so that files
        are read from their start to their end."""
        if not len(values):
            return np.zeros(0, dtype=kind)
        order = np.argsort(values)
        ranked = values[order]
        new = np.r_[True, ranked[1:] != ranked[:-1]]
        different = ranked[new]
        limits = np.r_[0, np.searchsorted(different, self.files[firsts].to_numpy()[1:]), len(different)]
        found = np.empty(len(different), dtype=kind)
        for number in np.flatnonzero(np.diff(limits)).tolist():
            part = slice(limits[number], limits[number + 1])
            found[part] = look_up(number, different[part])
        result = np.empty(len(values), dtype=kind)
        result[order] = found[np.cumsum(new) - 1]
        return result

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of keys in the whole level, or -1."""
        def look_up(number: int, keys: np.ndarray) -> np.ndarray:
            local = self._part(number, "keys").find(keys.astype(np.uint64))
            return np.where(local >= 0, local + self.files["begin"][number], -1)

        return self._each(keys, "key", np.int64, look_up)

    def take(self, what: str, positions: np.ndarray) -> np.ndarray:
        """Stored values of entries."""
        def look_up(number: int, positions: np.ndarray) -> np.ndarray:
            return self._part(number, what)[positions - self.files["begin"][number]]

        return self._each(positions, "begin", float, look_up)

    def left_over(self, contexts: np.ndarray) -> np.ndarray:
        """The share of each context's probability that its entries leave to shorter contexts."""
        def look_up(number: int, contexts: np.ndarray) -> np.ndarray:
            left, place = self._part(number, "left"), contexts - self.files["context"][number]
            inside = (place >= 0) & (place < len(left))
            result = np.ones(len(contexts))
            result[inside] = 10 ** (-left[place[inside]].astype(float) / LOG_STEPS)
            return result

        return self._each(contexts, "context", float, look_up)


def _quantise(chance: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log10(np.maximum(chance, 1e-15)) * LOG_STEPS), 65535).astype(np.uint16)


@dataclass
class NgramModel:
    """Levels of the trie, and how many tokens and different tokens were counted."""

    levels: list[Level]
    tokens: int
    words: int

    def walk(self, texts: list[str | None], order: int) -> tuple[np.ndarray, np.ndarray, list]:
        """Each token's position in level 1 (-1: unknown), each text's number of tokens, and for
        n = 2 .. ``order`` where a known context of n - 1 tokens precedes a known token, as
        (places, contexts, keys of the n-grams, their positions in level n)."""
        hashes, counts = word_hashes(texts)
        hashes = (np.insert(hashes, np.cumsum(counts), END) >> np.uint64(1)).astype(np.int64)
        token = self.levels[0].find(hashes) if self.levels else np.full(len(hashes), -1)
        lengths = counts + 1
        begins = np.cumsum(lengths) - lengths
        node, steps = token, []
        for n in range(2, order + 1):
            before = np.r_[-1, node[:-1]]
            before[begins] = -1
            places = np.flatnonzero(before >= 0)
            keys = np.where(token[places] >= 0, before[places] * self.words + token[places], -1)
            node = np.full(len(token), -1)
            if n <= len(self.levels):
                node[places] = self.levels[n - 1].find(keys)
            steps.append((places, before[places], keys, node[places]))
        return token, lengths, steps

    def score(self, texts: list[str | None]) -> pd.DataFrame:
        """Tokens, known tokens, and log10 probabilities by single tokens and by the model."""
        token, lengths, steps = self.walk(texts, len(self.levels))
        begins, known = np.cumsum(lengths) - lengths, token >= 0
        count = np.zeros(len(token))
        if known.any():
            count[known] = self.levels[0].take("counts", token[known])
        chance = (count + 0.1) / (self.tokens + 0.1 * (self.words + 1))
        base = np.add.reduceat(np.log10(chance), begins)
        for level, (places, contexts, _, node) in zip(self.levels[1:], steps, strict=False):
            chance[places] *= level.left_over(contexts)
            seen = node >= 0
            chance[places[seen]] += 10 ** (-level.take("chances", node[seen]) / LOG_STEPS)
        return pd.DataFrame({"n_tokens": lengths, "n_known": np.add.reduceat(known.astype(np.int64), begins),
                             "base_score": base, "score": np.add.reduceat(np.log10(chance), begins)})


def add_counts(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and the sum of each one's counts."""
    key, n = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, dtype=np.int64)
    return key[begins], np.add.reduceat(n, begins) if len(key) else n


def pack_numbers(values: np.ndarray) -> bytes:
    """Whole numbers by byte: all lowest bytes first, so that empty high bytes compress to nothing."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _add_level(texts: DataFrame, model: NgramModel, span: int, last: bool, folder: str) -> pd.DataFrame:
    """Count and write the next level of the trie; a file holds ``span`` contexts, or ``span`` keys of
    the first level."""
    number, words = len(model.levels) + 1, max(model.words, 1)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def dealt() -> Iterator[pd.DataFrame]:
            key, n = add_counts(keys, times)
            if not len(key):
                return
            file = key // words // span
            begins = np.flatnonzero(np.r_[True, file[1:] != file[:-1]])
            for low, high in zip(begins, [*begins[1:], len(key)], strict=True):
                yield pd.DataFrame({"file": file[low : low + 1], "n": [pack_numbers(n[low:high])],
                                    "keys": [pack_numbers(np.diff(key[low:high], prepend=0))]})

        keys, times = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for frame in frames:
            for low, high in text_groups(rows := frame["text"].tolist(), 2_000_000):
                if number == 1:
                    hashes, counts = word_hashes(rows[low:high])
                    found = (np.r_[hashes, np.full(len(counts), END)] >> np.uint64(1)).astype(np.int64)
                else:
                    found = model.walk(rows[low:high], number)[2][-1][2]
                key, n = np.unique(found[found >= 0], return_counts=True)
                keys.append(key)
                times.append(n)
            if sum(map(len, keys)) > HELD_ROWS:
                yield from dealt()
                keys, times = keys[:1], times[:1]
        yield from dealt()

    def write(frame: pd.DataFrame) -> pd.DataFrame:
        keys, n = add_counts([np.cumsum(unpack_numbers(k)) for k in frame["keys"]], list(map(unpack_numbers, frame["n"])))
        name = f"level{number}-{keys[0]}"
        for what, values in encode_sorted(keys.astype(np.uint64)).items():
            save_array(folder, f"{name}-keys-{what}", values)
        if number == 1 or not last:
            save_array(folder, f"{name}-counts", n.astype(np.uint32 if n.max() < 2**32 else np.uint64))
        context = keys // words
        if number > 1:
            begins = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
            total = model.levels[-1].take("counts", context[begins])
            share = (n - DISCOUNT) / np.repeat(total, np.diff(np.r_[begins, len(keys)]))
            left = np.ones(int(context[-1] - context[0]) + 1)
            left[context[begins] - context[0]] = 1 - np.add.reduceat(share, begins)
            save_array(folder, f"{name}-chances", _quantise(share))
            save_array(folder, f"{name}-left", _quantise(left))
        return pd.DataFrame({"name": [name], "key": keys[:1], "context": context[:1], "size": [len(keys)], "tokens": [n.sum()]})

    counts = texts.mapInPandas(count, "file long, n binary, keys binary")
    files = counts.groupBy("file").applyInPandas(write, "name string, key long, context long, size long, tokens long")
    return files.toPandas().sort_values("key", ignore_index=True)


def train_ngrams(docs: DataFrame, order: int = 3, text_col: str = "text") -> NgramModel:
    """Count all texts and build the trie.

    Level 1 has every word and the end of a text, and each further level every n-gram of the
    texts, also those that occur once.  A null text counts as an empty one, and repeated rows count
    again."""
    spark = docs.sparkSession
    start(spark)
    folder = scratch_path(spark, "ngrams")
    texts = docs.select(F.col(text_col).alias("text"))
    model = NgramModel([], 0, 0)
    files = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // (8 * FILE_ROWS)
    span = min(2**63 - 1, 2**63 // files + 1)
    for n in range(1, order + 1):
        level = _add_level(texts, model, span, n == order, folder)
        if not len(level):
            break
        entries = int(level["size"].sum())
        if n == 1:
            model = NgramModel([], int(level["tokens"].sum()), entries)
        files = 1 + model.tokens // FILE_ROWS
        span = -(-entries // files)
        level = Level(folder, level.drop(columns="tokens").assign(begin=level["size"].cumsum() - level["size"]))
        model = NgramModel([*model.levels, level], model.tokens, model.words)
    return model


def score_texts(docs: DataFrame, model: NgramModel, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to each row.

    Tokens are the words of the whole text and its end; both scores are log10 probabilities,
    the first by single tokens, the second by the model.  A null text counts as empty.  Columns of these
    names are replaced; all others and repeated rows stay."""
    start(docs.sparkSession)

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = texts.tolist()
        found = [model.score(rows[low:high]) for low, high in text_groups(rows, 2_000_000)]
        return pd.concat(found, ignore_index=True)

    names = ["n_tokens", "n_known", "base_score", "score"]
    found = docs.withColumn("_scores", score(F.col(text_col)))
    return found.withColumns({name: F.col(f"_scores.{name}") for name in names}).drop("_scores")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents; a tenth of them is held out from the counts."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    fold = fold_of(F.col("doc_id"), 10)
    model = train_ngrams(docs.where(fold != 0))
    return score_texts(docs, model).select(
        "doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
