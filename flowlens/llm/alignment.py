"""Align the tokens of two tokenizers, and count which of their ids stand for the same text.

Two tokens are linked where their bytes overlap.  No token of either vocabulary goes on from a
visible character to a space or a line end, or from a letter to a mark, so a text falls into
stretches that both encode on their own, and each distinct stretch is aligned once for a worker.

The first pass counts the links of each pair of ids.  The distinct pairs get a minimal perfect
hash, and the tasks' counts are added as vectors in its order.  The second pass aligns the
documents again and looks up the count of every link.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import materialize, start, table
from flowlens.llm.perfecthash import KeyCounts, count_keys
from flowlens.llm.wordends import Numbered, byte_letters
from flowlens.session import remove_own_folder

MARK = "▁"  # stands for a space in the pieces
REMEMBERED = 400_000

# The rule by which the byte-level vocabulary cuts texts before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
# A stretch ends before a space or a line end that follows a visible character, and between a
# letter and a mark.
STRETCHES = re.compile(rf"[ \n]?{_LETTER}+(?=[ \n.,;:!?])|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_PLAIN = re.compile(r"\s?\S+")


class Stretches:
    """What a worker knows of the stretches met so far; sizes and sums are by stretch."""

    def __init__(self) -> None:
        self.numbers = Numbered()
        self.valid, self.text = array("b"), []
        self.sizes = {name: array("q") for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")}
        self.links = array("q")


class TokenPair:
    """A byte-level vocabulary (a ``tokenizers`` file) and one of pieces (a SentencePiece model)."""

    def __init__(self, byte_path: str, piece_path: str):
        self.byte_path, self.piece_path = byte_path, piece_path

    def __getstate__(self) -> dict:
        return {"byte_path": self.byte_path, "piece_path": self.piece_path}

    @cached_property
    def byte_level(self) -> tuple:
        """The encoder and the number of bytes of each id."""
        import tiktoken

        letters = byte_letters()
        with open(self.byte_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if all(c in letters for c in t)}
        name = os.path.basename(self.byte_path)
        width = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        width[list(ranks.values())] = list(map(len, ranks))
        return tiktoken.Encoding(name, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), width

    @cached_property
    def pieces(self) -> tuple:
        """The encoder and the bytes of each id."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=self.piece_path)
        texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(re.search(rf"[^{MARK}]{MARK}|.\n|\n.|{_LETTER}[.,;:!?]", t) for t in texts):
            raise ValueError("no piece may go on from a visible character to a space, or from a letter to a mark")
        return model, [bytes([int(t[3:5], 16)]) if model.is_byte(i) else t.replace(MARK, " ").encode()
                       for i, t in enumerate(texts)]

    @cached_property
    def names(self) -> list[np.ndarray]:
        """Each id as text with what follows it in a group: A ids in and at the end, then B ids."""
        sizes = (len(self.byte_level[1]), len(self.pieces[1]))
        return [np.array([f"{i}{mark}" for i in range(n)], dtype=object) for n, marks in zip(sizes, (",|", ",;"), strict=True)
                for mark in marks]

    def encode(self, stretches: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """All ids of the stretches as in whole texts, and how many each has, in either vocabulary."""
        encoder, width = self.byte_level
        plain = [_PLAIN.fullmatch(s) is not None for s in stretches]
        joined = "\n".join(s for s, p in zip(stretches, plain, strict=True) if p)  # a line end stays a token
        ids = np.array(encoder.encode_ordinary(joined), dtype=np.int64)
        size = np.array([len(s.encode()) for s in stretches])
        stops = np.searchsorted(np.cumsum(width[ids]), np.cumsum(size[plain] + 1) - 1) + 1
        n_a = np.zeros(len(stretches), dtype=np.int64)
        n_a[plain] = np.diff(stops, prepend=-1) - 1
        ids = np.delete(ids, stops[:-1])
        if not all(plain):
            own = {i: encoder.encode_ordinary(stretches[i]) for i in np.flatnonzero(~np.array(plain)).tolist()}
            at = np.cumsum(n_a)[list(own)]
            ids = np.insert(ids, np.repeat(at, list(map(len, own.values()))), list(chain.from_iterable(own.values())))
            n_a[list(own)] = list(map(len, own.values()))
        # The model puts a space before what it encodes: it is the stretch's own, or goes again.
        own_space = np.array([s[0] == " " and len(s) > 1 for s in stretches])
        second = self.pieces[0].encode([s[1:] if own else f"\n{s}" for s, own in zip(stretches, own_space, strict=True)],
                                       num_threads=1)
        n_b = np.fromiter(map(len, second), np.int64, len(second))
        pieces = np.fromiter(chain.from_iterable(second), np.int64, n_b.sum())
        begins = (np.cumsum(n_b) - n_b)[~own_space]
        return [(ids, n_a), (np.delete(pieces, np.r_[begins, begins + 1]), n_b - 2 * ~own_space)]

    def learn(self, known: Stretches, counts: KeyCounts | None, best: np.ndarray | None) -> None:
        """Align the new stretches; with ``counts``, also look up their links and write their groups."""
        new, known.numbers.new = known.numbers.new, []
        if not new:
            return
        (a, n_a), (b, n_b) = self.encode(new)
        width, output = self.byte_level[1], self.pieces[1]
        valid = np.ones(len(new), dtype=bool)
        if b"".join(map(output.__getitem__, b.tolist())) != "".join(new).encode():
            stops = np.cumsum(n_b).tolist()
            valid[:] = [b"".join(map(output.__getitem__, b[i:j].tolist())) == s.encode()
                        for i, j, s in zip([0, *stops[:-1]], stops, new, strict=True)]
            a, b, n_a, n_b = a[np.repeat(valid, n_a)], b[np.repeat(valid, n_b)], n_a * valid, n_b * valid
        a_end, b_end = np.cumsum(width[a]), np.cumsum(np.fromiter(map(len, output), np.int64, len(output))[b])
        common = np.intersect1d(a_end, b_end, assume_unique=True)
        cuts = np.union1d(a_end, b_end)  # one link ends at each
        in_a, in_b = np.searchsorted(a_end, cuts), np.searchsorted(b_end, cuts)
        links = a[in_a] * len(output) + b[in_b]
        of_a, of_b = np.repeat(np.arange(len(new)), n_a), np.repeat(np.arange(len(new)), n_b)
        found = {"n_a": n_a, "n_b": n_b, "n_links": np.bincount(of_a[in_a], minlength=len(new))}
        if counts is None:
            known.links.frombytes(links.tobytes())
        else:
            n = counts.look_up(links)
            total, ends = np.r_[0, np.cumsum(n)], np.cumsum(found["n_links"])
            found["count_sum"] = total[ends] - total[ends - found["n_links"]]
            found["n_best"] = np.bincount(of_a[in_a[n == best[b[in_b]]]], minlength=len(new))
            found["n_groups"] = np.bincount(of_a[np.searchsorted(a_end, common)], minlength=len(new))
            names = np.r_[np.where(np.isin(a_end, common, assume_unique=True), self.names[1][a], self.names[0][a]),
                          np.where(np.isin(b_end, common, assume_unique=True), self.names[3][b], self.names[2][b])]
            group = np.r_[2 * np.searchsorted(common, a_end), 2 * np.searchsorted(common, b_end) + 1]
            parts, ends = names[np.argsort(group, kind="stable")].tolist(), np.cumsum(n_a + n_b).tolist()
            known.text += ["".join(parts[i:j]) for i, j in zip([0, *ends[:-1]], ends, strict=True)]
        known.valid.frombytes(valid.astype(np.int8).tobytes())
        for name, values in found.items():
            known.sizes[name].frombytes(values.astype(np.int64).tobytes())


def _numbers(known: Stretches, texts: list[str | None]) -> list[np.ndarray]:
    """The numbers of the stretches of each text with a space before it; an empty text has none."""
    parts = [STRETCHES.findall(f" {t}") if t else [] for t in texts]
    return [np.fromiter(map(known.numbers.__getitem__, p), np.int64, len(p)) for p in parts]


def count_links(docs: DataFrame, pair: TokenPair, text_col: str = "text") -> tuple[KeyCounts, np.ndarray]:
    """How many links hold each pair of ids in all texts, by ``first id * pieces + second id``, and
    the highest count of each piece."""
    spark = docs.sparkSession
    start(spark)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, times = Stretches(), np.zeros(0, dtype=np.int64)

        def totals() -> pd.DataFrame:
            links = np.frombuffer(known.links, dtype=np.int64)
            weight = np.repeat(times, np.frombuffer(known.sizes["n_links"], dtype=np.int64))
            keys, place = np.unique(links[weight > 0], return_inverse=True)
            n = np.zeros(len(keys), dtype=np.int64)
            np.add.at(n, place, weight[weight > 0])
            return pd.DataFrame({"key": keys, "n": n})

        for frame in frames:
            if len(known.numbers) > REMEMBERED:
                yield totals()
                known, times = Stretches(), np.zeros(0, dtype=np.int64)
            numbers = _numbers(known, frame["text"].tolist())
            pair.learn(known, None, None)
            valid = np.array(known.valid, dtype=bool)
            times = np.r_[times, np.zeros(len(valid) - len(times), dtype=np.int64)]
            whole = [n for n in numbers if valid[n].all()]
            times += np.bincount(np.concatenate([*whole, np.zeros(0, dtype=np.int64)]), minlength=len(times))
        if len(known.numbers):
            yield totals()

    pairs = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "key long, n long")
    pairs, path, seen = materialize(pairs, "links", observe=[F.count(F.lit(1)).alias("rows")])
    counts, size = count_keys(pairs, seen["rows"]), len(pair.pieces[1])
    highest = pairs.groupBy("key").agg(F.sum("n").alias("n")).groupBy((F.col("key") % size).alias("piece"))
    rows = highest.agg(F.max("n").alias("n")).limit(size).collect()  # a row for each piece at most
    best = np.zeros(size, dtype=np.int64)
    best[[r["piece"] for r in rows]] = [r["n"] for r in rows]
    remove_own_folder(spark, path)
    return counts, best


ALIGNED = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_tokens(docs: DataFrame, pair: TokenPair, text_col: str = "text", groups: bool = True) -> DataFrame:
    """Add how the tokens of each whole text align in the two vocabularies, A and B.

    A text is encoded with a space before it.  Tokens between two places where both vocabularies
    end a token form a group.  Adds ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` (A and B
    tokens that overlap), ``count_sum`` (how often the ids of each link are linked in all texts,
    summed), ``n_best`` (links whose ids are linked as often as any pair with that B id), and with
    ``groups`` the groups as ``a1,a2|b1;a3|b2``.  A null or empty text, and one whose tokens do not
    give its bytes back, has zeros and an empty string.  Columns of these names are replaced; all
    others and repeated rows stay."""
    counts, best = count_links(docs, pair, text_col)
    memory: list[Stretches] = []

    @F.pandas_udf(", ".join(f"{name} long" for name in ALIGNED) + ", groups string")
    def align(texts: pd.Series) -> pd.DataFrame:
        if not memory or len(memory[0].numbers) > REMEMBERED:
            memory[:] = [Stretches()]
        known = memory[0]
        numbers = _numbers(known, texts.tolist())
        pair.learn(known, counts, best)
        valid = np.array(known.valid, dtype=bool)
        numbers = [n if valid[n].all() else n[:0] for n in numbers]
        owner, every = np.repeat(np.arange(len(numbers)), list(map(len, numbers))), np.concatenate([*numbers, np.zeros(0, np.int64)])
        found = {}
        for name in ALIGNED:
            found[name] = np.zeros(len(numbers), dtype=np.int64)
            np.add.at(found[name], owner, np.array(known.sizes[name])[every])
        return pd.DataFrame(found | {"groups": ["".join(map(known.text.__getitem__, n.tolist()))[:-1] if groups else ""
                                                for n in numbers]})

    found = docs.drop(*ALIGNED, "groups").withColumn("_aligned", align(F.col(text_col)))
    names = [*ALIGNED, "groups"] if groups else ALIGNED
    return found.withColumns({name: F.col(f"_aligned.{name}") for name in names}).drop("_aligned")


def default_pair() -> TokenPair:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of the folder that ``TOKENIZER_DIR`` names."""
    return TokenPair(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of all documents align, with a digest of the groups."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("n_a") == 0, F.lit("")).otherwise(F.sha2("groups", 256))
    aligned = align_tokens(docs, default_pair())
    return aligned.select("doc_id", *(n for n in ALIGNED), digest.alias("groups_sha256"))
