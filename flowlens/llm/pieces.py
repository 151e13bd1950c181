"""Sub-word encoding and decoding with a SentencePiece vocabulary.

Words repeat and share their beginnings.  The distinct words of a batch are sorted and read as
the paths of a trie, depth first, so the forward table of a prefix is filled once for all words
that begin with it.  The table holds, for each prefix, the piece that ends it: of all ways to cut
a text, exactly one has only neighbours that the vocabulary's merges leave apart, and it is
what merging the whole text gives.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterable
from functools import cache
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import start, table
from flowlens.llm.words import hash_values, text_groups

MARK = "▁"  # stands for a space
REMEMBERED = 800_000

# No piece goes on with anything but a letter after a letter, so a run of letters ends a word.
# A word has marks, then other characters, then letters; each line break is a word of its own.
_LETTER, _OTHER = r"[^\W\d_²³¹]", r"[\W\d_²³¹]"
_IS_MARK, _IS_OTHER, _IS_LETTER, _IS_BREAK = range(4)


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(sys.maxunicode + 1, _IS_OTHER, dtype=np.uint8)
    for run in re.finditer(f"{_LETTER}+", "".join(map(chr, range(len(kinds))))):
        kinds[run.start() : run.end()] = _IS_LETTER
    kinds[ord(MARK)], kinds[ord("\n")] = _IS_MARK, _IS_BREAK
    return kinds


class Memory:
    """The words met so far by their hashes, numbered as they came, with the ids of each."""

    def __init__(self) -> None:
        self.apart: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.hashes, self.numbers = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.new: list[str] = []
        self.begins, self.sizes, self.ids = array("q"), array("q"), array("i")

    def words_of(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's words; a new word gets the next number."""
        text = "".join(f" {t}\n" if t else "\n" for t in texts).replace(" ", MARK)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        kinds = _kinds()[codes]
        begins = np.flatnonzero(np.r_[True, (kinds[1:] < kinds[:-1]) | (kinds[1:] == _IS_BREAK)])
        ends = np.r_[begins[1:], len(codes)]
        hashes, first, place = np.unique(hash_values(codes + np.uint64(1), begins, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        numbers = np.empty(len(hashes), dtype=np.int64)
        numbers[known] = self.numbers[at[known]]
        numbers[~known] = np.arange(len(known) - known.sum()) + len(self.hashes)
        self.new += [text[begins[i] : ends[i]] for i in first[~known].tolist()]
        self.hashes = np.insert(self.hashes, at[~known], hashes[~known])
        self.numbers = np.insert(self.numbers, at[~known], numbers[~known])
        limits = np.searchsorted(begins, np.cumsum([len(t) + 2 if t else 1 for t in texts]))
        return [words[:-1] for words in np.split(numbers[place], limits[:-1])]  # without the break after each text


_memory: dict[str, Memory] = {}  # kept by a worker process from task to task


class PieceModel:
    """A merging vocabulary with one piece for each byte that no other piece covers."""

    def __init__(self, path: str):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(source.get_piece_size())
        self.bytes = {int(source.id_to_piece(i)[3:5], 16): i for i in ids if source.is_byte(i)}
        self.ids = {source.id_to_piece(i): i for i in ids
                    if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))}
        self.rank = {piece: -source.get_score(i) for piece, i in self.ids.items()}
        if len(self.bytes) != 256 or any(re.search(rf"{_LETTER}{_OTHER}|[^{MARK}]{MARK}|\n.|.\n", piece) for piece in self.ids):
            raise ValueError("the vocabulary must have all byte pieces, and no piece may reach over a word's end")
        endings: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                endings.setdefault(piece[-2:], set()).add(len(piece))
        # The lengths of pieces by their last two characters, longest first.
        self.lengths = {ending: sorted(found, reverse=True) for ending, found in endings.items()}
        self.output = np.full(source.get_piece_size() + 1, b"", dtype=object)  # the last one is for all other ids
        for piece, i in self.ids.items():
            self.output[i] = piece.replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            self.output[i] = bytes([value])
        self.path = path
        self.memory = _memory.setdefault(path, Memory())

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memory": None}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state | {"memory": _memory.setdefault(state["path"], Memory())}

    def merge(self, text: str) -> list[str]:
        """Join neighbours, best piece first and from the left, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == np.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' text gives just these two pieces."""
        known = self.memory.apart.get((left, right))
        if known is None:
            known = self.memory.apart[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return known

    def learn_words(self) -> None:
        """Encode the new words, keeping the forward table of the prefix that each shares with the next."""
        memory, ids, rank, apart, lengths = self.memory, self.ids, self.rank, self.memory.apart, self.lengths
        last: list[str] = [""]  # last[i]: the piece that ends the first i characters
        before = ""
        first = len(memory.begins)
        memory.begins.extend([0] * len(memory.new))
        memory.sizes.extend([0] * len(memory.new))
        for number, word in sorted(enumerate(memory.new, first), key=itemgetter(1)):
            shared = 0
            for known, character in zip(before, word, strict=False):
                if known != character:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                found = word[end - 1]
                for length in lengths.get(word[end - 2 : end], ()) if end > 1 else ():
                    begin = end - length
                    if begin < 0:
                        continue
                    piece = word[begin:end]
                    if piece in rank and (apart.get((last[begin], piece)) or self.stay_apart(last[begin], piece)):
                        found = piece
                        break
                last.append(found)
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            memory.begins[number] = len(memory.ids)
            for piece in reversed(pieces):
                if (own := ids.get(piece)) is not None:
                    memory.ids.append(own)
                else:
                    memory.ids.extend(self.bytes[b] for b in piece.encode())
            memory.sizes[number] = len(memory.ids) - memory.begins[number]
            before = word
        memory.new = []

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of each text; null stays null and an empty text has none."""
        memory = self.memory
        if len(memory.hashes) > REMEMBERED:
            memory.forget()
        if len(memory.apart) > 4 * REMEMBERED:
            memory.apart.clear()
        words = [own for low, high in text_groups(texts, 2_000_000) for own in memory.words_of(texts[low:high])]
        self.learn_words()
        begins, sizes = (np.array(a, dtype=np.int64) for a in (memory.begins, memory.sizes))
        known, result = np.array(memory.ids, dtype=np.int32), []
        for text, number in zip(texts, words, strict=True):
            size = sizes[number]
            ends = np.cumsum(size)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[number] - ends + size, size)
            result.append(None if text is None else known[at])
        return result

    def decode(self, ids: Iterable[int] | None) -> str | None:
        if ids is None:
            return None
        found = np.asarray(ids if isinstance(ids, np.ndarray) else list(ids))
        if found.dtype.kind != "i":  # a null among the ids
            found = np.nan_to_num(found.astype(float), nan=-1).astype(np.int64)
        last = len(self.output) - 1
        text = b"".join(self.output[np.where((found >= 0) & (found < last), found, last)].tolist())
        return text.decode("utf-8", "replace")[1:]


def encode_pieces(docs: DataFrame, model: PieceModel, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Add each whole text's piece ids.  A null text has null, an empty one no ids; all other
    columns and repeated rows stay."""
    start(docs.sparkSession)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(model.encode(texts.tolist()), dtype=object)

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_pieces(rows: DataFrame, model: PieceModel, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that piece ids stand for.  Ids outside the vocabulary and control pieces
    give no text; a null list gives null."""
    start(rows.sparkSession)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([model.decode(i) for i in ids], dtype=object)

    return rows.withColumn(text_col, decode(F.col(ids_col)))


def default_model() -> PieceModel:
    """The vocabulary ``piece_bpe_32k.model`` of the folder that ``TOKENIZER_DIR`` names."""
    return PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents, and whether decoding them gives the text back."""
    model = default_model()
    encoded = encode_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), model)
    decoded = decode_pieces(encoded, model)
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                          F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))
