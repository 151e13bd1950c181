"""Token ids of a vocabulary whose tokens mark the ends of words.

Such a vocabulary drops white space and letter case.  Texts repeat their words, so each stretch
between spaces is encoded once for a worker and looked up afterwards.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import cached_property

import numpy as np
import regex

END = b"\xff"  # stands for a word's end; no UTF-8 text holds this byte
REMEMBERED = 1_000_000

# The vocabulary's own rule for cutting a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> dict[str, int]:
    """The byte for each letter in which vocabulary files write bytes: printable characters stand
    for themselves, and the other bytes follow from code point 256."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Numbered(dict):
    """Numbers strings in the order in which they are first met."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, text: str) -> int:
        self.new.append(text)
        self[text] = number = len(self)
        return number


def spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``begins[i] .. begins[i] + sizes[i]``, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)


class WordEndTokenizer:
    """Encodes with a ``tokenizers`` file of this kind; ids equal the library's, special tokens
    in a text included."""

    def __init__(self, path: str):
        self.path = path

    def __getstate__(self) -> dict:
        return {"path": self.path}

    @cached_property
    def special(self) -> list[str]:
        with open(self.path, encoding="utf-8") as file:
            return [t["content"] for t in json.load(file)["added_tokens"]]

    @cached_property
    def library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    @cached_property
    def merges(self):
        """The vocabulary as ranks: its tokens are listed in the order in which they are merged."""
        import tiktoken

        with open(self.path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters, suffix = byte_letters(), model["end_of_word_suffix"]
        ranks = {bytes(map(letters.__getitem__, t.removesuffix(suffix))) + END * t.endswith(suffix): i
                 for t, i in model["vocab"].items()}
        name = os.path.basename(self.path)
        return tiktoken.Encoding(name, pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe

    @cached_property
    def memory(self) -> tuple[Numbered, array, array]:
        """Numbers of the stretches met so far, where each one's ids end, and the ids."""
        return Numbered(), array("q", [0]), array("i")

    def _learn(self) -> None:
        known, ends, ids = self.memory
        if not known.new:
            return
        plain = unicodedata.normalize("NFC", "\n".join(known.new)).replace("Σ", "σ").lower().split("\n")
        encode = self.merges.encode_single_piece
        for text, stretch in zip(known.new, plain, strict=True):
            if "<" in text and any(s in text for s in self.special):
                ids.extend(self.library.encode(text, add_special_tokens=False).ids)
            else:
                for word in WORDS.findall(stretch):
                    ids.extend(encode(word.encode() + END))
            ends.append(len(ids))
        known.new = []

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each whole text; a null text has none."""
        if len(self.memory[0]) > REMEMBERED:
            del self.memory
        known = self.memory[0]
        parts = [(t or "").replace("\n", " ").split(" ") for t in texts]
        numbers = [np.fromiter(map(known.__getitem__, p), np.int64, len(p)) for p in parts]
        self._learn()
        ends, ids = np.array(self.memory[1]), np.array(self.memory[2])
        return [ids[spread(ends[n], ends[n + 1] - ends[n])] for n in numbers]
