"""Personal data in texts: fixed patterns, and a conditional random field for other spellings.

Patterns find e-mail addresses, IP addresses, payment cards and international phone numbers
that can be checked.  A linear-chain conditional random field then reads what is left: runs of
words that hold a digit or an ``@``, each described by its shape.  It is trained from a small table
of labelled phrases and adds, for example, phone numbers without a country code.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import start, table

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: it would have started at the run's beginning.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")

# Phrases made up for training; 9 stands for any digit.  Every word of a phrase has one kind.
PHRASES = {
    "phone": ["(999) 999-9999", "999-999-9999", "999.999.9999", "1-999-999-9999", "(999)999-9999", "0999 999999",
              "099 9999 9999", "999 999 9999", "1 (999) 999-9999", "0099 99 9999999", "tel:999-999-9999"],
    "email": ["user99@localhost", "jörg.99@müller.de", "name@host", "a.b@intranet", "user@[99.9.9.9]"],
    "ip": ["ip=999.9.9.99", "99.99.9.x", "9.9.9.9:9999"],
    "card": ["9999.9999.9999.9999", "9999/9999/9999/9999"],
    "": ["9", "99", "1999", "9999", "99%", "9.9", "9,999", "$99.99", "99999", "999999", "9999-99-99", "99:99", "99/99/9999",
         "v9.9.9", "99th", "a99f9e99b9999c", "\"9e9d99999a99f\"", "9999999999999999", "99999999999999999", "#999", "9999999",
         "99 99", "1999 9999", "@name", "@", "9999999999", "99-99", "999 9999999999999999", "x9", "9x9", "99.", "9)", "(9)"],
}


def labelled_phrases(copies: int = 5, seed: int = 3) -> list[tuple[list[str], list[str]]]:
    """The training table: words of each phrase and their kinds, with digits drawn at random."""
    draw = random.Random(seed)
    rows = []
    for _ in range(copies):
        for kind, phrases in PHRASES.items():
            for phrase in phrases:
                words = re.sub("9", lambda _: str(draw.randrange(10)), phrase).split()
                rows.append((words, [kind] * len(words)))
    return rows


TAGS = ["", *(f"{place}-{kind}" for kind in KINDS for place in "BI")]


@lru_cache(maxsize=100_000)
def shape(word: str) -> tuple[str, ...]:
    """Features of a word: its outline, and which characters it holds."""
    core = word.strip(",.;:!?\"'*%$#&|")
    outline = re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 12)}>", re.sub(r"[^\W\d_]+", "a", core))
    digits = min(sum(c.isdigit() for c in core), 20)
    return (f"outline {outline}", f"digits {digits}", *(f"has {c}" for c in "@.-():/+" if c in core), "any")


class ChainModel:
    """Weights of word features for each tag and of each step from tag to tag."""

    def __init__(self, rows: list[tuple[list[str], list[str]]], steps: int = 60, rate: float = 0.5):
        names = sorted({f for words, _ in rows for w in words for f in shape(w)})
        self.index = {name: i for i, name in enumerate(names)}
        self.weights = np.zeros((len(names), len(TAGS)))
        self.moves = np.zeros((len(TAGS), len(TAGS)))
        tags = [[TAGS.index(f"{'I' if i and kinds[i - 1] == k else 'B'}-{k}" if k else "") for i, k in enumerate(kinds)]
                for _, kinds in rows]
        known = [[[self.index[f] for f in shape(w)] for w in words] for words, _ in rows]
        for _ in range(steps):
            slope, move_slope = -0.01 * self.weights, -0.01 * self.moves
            for features, truth in zip(known, tags, strict=True):
                chance, steps_taken = self._marginals(np.stack([self.weights[f].sum(axis=0) for f in features]))
                for i, (own, tag) in enumerate(zip(features, truth, strict=True)):
                    chance[i] *= -1
                    chance[i, tag] += 1
                    slope[own] += chance[i]
                    if i:
                        move_slope[truth[i - 1], tag] += 1
                move_slope -= steps_taken
            self.weights += rate * slope / np.sqrt(len(rows))
            self.moves += rate * move_slope / np.sqrt(len(rows))

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's tag probabilities, and the expected steps between tags."""
        n, moves = len(scores), np.exp(self.moves)
        emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        ahead, behind = emit.copy(), np.ones_like(emit)
        ahead[0] /= ahead[0].sum()
        for i in range(1, n):
            ahead[i] *= ahead[i - 1] @ moves
            ahead[i] /= ahead[i].sum()
        steps = np.zeros_like(moves)
        for i in range(n - 1, 0, -1):
            joint = ahead[i - 1][:, None] * moves * (emit[i] * behind[i])
            steps += joint / joint.sum()
            behind[i - 1] = moves @ (emit[i] * behind[i])
            behind[i - 1] /= behind[i - 1].sum()
        chance = ahead * behind
        return chance / chance.sum(axis=1, keepdims=True), steps

    def decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        """The likeliest tags of each run of words; all runs take each step together."""
        order = sorted(range(len(runs)), key=lambda r: -len(runs[r]))
        length = np.array([len(runs[r]) for r in order], dtype=int)
        emit = [self._scores(runs[r]) for r in order]
        best, back = np.zeros((len(runs), len(TAGS))), []
        for i in range(length.max(initial=0)):
            live = int(np.searchsorted(-length, -i))
            now = np.stack([emit[r][i] for r in range(live)])
            if i:
                paths = best[:live, :, None] + self.moves
                back.append(paths.argmax(axis=1))
                now = now + paths.max(axis=1)
            best[:live] = now
        tags: list[np.ndarray] = [np.zeros(0, dtype=int)] * len(runs)
        for at, r in enumerate(order):
            path = [int(best[at].argmax())] if length[at] else []
            for i in range(length[at] - 2, -1, -1):
                path.append(int(back[i][at, path[-1]]))
            tags[r] = np.array(path[::-1], dtype=int)
        return tags

    def _scores(self, words: list[str]) -> np.ndarray:
        return np.stack([self.weights[[self.index[f] for f in shape(w) if f in self.index]].sum(axis=0) for w in words])


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every pattern match that passes its check."""
    spans = []
    done = mark = 0
    while (at := text.find("@", mark)) >= 0:
        before = text[max(done, mark) : at]
        host = _HOST.match(text, at + 1)
        begin = max(done, mark) + len(before.rstrip(_LOCAL))
        if host and begin < at:
            spans.append((begin, 0, host.end()))
            done = host.end()
        mark = max(at + 1, done)
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) < 4 and int(part) <= 255 for part in parts):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(match[0].count, "0123456789")) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def number_runs(text: str, taken: list[tuple[int, int, int]]) -> list[list[re.Match]]:
    """Neighbouring words with a digit or an ``@`` that no pattern match touches."""
    runs: list[list[re.Match]] = []
    k, reach, last = 0, 0, -2
    for word in _NUMBER_WORD.finditer(text):
        while k < len(taken) and taken[k][0] < word.end():
            reach, k = max(reach, taken[k][2]), k + 1
        if reach > word.start():
            continue
        if word.start() != last + 1:
            runs.append([])
        runs[-1].append(word)
        last = word.end()
    return runs


def find_spans(texts: list[str | None], model: ChainModel) -> list[list[tuple[int, int, int, bool]]]:
    """``(start, kind, end, by a pattern)`` for each text, by start and then by kind."""
    found = [pattern_spans(t or "") for t in texts]
    runs = [(i, run) for i, t in enumerate(texts) for run in number_runs(t or "", found[i])]
    result = [[(*span, True) for span in spans] for spans in found]
    for (i, run), tags in zip(runs, model.decode([[w[0] for w in run] for _, run in runs]), strict=True):
        for at, (word, tag) in enumerate(zip(run, tags, strict=True)):
            if not tag:
                continue
            kind, inside = (tag - 1) // 2, tag % 2 == 0
            core = word[0].rstrip(",.;:!?\"'*%$#&|")
            begin, end = word.start() + len(core) - len(core.lstrip(",.;:!?\"'*%$#&|")), word.start() + len(core)
            if inside and at and tags[at - 1] and (tags[at - 1] - 1) // 2 == kind:
                begin = result[i].pop()[0]
            result[i].append((begin, kind, end, False))
    return [sorted(spans) for spans in result]


SPAN = "struct<start int, kind int, end int, pattern boolean>"


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans",
                       phrases: list[tuple[list[str], list[str]]] | None = None) -> DataFrame:
    """Add the spans of personal data in each whole text.

    A span has ``start`` and ``end`` in code points (the end is exclusive), ``kind`` as a
    position in ``KINDS``, and whether a pattern found it.  ``phrases`` replaces the training
    table.  A null or empty text has an empty list.  A column named ``spans_col`` is replaced; all other
columns and repeated rows stay."""
    start(docs.sparkSession)
    model = ChainModel(phrases or labelled_phrases())

    @F.pandas_udf(f"array<{SPAN}>")
    def find(texts: pd.Series) -> pd.Series:
        names = ("start", "kind", "end", "pattern")
        return pd.Series([[dict(zip(names, s, strict=True)) for s in spans] for spans in find_spans(texts.tolist(), model)],
                         dtype=object)

    return docs.withColumn(spans_col, find(F.col(text_col)))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data by its kind in angle brackets.  Overlapping spans become one,
    named after the first.  Null texts stay null, and all other columns stay."""
    start(docs.sparkSession)
    model = ChainModel(labelled_phrases())

    def mask(text: str | None, spans: list[tuple[int, int, int, bool]]) -> str | None:
        parts, done = [], 0
        for begin, kind, end, _ in spans:
            if begin >= done:
                parts += [text[done:begin], f"<{KINDS[kind]}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if spans else text

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        return pd.Series([mask(t, s) for t, s in zip(rows, find_spans(rows, model), strict=True)], dtype=object)

    return docs.withColumn(text_col, masked(F.col(text_col)))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def count_kind(spans: Column, name: str) -> Column:
    """How many spans are of a kind."""
    kind = KINDS.index(name)
    # A second parameter of the function, even one with a default, would get the span's position.
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of pattern matches, and every span."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s["pattern"])
    counts = [count_kind(certain, name).alias(f"n_{name}") for name in KINDS]
    return found.select("doc_id", *counts, F.sha2(describe_spans(certain), 256).alias("base_sha256"),
                        describe_spans(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: ~s["pattern"])).alias("n_added"))
