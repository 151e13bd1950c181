"""Find phrases of words that occur together more often than apart.

Counts are kept in stripes: the words before the last one are the key of a counter of last words.
Stripes of the same key are merged counter by counter.  A merged stripe tells how often its key goes
on with each word, and how often with the commonest one, which is what decides whether a longer
phrase takes the place of a shorter one.

A phrase is never more frequent than the words, pairs and triples in it.  So these are first counted by
hashes, and stripes are built only from those that are frequent enough.  In stripes, a word is a number
of 64 bits, its hash, and each number's text is kept once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from flowlens.llm.arrays import KeySet, save_set
from flowlens.llm.common import materialize, start, table
from flowlens.llm.words import hash_spans, mix, text_groups
from flowlens.session import remove_own_folder

LONGEST = 4
HELD = 1_500_000  # counts that a task holds before it hands on its stripes
SLOTS = (1024, 8)  # pieces of the stripe of all words, and of any other
PART_CHARS = 4_000_000  # of all texts for each part into which stripes are dealt

_breaks = np.zeros(256, dtype=bool)
_breaks[list(b".,;:!?\n\v\f\r")] = True
_outside = _breaks.copy()
_outside[list(b" \t")] = True


class Words:
    """The words of some texts: their bytes, where each begins and ends, and keys of the phrases
    that begin at each word.  Keys differ by language."""

    def __init__(self, texts: list[str | None], langs: list[str]):
        encoded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
        self.data = b"\n".join(encoded) + b"\n"
        data = np.frombuffer(self.data, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(~_outside[data], prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.piece = np.cumsum(_breaks[data])[self.starts]
        self.text = np.searchsorted(np.cumsum([len(e) + 1 for e in encoded]), self.starts, side="right")
        own = np.array([zlib.crc32(lang.encode()) for lang in langs], dtype=np.uint64)
        self.hashes = hash_spans(data, self.starts, self.ends)
        self.keys = [mix(self.hashes + own[self.text])]

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the phrases of ``n`` words, and whether one begins at each word."""
        while len(self.keys) < n:
            last = np.roll(self.hashes, -len(self.keys))
            self.keys.append(mix(self.keys[-1] * np.uint64(0x9E3779B97F4A7C15) + last))
        whole = np.zeros(len(self.starts), dtype=bool)
        whole[: len(whole) - n + 1] = self.piece[: len(whole) - n + 1] == self.piece[n - 1 :]
        return (self.keys[n - 1] >> np.uint64(1)).astype(np.int64), whole

    def frequent(self, n: int, among: np.ndarray, known: KeySet) -> np.ndarray:
        """Which of the phrases of ``n`` words that begin at ``among`` are in the set."""
        found, keys = np.zeros(len(self.starts), dtype=bool), self.phrases(n)[0]
        distinct, place = np.unique(keys[among], return_inverse=True)
        found[among] = known.holds(distinct)[place]
        return found

    def candidates(self, sets: list[KeySet]) -> Iterator[np.ndarray]:
        """For 1, 2 .. words, at which words a phrase begins whose parts are in all the sets."""
        ok = np.ones(len(self.starts), dtype=bool)
        for n in range(1, LONGEST + 1):
            if n > 1:
                ok = ok & np.r_[ok[1:], np.zeros(min(1, len(ok)), dtype=bool)] & self.phrases(n)[1]
            if n <= len(sets):
                ok = self.frequent(n, np.flatnonzero(ok), sets[n - 1])
            yield ok

    def word(self, at: int) -> str:
        return self.data[self.starts[at] : self.ends[at]].decode("utf-8", "surrogatepass")


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[Words, list[str]]]:
    for frame in frames:
        texts, langs = frame["text"].tolist(), frame["lang"].tolist()
        for low, high in text_groups(texts, 1_500_000):
            yield Words(texts[low:high], langs[low:high]), langs[low:high]


def frequent_phrases(texts: DataFrame, sets: list[KeySet], least: int) -> KeySet:
    """Keys of the phrases with one word more than the sets have that occur at least ``least`` times."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, _ in _batches(frames):
            *_, ok = (ok for _, ok in zip(range(len(sets) + 1), words.candidates(sets), strict=False))
            keys, n = np.unique(words.phrases(len(sets) + 1)[0][ok], return_counts=True)
            yield pd.DataFrame({"key": keys, "n": n})

    counts = texts.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    keys, path = materialize(counts.where(F.col("n") >= least).select("key"), "frequent")
    found = save_set(keys)
    remove_own_folder(texts.sparkSession, path)
    return found


# Stripes that a task hands on together: numbers of the words of each phrase, and its count.
STRIPES = "lang string, size int, part long, words binary, n binary, texts array<string>"
COUNTED = "lang string, phrase binary, n long, word string"


class Stripes:
    """The counts of a task: for phrases of each length, arrays of keys, keys of all words but the last,
    numbers of the words, languages and counts."""

    def __init__(self, sets: list[KeySet], parts: int):
        self.sets, self.parts = sets, parts
        self.held, self.texts, self.langs, self.totals = {}, {}, {}, {}

    def size(self) -> int:
        return sum(len(part[0]) for parts in self.held.values() for part in parts)

    def add(self, words: Words, langs: list[str]) -> None:
        code = np.array([zlib.crc32(lang.encode()) for lang in langs], dtype=np.int64)
        self.langs |= dict(zip(code.tolist(), langs, strict=True))
        for lang, n in zip(*np.unique(code[words.text], return_counts=True), strict=True):
            self.totals[int(lang)] = self.totals.get(int(lang), 0) + int(n)
        for n, ok in enumerate(words.candidates(self.sets), 1):
            at = np.flatnonzero(ok)
            keys, first, times = np.unique(words.phrases(n)[0][at], return_index=True, return_counts=True)
            at = at[first]
            prefix = words.phrases(n - 1)[0][at] if n > 1 else code[words.text[at]]
            numbers = np.stack([words.hashes[at + i] for i in range(n)], axis=1)
            self.held.setdefault(n, []).append((keys, prefix, numbers, code[words.text[at]], times))
            if n == 1:
                for number, place in zip(numbers[:, 0].tolist(), at.tolist(), strict=True):
                    if number not in self.texts:
                        self.texts[number] = words.word(place)

    def rows(self) -> Iterator[pd.DataFrame]:
        """The stripes, in a row for each language, length and part."""
        for size, parts in self.held.items():
            keys, prefix, numbers, lang, times = (np.concatenate(column) for column in zip(*parts, strict=True))
            if not len(keys):
                continue
            piece = prefix.astype(np.uint64) + numbers[:, -1] % np.uint64(SLOTS[size > 1])
            part = (mix(piece) % np.uint64(self.parts)).astype(np.int64)
            order = np.lexsort((keys, part, lang))
            keys, numbers, lang, part = (x[order] for x in (keys, numbers, lang, part))
            new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            times, numbers, lang, part = np.add.reduceat(times[order], new), numbers[new], lang[new], part[new]
            begins = np.flatnonzero(np.r_[True, (lang[1:] != lang[:-1]) | (part[1:] != part[:-1])])
            spans = list(zip(begins.tolist(), [*begins[1:].tolist(), len(new)], strict=True))
            yield pd.DataFrame({
                "lang": list(map(self.langs.__getitem__, lang[begins].tolist())), "size": size, "part": part[begins],
                "words": [numbers[i:j].tobytes() for i, j in spans], "n": [times[i:j].tobytes() for i, j in spans],
                "texts": [list(map(self.texts.__getitem__, numbers[i:j, 0].tolist())) for i, j in spans] if size == 1 else None})
        for lang, total in self.totals.items():
            yield pd.DataFrame({"lang": [self.langs[lang]], "size": 0, "part": 0, "words": [b""],
                                "n": [np.int64(total).tobytes()], "texts": None})


def merge_stripes(frame: pd.DataFrame, least: int) -> pd.DataFrame:
    """Add up the stripes of one language, length and part, word by word."""
    lang, size = frame["lang"].iloc[0], int(frame["size"].iloc[0])
    n = np.frombuffer(b"".join(frame["n"]), dtype=np.int64)
    if not size:
        return pd.DataFrame({"lang": [lang], "phrase": [b""], "n": [n.sum()], "word": np.full(1, None, dtype=object)})
    numbers = np.frombuffer(b"".join(frame["words"]), dtype=np.uint64).reshape(-1, size)
    order = np.lexsort(numbers.T[::-1])
    numbers, n = numbers[order], n[order]
    new = np.flatnonzero(np.r_[True, (numbers[1:] != numbers[:-1]).any(axis=1)])
    n = np.add.reduceat(n, new)
    new, n = new[n >= least], n[n >= least]
    words = np.full(len(new), None, dtype=object)
    if size == 1:
        words = np.array([w for texts in frame["texts"] for w in texts], dtype=object)[order][new]
    phrases = np.array([x.tobytes() for x in numbers[new]], dtype=object)
    return pd.DataFrame({"lang": np.full(len(new), lang, dtype=object), "phrase": phrases, "n": n, "word": words})


def count_phrases(docs: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each phrase of one to four words occurs in each language, if at least ``least`` times.

    ``A``-``Z`` count as ``a``-``z``; words stand between spaces and tabs, and phrases do not reach over
    punctuation or line ends.  Returns ``lang`` (``und`` for null), ``phrase`` (8 bytes for each word), ``n``,
    and ``word``, the text of a single word; an empty phrase has the number of all words of the language.
    Null and empty texts have no words; repeated rows count again."""
    spark = docs.sparkSession
    start(spark)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    sets: list[KeySet] = []
    for _ in range(LONGEST - 1):
        sets.append(frequent_phrases(texts, sets, least))

    parts = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stripes = Stripes(sets, parts)
        for words, langs in _batches(frames):
            stripes.add(words, langs)
            if stripes.size() > HELD:
                yield from stripes.rows()
                stripes = Stripes(sets, parts)
        yield from stripes.rows()

    dealt = texts.mapInPandas(collect, STRIPES).groupBy("lang", "size", "part")
    counts, _ = materialize(dealt.applyInPandas(lambda frame: merge_stripes(frame, least), COUNTED), "phrases")
    for known in sets:
        remove_own_folder(spark, known.folder)
    return counts


def mine_collocations(docs: DataFrame, least: int = 30, most: int | None = 2000, covered: int = 80,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The phrases of two to four words whose parts occur least without each other, by language.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times, scores
    ``2000000 * a / (l + r)``, rounded down, at its weakest cut (of equal ones the first).  A phrase is
    left out if a longer one that holds it occurs at least ``covered`` percent as often.  Returns
    ``lang, rank, phrase, a, l, r, n, score``, the ``most`` best of each language (null: all), where ``n``
    counts all words of the language; ties go to the commoner phrase, then by its bytes.  Texts are
    counted as ``count_phrases`` says."""
    counts = count_phrases(docs, least, text_col, lang_col).withColumn("size", F.expr("octet_length(phrase) div 8"))
    total = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", "n")

    # A longer phrase that covers this one holds a phrase with one word more that covers it as well.
    inner = F.explode(F.expr("array(substring(phrase, 1, 8 * size - 8), substring(phrase, 9))"))
    longer = phrases.select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    exact = "decimal(38,0)"
    free = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer").cast(exact) < covered * F.col("n").cast(exact)))

    cuts = free.withColumn("k", F.explode(F.expr("sequence(1, cast(size AS int) - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", F.expr("substring(phrase, 1, 8 * k)").alias("first"),
        F.expr("substring(phrase, 8 * k + 1)").alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr(f"(cast(2000000 AS {exact}) * cast(a AS decimal(20,0))) div (cast(l AS {exact}) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    each = scored.select("lang", "phrase", F.posexplode(F.expr(
        "transform(sequence(0, cast(octet_length(phrase) div 8 AS int) - 1), i -> substring(phrase, 8 * i + 1, 8))")).alias("i", "one"))
    each = each.join(counts.where("size = 1").select("lang", F.col("phrase").alias("one"), "word"), ["lang", "one"])
    texts = each.groupBy("lang", "phrase").agg(F.sort_array(F.collect_list(F.struct("i", "word"))).alias("w"))
    scored = scored.join(texts, ["lang", "phrase"]).withColumn("phrase", F.array_join("w.word", " "))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = scored.withColumn("rank", rank)
    ranked = ranked.where(F.col("rank") <= most) if most is not None else ranked
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l",
                                             "cut.r", F.col("words").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return mine_collocations(table(spark, data_dir, "documents").select("lang", "text"))
