"""Language of a text by its words, backing off to character n-grams for unseen words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from flowlens.llm.common import fold_of, materialize, start, table
from flowlens.session import remove_own_folder

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
REMEMBERED = 500_000


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word between two boundary marks."""
    marked = f" {word} "
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def has_letter(words: list[str]) -> bool:
    """Whether any character of the words is a letter; number signs such as a half are none."""
    return any(any(map(str.isalpha, word)) for word in words)


@dataclass
class LanguageModel:
    """Log frequencies of words and of n-grams: the row of each in a table with a column for each language."""

    languages: list[str]
    words: dict[str, int]
    word_table: np.ndarray
    grams: dict[str, int]
    gram_table: np.ndarray
    seen: dict[str, int] = field(default_factory=dict)
    rows: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": {}, "rows": None}

    def word_scores(self, word: str) -> np.ndarray:
        """The word's own log frequencies, or else those of its longest known n-grams."""
        if word in self.words:
            return self.word_table[self.words[word]]
        for n in range(LONGEST_GRAM, 0, -1):
            known = [self.grams[g] for g in grams(word, n) if g in self.grams]
            if known:
                return self.gram_table[known].mean(axis=0)
        return np.zeros(len(self.languages))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability."""
        names, chances = [], []
        for text in texts:
            words = LETTERS.findall((text or "").lower())
            if not self.languages or not has_letter(words):
                names.append("und")
                chances.append(0.0)
                continue
            new = set(words).difference(self.seen)
            if self.rows is None or len(self.seen) + len(new) > len(self.rows):
                new = set(words)
                self.seen, self.rows = {}, np.zeros((max(REMEMBERED, len(new)), len(self.languages)))
            for word in new:
                self.rows[len(self.seen)] = self.word_scores(word)
                self.seen[word] = len(self.seen)
            total = self.rows[np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))].sum(axis=0)
            total = np.exp((total - total.max()) / max(1.0, len(words) / 20))  # words of one text are not independent
            best = int(np.argmax(total))
            names.append(self.languages[best])
            chances.append(float(total[best] / total.sum()))
        return names, chances


def _log_frequencies(counts: pd.DataFrame, languages: list[str], key: str) -> tuple[dict[str, int], np.ndarray]:
    """The row of each key, and log frequencies in each language with half a count for unseen keys."""
    names, row = np.unique(counts[key].to_numpy(dtype=object), return_inverse=True)
    grid = np.full((len(names), len(languages)), 0.5)
    np.add.at(grid, (row, np.searchsorted(languages, counts["lang"].to_numpy(dtype=object))), counts["n"].to_numpy())
    return {name: i for i, name in enumerate(names)}, np.log(grid / np.maximum(grid.sum(axis=0), 1)).astype(np.float32)


def train_language(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", most: int = 1_000) -> LanguageModel:
    """Learn from at most ``most`` documents of each language, drawn by a hash of their ids.

    Spark counts all their words and the n-grams of these, which stand for words that were not seen.
    ``learn`` may restrict the documents.  Documents without id, text or language are not drawn, and
    repeated rows of a drawn id all count."""
    spark = docs.sparkSession
    start(spark)
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = known.where(learn) if learn is not None else known
    known = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    ids = known.select("id", "lang").distinct().withColumn("place", place).where(F.col("place") <= most).drop("place")

    def count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                counts: Counter[str] = Counter()
                for text in texts:
                    counts.update(LETTERS.findall(text.lower()))
                yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})

    def count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts: Counter[tuple[str, str]] = Counter()
            for lang, word, n in zip(frame["lang"], frame["word"], frame["n"], strict=True):
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, size):
                        counts[lang, gram] += n
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "gram", "n"])

    known = known.join(ids, ["id", "lang"]).select("lang", "text")
    words = known.mapInPandas(count_words, "lang string, word string, n long")
    words, path = materialize(words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    counted = words.repartition(8, "word").mapInPandas(count_grams, "lang string, gram string, n long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    words = words.toPandas()  # of at most ``most`` documents for each language
    remove_own_folder(spark, path)
    languages = sorted(set(words["lang"]))
    return LanguageModel(languages, *_log_frequencies(words, languages, "word"), *_log_frequencies(counted, languages, "gram"))


def detect_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``.

    Whole texts are read.  A text that is null or has no letter is ``und`` with score 0, as is
    every text if nothing was learnt.  Ties go to the first language by name.  Columns of the added
    names are replaced; all others and repeated rows stay."""
    start(docs.sparkSession)

    @F.pandas_udf("lang string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        names, chances = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": chances})

    found = docs.withColumn("_found", detect(F.col(text_col)))
    return found.withColumn("lang_pred", F.col("_found.lang")).withColumn("lang_score", F.col("_found.score")).drop("_found")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents; a quarter of them is held out from training."""
    docs = table(spark, data_dir, "documents")
    fold = fold_of(F.col("doc_id"), 4)
    found = detect_language(docs.select("doc_id", "text"), train_language(docs, fold != 2))
    return found.select("doc_id", (fold == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
