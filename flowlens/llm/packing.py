"""Pack tokenised documents into as few sequences of a fixed size as possible.

Best fit puts the longest document that is left into the smallest gap that holds it.  Here all
documents of one length look for their gaps at once, in rounds: documents are sorted by length
and gaps by size, the documents take the closest gaps in the order of their ranks, the gaps
shrink, and the next shorter documents follow.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import materialize, start, table
from flowlens.llm.wordends import WordEndTokenizer
from flowlens.operators.sampling import index_rows
from flowlens.session import remove_own_folder


def token_pieces(docs: DataFrame, tokenizer: WordEndTokenizer, capacity: int = 4096, end_id: int = 1,
                 text_col: str = "text") -> DataFrame:
    """One row for each piece of each document, in place of ``text_col``.

    A document is its text's token ids and ``end_id``; a null text counts as empty.  It is cut only
    if it has more than ``capacity`` ids.  Adds ``piece`` from 0, ``start`` (ids before it),
    ``length`` and ``ids`` (unsigned 32-bit numbers, little-endian); columns of these names are
    replaced, and all others and repeated rows stay."""
    start(docs.sparkSession)

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        found = [np.append(ids, end_id).astype("<u4") for ids in tokenizer.encode(texts.tolist())]
        return pd.Series([[ids[i : i + capacity].tobytes() for i in range(0, len(ids), capacity)] for ids in found],
                         dtype=object)

    own = ("piece", "start", "length", "ids")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *own)]
    cuts = docs.select(*kept, F.posexplode(cut(F.col(text_col))).alias("piece", "ids"))
    return cuts.select(*kept, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                       F.expr("octet_length(ids) div 4").alias("length"), "ids")


def fit_lengths(lengths: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best fit for documents that are counted by length.

    The longest documents come first, all of one length in one round.  The round sweeps the gaps
    upwards from that length: each gap takes as many documents as fit, in the order of their ranks,
    and what is left of it is a gap of the next rounds.  Equal gaps stay together as runs of
    neighbouring sequences, so that rounds and runs depend on ``capacity`` and not on the number of
    documents.  Returns a row for each run that documents fill: ``first`` (position of its first
    document, counted from the longest of all), ``sequence``, ``each`` (documents in a sequence),
    ``offset`` and ``length``."""
    runs: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []  # of the runs, rising
    fills, opened, at = [], 0, 0

    def keep(size: int, sequence: int, n: int) -> None:
        if size and n:
            if size not in runs:
                insort(sizes, size)
            runs.setdefault(size, []).append((sequence, n))

    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            successor = bisect_left(sizes, length)
            if successor == len(sizes):
                more = -(-left // (capacity // length))
                keep(capacity, opened, more)
                opened += more
                continue
            size = sizes[successor]
            sequence, n = runs[size].pop()
            if not runs[size]:
                del runs[size], sizes[successor]
            for each, times in ((size // length, min(n, left // (size // length))), (left % (size // length), 1)):
                if each and times and n and left:
                    fills.append((at, sequence, each, capacity - size, length))
                    keep(size - each * length, sequence, times)
                    at, left = at + each * times, left - each * times
                    sequence, n = sequence + times, n - times
            keep(size, sequence, n)
    return pd.DataFrame(fills, columns=["first", "sequence", "each", "offset", "length"])


def pack_best_fit(rows: DataFrame, size_col: str = "length", capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row so that few sequences hold all rows.

    The rows of a sequence follow each other without gaps from offset 0, and their sizes add up to
    at most ``capacity``.  Sizes are whole numbers from 1 to ``capacity``, else the job fails.
    Repeated rows are packed one by one.  Columns named ``sequence_id`` or ``offset`` are replaced.

    Spark sorts the rows by size into ranges and numbers them; the driver holds the number of rows
    of each size only, and each task looks up where its range goes."""
    spark = rows.sparkSession
    rows = rows.drop("sequence_id", "offset").withColumn("_size", F.col(f"`{size_col}`").cast("int"))
    rows, path = materialize(rows.withColumn("_item", F.monotonically_increasing_id()), "packing")
    lengths = dict(rows.groupBy("_size").count().limit(capacity + 1).collect())
    if any(size is None or not 1 <= size <= capacity for size in lengths):
        raise ValueError(f"{size_col} must be a number from 1 to {capacity} in every row")
    fills = fit_lengths(lengths, capacity)

    @F.pandas_udf("sequence long, offset long")
    def look_up(position: pd.Series) -> pd.DataFrame:
        place = position.to_numpy() - 1
        run = fills.iloc[np.searchsorted(fills["first"].to_numpy(), place, side="right") - 1].reset_index(drop=True)
        sequence, rank = np.divmod(place - run["first"], run["each"])
        return pd.DataFrame({"sequence": run["sequence"] + sequence, "offset": run["offset"] + rank * run["length"]})

    ranked = index_rows(rows.withColumn("_shorter", -F.col("_size")), ["_shorter", "_item"], "_position")
    packed = ranked.withColumn("_place", look_up("_position")).withColumns(
        {"sequence_id": F.col("_place.sequence"), "offset": F.col("_place.offset")})
    packed, _ = materialize(packed.drop("_size", "_item", "_shorter", "_position", "_place"), "packed")
    remove_own_folder(spark, path)
    return packed


def join_sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence, ``sequence_id, ids``, from packed rows that carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def default_tokenizer() -> WordEndTokenizer:
    """The vocabulary ``word_bpe_49k.json`` of the folder that ``TOKENIZER_DIR`` names."""
    return WordEndTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of all documents lie in sequences of 4096 tokens, with a checksum of each piece."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, default_tokenizer()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(pieces)
