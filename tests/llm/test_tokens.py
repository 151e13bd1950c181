"""Alignment, packing and phrases against plain versions that read the vocabularies with their own libraries."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import alignment, packing, perfecthash, phrases
from flowlens.llm.wordends import byte_letters
from flowlens.session import materialize

# The texts are made up.
ODD = [None, "", " ", "one", "  two  spaces ", "line\nend\r\n\tTab", "é日本 🙂 naïve", "<|endoftext|> </s> <s>", "x" * 3000,
       "I'll don't 1234 5.6", "▁marked", "a\x00b", "non breaking", "é combining", "word " * 4000]


def made_up(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    words = ["the", "flow", "Host", "sent", "packets", "to", "a", "server", "over", "night", "émigré", "42", "re-use", "(all)"]
    return ["".join(w + draw.choice([" ", " ", " ", ", ", ".\n", "  "]) for w in draw.choices(words, k=draw.randrange(1, 60)))
            for _ in range(n)]


def docs_of(spark, texts):
    rows = [(i, t, "xx" if i % 3 else None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_a string")


def library_ids(name: str, texts: list[str]) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = name.startswith("byte")
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    vocabulary = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).get_vocab()
    first = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if all(c in letters for c in t)}
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found, counts = [], Counter()
    for text, a in zip(texts, library_ids("byte_bpe_50k.json", [f" {t or ''}" for t in texts]), strict=True):
        b = model.encode(text or "")
        pieces = [model.id_to_piece(i) for i in b]
        pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        whole = f" {text}".encode()
        if not text or b"".join(first[i] for i in a) != whole or b"".join(pieces) != whole:
            found.append(None)
            continue
        a_end = np.cumsum([len(first[i]) for i in a]).tolist()
        b_end = np.cumsum([len(p) for p in pieces]).tolist()
        links = [(i, j) for i, x, low in zip(a, a_end, [0, *a_end], strict=False)
                 for j, y, under in zip(b, b_end, [0, *b_end], strict=False) if low < y and under < x] if len(a) < 2000 else []
        if not links:  # the same by a sweep, for long texts
            at = [0, 0]
            while at[0] < len(a):
                links.append((a[at[0]], b[at[1]]))
                x, y = a_end[at[0]], b_end[at[1]]
                at = [at[0] + (x <= y), at[1] + (y <= x)]
        groups, low = [], [0, 0]
        for end in sorted(set(a_end) & set(b_end)):
            high = [a_end.index(end, low[0]) + 1, b_end.index(end, low[1]) + 1]
            groups.append(",".join(map(str, a[low[0] : high[0]])) + "|" + ",".join(map(str, b[low[1] : high[1]])))
            low = high
        counts.update(links)
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (*f[:3], len(f[3]), sum(counts[k] == best[k[1]] for k in f[3]), sum(counts[k] for k in f[3]), f[4]) for f in found]


def test_alignment_equals_the_plain_version(spark):
    texts = [*ODD, *made_up(1, 120), "one"]
    found = alignment.align_tokens(docs_of(spark, texts), alignment.default_pair()).orderBy("doc_id").collect()
    wanted = plain_alignment(texts)
    assert [tuple(r[c] for c in (*alignment.ALIGNED, "groups")) for r in found] == [
        (a, b, groups, links, best, total, text) for a, b, groups, links, best, total, text in wanted]
    assert sum(w[0] > 0 for w in wanted) > 125 and found[0].lang is None


def test_alignment_does_not_depend_on_what_workers_remember(spark, monkeypatch):
    docs = docs_of(spark, made_up(2, 60))
    wanted = alignment.align_tokens(docs, alignment.default_pair()).orderBy("doc_id").collect()
    monkeypatch.setattr(alignment, "REMEMBERED", 5)
    monkeypatch.setattr(perfecthash, "BUCKET_KEYS", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert alignment.align_tokens(docs, alignment.default_pair()).orderBy("doc_id").collect() == wanted


def test_counts_behind_a_perfect_hash(spark, monkeypatch):
    monkeypatch.setattr(perfecthash, "BUCKET_KEYS", 300)
    draw = random.Random(3)
    rows = [(draw.randrange(2**62) if i % 3 else i % 50, draw.randrange(9)) for i in range(3000)]
    table, _ = materialize(spark.createDataFrame(rows, "key long, n long").repartition(6), "rows")
    wanted = Counter()
    for key, n in rows:
        wanted[key] += n
    counts = perfecthash.count_keys(table, len(rows))
    keys = np.array([*wanted, *(draw.randrange(2**62) for _ in range(1000))])
    assert counts.look_up(keys).tolist() == [wanted[k] for k in keys.tolist()]


def best_fit(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, gap in enumerate(gaps) if gap >= length]
        if fitting:
            gaps[min(fitting, key=gaps.__getitem__)] -= length
        else:
            gaps.append(capacity - length)
    return len(gaps)


@pytest.mark.parametrize("capacity", [4096, 64])
def test_packing_holds_every_token_once(spark, capacity):
    texts = [*ODD, *made_up(4, 150), "one"]
    tokenizer = packing.default_tokenizer()
    pieces = packing.token_pieces(docs_of(spark, texts), tokenizer, capacity)
    packed = packing.pack_best_fit(pieces, capacity=capacity)
    rows = packed.collect()
    wanted = [[*ids, 1] for ids in library_ids("word_bpe_49k.json", [t or "" for t in texts])]
    own = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(own[row.doc_id]) == row.piece * capacity
        own[row.doc_id] += np.frombuffer(row.ids, dtype="<u4").tolist()
    assert [own[i] for i in range(len(texts))] == wanted
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) <= best_fit([r.length for r in rows], capacity)
    joined = {r.sequence_id: len(r.ids) // 4 for r in packing.join_sequences(packed).collect()}
    assert joined == {s: sum(n for _, n in parts) for s, parts in sequences.items()}


def test_packing_refuses_sizes_that_cannot_fit(spark):
    for size in (0, 11, None):
        with pytest.raises(ValueError, match="from 1 to 10"):
            packing.pack_best_fit(spark.createDataFrame([(3,), (size,)], "length long"), capacity=10)


def plain_collocations(rows: list[tuple], least: int, most: int) -> list[tuple]:
    result = []
    for lang in {lang or "und" for _, lang in rows}:
        counts = Counter()
        for text, own in rows:
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower if (own or "und") == lang else ""):
                words = re.findall(r"[^\x20\x09]+", piece)
                counts.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
        total = sum(n for p, n in counts.items() if len(p) == 1)
        found = {p: n for p, n in counts.items() if n >= least and len(p) > 1}
        inner = {p[i : i + k] for p, n in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * n >= 80 * found[p[i : i + k]]}
        scored = []
        for phrase, a in found.items():
            if phrase not in inner:
                cuts = [(2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, total, -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result)


@pytest.mark.parametrize(("held", "chars"), [(1_500_000, 4_000_000), (40, 9_000)])
def test_collocations_equal_the_plain_version(spark, monkeypatch, held, chars):
    monkeypatch.setattr(phrases, "HELD", held)
    monkeypatch.setattr(phrases, "PART_CHARS", chars)
    texts = [*ODD, *made_up(5, 300), "one", *["New  York\tCity hall"] * 9, *["in New York CITY"] * 3, "same " * 50, "É é É é " * 9]
    docs = docs_of(spark, texts).repartition(5)
    rows = [(r.text, r.lang) for r in docs.collect()]
    found = sorted(tuple(r) for r in phrases.mine_collocations(docs, least=6, most=90).collect())
    assert found == plain_collocations(rows, 6, 90)
    assert len(found) == 180


def test_stripes_of_rare_phrases_leave_rows_without_counts(spark):
    words, once = np.array([7, 8], dtype=np.uint64).tobytes(), np.int64(1).tobytes()
    stripe = spark.createDataFrame([("xx", 2, 0, words, once, None)], phrases.STRIPES)
    merged = stripe.groupBy("part").applyInPandas(lambda frame: phrases.merge_stripes(frame, 2), phrases.COUNTED)
    assert merged.count() == 0


def test_empty_tables(spark):
    docs = docs_of(spark, [])
    assert alignment.align_tokens(docs, alignment.default_pair()).count() == 0
    assert packing.pack_best_fit(packing.token_pieces(docs, packing.default_tokenizer())).count() == 0
    assert phrases.mine_collocations(docs).count() == 0
    nothing = docs_of(spark, [None, ""]).withColumn("lang", F.lit(None).cast("string"))
    assert phrases.mine_collocations(nothing).count() == 0
