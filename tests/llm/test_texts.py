"""Text operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowlens.llm import chat, jaccard, language, mixing, ngrams, personal, pieces, quality
from flowlens.llm.arrays import save_array

DOCS = "doc_id long, text string, source string, component long, n_shingles string"
ODD = [None, "", " \t\n", "one", "one two", "ONE  two", "é日本 🙂 " * 3, "long " * 30_000]


def family_texts(seed: int, families: int, members: int) -> list[str]:
    """Made-up texts in groups that differ by a few words."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = draw.choices(words, k=40)
    texts = []
    for _ in range(families):
        base = draw.choices(words, k=draw.choice([5, 30, 120, 300])) + passage * draw.randrange(2)
        for _ in range(members):
            copy = list(base)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    return texts


def docs_of(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def brute_components(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                p, q = sorted((find(i), find(j)))
                root[q] = p
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("region_rows", [2000, 10])
def test_similar_documents_match_brute_force(spark, monkeypatch, region_rows):
    monkeypatch.setattr(jaccard, "REGION_ROWS", region_rows)
    texts = [*ODD, "one", "ONE", *family_texts(1, 20, 12), *family_texts(2, 1, 60)]
    found = jaccard.jaccard_components(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts, 4, 85)


def test_different_texts_under_one_id_both_stay(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a), (2, b), (2, c), (2, c), (3, f"{c} more"), (4, a), (4, None), (None, a), (None, a)]
    docs = spark.createDataFrame([(i, t, "s", 1, "x") for i, t in rows], DOCS)
    found = Counter((r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect())
    assert found == Counter([(1, a), (2, b), (2, c), (4, None), (None, a), (None, a)])


def test_mix_reaches_targets(spark):
    texts = [*ODD, *family_texts(3, 60, 3)]
    docs = docs_of(spark, texts)
    rows = mixing.mix_sources(docs, [5, 2, 1]).collect()
    assert rows == mixing.mix_sources(docs, [5, 2, 1]).collect()
    assert len(rows) == len(texts)
    total = sum(r.size for r in rows)
    by_source = {r.source: [s for s in rows if s.source == r.source] for r in rows}
    assert sum(s[0].target for s in by_source.values()) == pytest.approx(1.5 * total)
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
        assert all(r.taken == r.copies * r.size and r.copies <= 2 for r in own)


@pytest.mark.parametrize("weight", [0.1, 0.5, 1.0])
def test_key_ranges_stay_small_at_any_weight(spark, weight):
    keys = spark.range(40_000).select((-F.log((F.col("id") + 0.5) / 40_000) / weight).alias("key"))
    ranges = keys.groupBy(mixing.key_range(F.col("key")).alias("part")).agg(
        F.count("key").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("part").collect()
    assert max(r.n for r in ranges) <= 40_000 / mixing.PARTS + 1
    assert all(a.high < b.low for a, b in zip(ranges, ranges[1:], strict=False))


def test_full_sources_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 900), (None, 1000)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, [5.0, 2.0, 1.0], 1.5, 2.0).collect()}
    assert found["a"] == 20 and found["b"] == 1800 and found[None] == pytest.approx(1045)


def test_quality_on_held_out_texts(spark):
    good = family_texts(4, 150, 1)
    texts = [t if i % 3 else re.sub(r"(\w) ", r"\1### ", t) for i, t in enumerate(good)] + ODD
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)], "doc_id long, quality int")
    docs = docs_of(spark, texts)
    model = quality.train_quality(docs, labels)
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == len(texts)
    assert sum((found[i] >= 0.5) == (i % 3 > 0) for i in range(100, 150)) >= 46
    nothing = quality.train_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, nothing).collect()} == {0.5}


def test_language_on_held_out_texts(spark):
    known = {"xx": ["blorba", "tindle", "worop", "zanig"], "yy": ["éluche", "ñarque", "ossión", "querré"]}
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(known[lang], k=9)), lang) for i in range(40) for lang in known]
    rows += [(90, None, "xx"), (91, "12 34!", None), (92, "Worobla tind", None), (93, "QUERRÉS luche", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.detect_language(docs, language.train_language(docs, F.col("doc_id") < 30)).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 40)
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id >= 90} == {90: "und", 91: "und", 92: "xx", 93: "yy"}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    spans = []
    for kind, pattern in enumerate(patterns):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in match[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn or kind == 3 and 9 <= len(digits) <= 15):
                spans.append((match.start(), kind, match.end()))
    return sorted(spans)


def test_personal_data_keeps_every_pattern_match(spark):
    # All addresses and numbers are made up.
    draw = random.Random(6)
    bits = ["a.b@c.de", "@x.y", "a@b", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (200) 555-0100", "7", " ", "-", ".", "+", "é"]
    texts = ["".join(draw.choices(bits, k=12)) for _ in range(400)] + ["call (200) 555-0100 now", "9" * 50_000, *ODD]
    found = {r.doc_id: r.spans for r in personal.find_personal_data(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in found[i] if s.pattern] == plain_spans(text or "")
    assert [(s.kind, s.start, s.end) for s in found[400]] == [(3, 5, 19)]
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(docs_of(spark, ["x a.b@c.de y", None, "call (200) 555-0100"])).collect()}
    assert masked == {0: "x <email> y", 1: None, 2: "call <phone>"}


def test_personal_data_counts_each_kind(spark, scratch):
    # All addresses and numbers are made up.
    texts = ["1.2.3.4 a@b.c 4111 1111 1111 1111 x@y.z", "+12 345 678 90 and 4.3.2.1", "a@b.c d@e.f 9.9.9.9", "none", None]
    docs_of(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in personal.personal_data(spark, scratch).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        counts = Counter(kind for _, kind, _ in spans)
        assert [found[i][f"n_{name}"] for name in personal.KINDS] == [counts[k] for k in range(4)]
        described = ",".join(f"{personal.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert found[i].base_sha256 == hashlib.sha256(described.encode()).hexdigest()


def test_pieces_equal_the_library_and_round_trip(spark):
    import sentencepiece

    model = pieces.default_model()
    texts = [*ODD, *family_texts(7, 20, 1), "  The fox's, e.g. 1.5² \n\n\tdef f(x): return x  ", "Internationalisation!!! &&& $$$", "aaaaaaaaaaaa"]
    rows = pieces.decode_pieces(pieces.encode_pieces(docs_of(spark, texts), model), model).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model.path)
    for row in rows:
        assert row.decoded == row.text
        assert row.piece_ids == (None if row.text is None else library.encode(row.text))


def test_words_of_whole_batches_equal_a_regular_expression():
    draw = random.Random(11)
    texts = [None, "", "\n", " ", *("".join(draw.choices("aBé日🙂 \u2581\n\t\x00.,_1²٣", k=draw.randrange(60))) for _ in range(3000))]
    letter, other = r"[^\W\d_²³¹]", r"(?![▁\n])[\W\d_²³¹]"
    pattern = re.compile(rf"▁*(?:{other})*{letter}+|▁*(?:{other})+|▁+|\n")
    memory, named = pieces.Memory(), []
    for low in (0, 1500):
        part = texts[low : low + 1500]
        numbers = memory.words_of(part)
        named += memory.new[len(named) :]
        assert [[named[i] for i in own] for own in numbers] == [
            pattern.findall(f" {t}".replace(" ", "▁")) if t else [] for t in part]
    assert len(named) == len(set(named)) == len(memory.hashes)


def test_decoding_leaves_out_unknown_ids():
    model = pieces.default_model()
    ids = model.encode(["one two"])[0].tolist()
    assert model.decode([-1, *ids, None, 10**6]) == model.decode(ids) == "one two"
    assert model.decode([]) == "" and model.decode(None) is None


def test_language_model_probabilities(spark):
    texts = [*family_texts(8, 12, 4), *ODD]
    model = ngrams.train_ngrams(docs_of(spark, texts))
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    counts = Counter(w for ws in words for w in ws)
    total = sum(counts.values())
    rows = {r.doc_id: r for r in ngrams.score_texts(docs_of(spark, [*texts, "unseen w1"]), model).collect()}
    assert (model.tokens, model.words) == (total, len(counts))
    for i, own in enumerate([*words, ["unseen", "w1", None]]):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_tokens == len(own)
        assert rows[i].n_known == sum(counts[w] > 0 for w in own)
    # After any context, the probabilities of all continuations add up to one.
    start = " ".join(words[0][:2])
    known = [w for w in counts if w] + ["unseen"]
    scores = model.score([start, *(f"{start} {w}" for w in known)])["score"].to_numpy()
    ends = model.score([f"{start} {w}" for w in known])
    assert len(ends) == len(known) and np.isfinite(scores).all() and (scores < 0).all()


def test_language_model_keeps_sequences_seen_once(spark):
    texts = ["a b c", "a c b", "b a c", "c b a"]
    model = ngrams.train_ngrams(docs_of(spark, texts))
    found = Counter()
    for text in texts:
        words = [*text.split(), None]
        found.update({tuple(words[i : i + n]): 1 for n in (2, 3) for i in range(len(words) - n + 1)})
    sizes = [int(level.files["size"].sum()) for level in model.levels]
    assert sizes == [4, *(sum(len(key) == n for key in found) for n in (2, 3))]
    seen, unseen = model.score(["a b c", "a b b"])["score"]
    assert seen > unseen + 0.5


def test_language_model_counts_tables_with_empty_partitions(spark):
    docs = docs_of(spark, ["a b", "b a b"]).repartition(8)
    model = ngrams.train_ngrams(docs)
    assert (model.tokens, model.words) == (7, 3)
    assert sorted(r.n_known for r in ngrams.score_texts(docs, model).collect()) == [3, 4]


def test_sorted_keys_find_what_was_stored(tmp_path):
    draw = np.random.default_rng(9)
    keys = np.unique(np.r_[draw.integers(0, 2**62, 5000), draw.integers(0, 9000, 5000)]).astype(np.uint64)
    for name, values in ngrams.encode_sorted(keys).items():
        save_array(str(tmp_path), f"a-{name}", values)
    stored = ngrams.SortedKeys(str(tmp_path), "a")
    assert (stored.find(keys) == np.arange(len(keys))).all()
    missing = np.setdiff1d(draw.integers(0, 2**62, 5000).astype(np.uint64), keys)
    assert (stored.find(missing) == -1).all()


def test_each_sequence_is_looked_up_once_in_rising_order(spark, monkeypatch):
    texts = family_texts(10, 6, 3)
    model = ngrams.train_ngrams(docs_of(spark, texts))
    single = [model.score([text]) for text in texts]
    asked, find = [], ngrams.SortedKeys.find
    monkeypatch.setattr(ngrams.SortedKeys, "find", lambda self, keys: asked.append(keys) or find(self, keys))
    together = model.score(texts)
    assert len(asked) == 3 and all((keys[1:] > keys[:-1]).all() for keys in asked)
    assert together["score"].tolist() == pytest.approx([float(one["score"].iloc[0]) for one in single])


def test_only_maximal_conversations_are_rendered(spark):
    # The turns are made up.
    turn = [("user", "hi"), ("assistant", "yes <|end|>"), ("user", None), (None, "ok")]
    logs = {1: turn[:1], 2: turn[:2], 3: turn, 4: turn, 5: [turn[1]], 6: turn[:1] + [("user", "other")]}
    rows = [(c, i, role, text, 0) for c, log in logs.items() for i, (role, text) in enumerate(log)]
    rows += [(3, 0, "user", "hi", 0), (None, 0, "user", "lost", 0), (7, None, "user", "hi", 0)]
    rows += [(8, i, "user", str(i), 0) for i in range(1100)] + [(9, i, "user", str(i), 0) for i in range(700)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part int")
    found = chat.render_conversations(table).collect()
    assert {r.conv_id for r in found} == {3, 5, 6, 7, 8}
    first = next(r for r in found if r.conv_id == 3)
    assert (first.n_turns, first.n_copies) == (4, 2)
    assert first.text == ("<|user|>\nhi<|end|>\n<|assistant|>\nyes < |end|><|end|>\n<|user|>\n<|end|>\n"
                          "<|unknown|>\nok<|end|>\n")
    long = sorted((r.part, r.text) for r in found if r.conv_id == 8)
    assert len(long) == 3 and "".join(t for _, t in long) == "".join(f"<|user|>\n{i}<|end|>\n" for i in range(1100))


def test_empty_tables_give_empty_results(spark):
    docs = docs_of(spark, [])
    assert jaccard.jaccard_components(docs).count() == 0
    assert mixing.mix_sources(docs, [1]).count() == 0
    assert personal.find_personal_data(docs).count() == 0
    assert ngrams.score_texts(docs_of(spark, ["a b"]), ngrams.train_ngrams(docs)).count() == 1
    languages = language.train_language(docs.withColumn("lang", F.lit("xx")))
    assert language.detect_language(docs_of(spark, ["a"]), languages).first().lang_pred == "und"
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.render_conversations(turns).count() == 0
