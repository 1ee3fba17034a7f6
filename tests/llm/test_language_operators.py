"""Encoding, token files, text probabilities, decontamination, personal data and quality scores."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import bpe, byte_pieces, decontaminate, lattice, personal_data, quality_classifier, token_files, tokenize
from orderlens.llm.expressions import hash_sample
from orderlens.llm.wavelet import WaveletMatrix
from tests.llm import brute

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES, PIECES = (os.path.join(FOLDER, n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))


def test_fragments_encode_like_whole_texts(spark):
    docs, tokenizer = brute.odd_documents(spark, repeated=True), bpe.load(WORDS)
    for r in tokenize.encode_documents(docs, WORDS, texts=True).join(docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == " ".join(map(str, ids)) and r["n_tokens"] == len(ids)
        assert r["decoded_sha256"] == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_token_files_hold_every_text_in_order(spark, scratch):
    docs, tokenizer = brute.odd_documents(spark), bpe.load(BYTES)
    files = token_files.write_tokens(docs, BYTES, scratch, 2, shard_tokens=500)
    got = token_files.read_tokens(files, scratch, texts=True).orderBy("doc_id").collect()
    at = 0
    for r, (doc_id, text, *_) in zip(got, brute.ODD_ROWS, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r["doc_id"], r["start"], r["ids"]) == (doc_id, at, ids)
        at += len(ids)


def test_pieces_encode_like_whole_texts(monkeypatch):
    # Texts made up for the test from characters at which pieces may begin or end.
    draw, tokenizer = random.Random(3), bpe.load(BYTES)
    signs = [*"aé5.'$_²ªяʰ×“世👍 \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u0301", "the", "'s", "'ll", "  ", "<|endoftext|>", "<|"]
    texts = [None, "", *("".join(draw.choices(signs, k=draw.randrange(14))) for _ in range(5000))]
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for chunk, remembered in ((1 << 23, 1 << 24), (500, 2000)):
        monkeypatch.setattr(byte_pieces, "CHUNK_BYTES", chunk)
        monkeypatch.setattr(byte_pieces, "REMEMBERED_BYTES", remembered)
        encoder = byte_pieces.PieceEncoder(BYTES)
        for part in (slice(0, 3000), slice(3000, None)):
            assert [ids.tolist() for ids in encoder.encode(pa.array(texts)[part])] == want[part]


def test_a_word_is_encoded_once_whatever_follows_it():
    encoder = byte_pieces.PieceEncoder(BYTES)
    list(encoder.encode(pa.array(["A house, a house.\nA house!", "A house\n", None, "(a house)"])))
    assert sorted(encoder.pieces.to_pylist()) == sorted(["A", " house", ",", " a", ".", "\n", "!", "(", "a", ")"])


@pytest.mark.parametrize("n, letters", [(0, 1), (1, 1), (513, 3), (5000, 70_000)])
def test_wavelet_matrix_answers_like_the_sequence(n, letters):
    tokens = np.random.default_rng(n).integers(0, letters, n)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(tokens).to_bytes())
    assert (matrix.tokens() == tokens).all() and matrix.rank(letters + 5) == 0
    for place in range(0, n, 97):
        token = int(tokens[place])
        assert matrix.access(place) == token and matrix.rank(token, place) == (tokens[:place] == token).sum()
        assert matrix.select(token, matrix.rank(token, place)) == place


def test_text_probabilities(spark):
    texts = dict(list(brute.stored_texts().items())[:60]) | {1000: None, 1001: "Neverseen words", 1002: "y" * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in lattice.score_texts(docs, F.col("doc_id") < 50, PIECES, common=50).collect()}
    split = {d: [brute.lower_ascii(w) for w in brute.words(t)] + [None] for d, t in texts.items()}
    counts = Counter(w for d, t in split.items() if d < 50 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for d, t in split.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t)
        assert got[d]["base_score"] == pytest.approx(base) and got[d]["train_tokens"] == total
        assert (got[d]["n_tokens"], got[d]["n_known"]) == (len(t), sum(counts[w] > 0 for w in t))
        assert math.isfinite(got[d]["score"])


def test_lattice_adds_up_all_spellings():
    model = lattice.Lattice(PIECES, {i: i % 7 for i in range(300, 32000)}, 5)

    def total(text: str) -> float:
        if not text:
            return 1.0
        own = 0 if text[0] in model.pieces else math.prod(model.bytes[b] for b in text[0].encode()) * total(text[1:])
        return own + sum(model.pieces.get(text[:n], 0) * total(text[n:]) for n in range(1, len(text) + 1))

    for word in ("a", "nation", "étés", "\U0001f600x"):
        assert model.word(word) == pytest.approx(math.log10(total("▁" + word)))


def test_edited_benchmark_items_are_found(spark):
    texts, draw = list(brute.stored_texts().values()), random.Random(0)
    items = [(i, " ".join(f"item{draw.randrange(10**5)}" for _ in range(30))) for i in range(40)]  # made up for the test
    edited = [" ".join("changed" if k % 12 == 5 else w for k, w in enumerate(t.split())) for _, t in items]
    rows = [(i, f"{texts[i]} {edited[i].upper()}\n{texts[i + 1]}") for i in range(40)] + [(100 + i, t) for i, t in enumerate(texts[50:90])]
    docs = spark.createDataFrame(rows + [(500, None), (501, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (90, None), (91, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_benchmark_items(docs, benchmark).collect()}
    assert got == {(i, i) for i in range(40)}
    assert decontaminate.find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark).count() == 42


@pytest.mark.parametrize("n_words", range(5, 20))
def test_short_benchmark_items_are_found(n_words):
    draw, texts = random.Random(n_words), list(brute.stored_texts().values())
    items = [[f"item{draw.randrange(10**5)}" for _ in range(n_words)] for _ in range(60)]  # made up for the test
    index = decontaminate.ItemIndex.build([(i, " ".join(t)) for i, t in enumerate(items)])
    for item, words in enumerate(items):
        k = draw.randrange(n_words)
        for held in (words, [f"({words[0]}", *words[1:-1], f"{words[-1]})"], [*words[:k], words[k][:-2] + "xy", *words[k + 1:]],
                     [*words[:k], "a", *words[k:]]):
            text = f"{texts[item][:300]} {' '.join(held)} {texts[item + 1][:300]}"
            assert [m[:2] for m in decontaminate.search(pa.array(["", text]), index)] == [(1, item)]


def test_benchmark_items_in_scripts_without_spaces_are_found():
    items = ["法国的首都是哪一座城市？", "日本で一番高い山は何ですか", "เมืองหลวงของประเทศไทยคืออะไร", "𠀀𠀁𠀂𠀃𠀄𠀅"]
    index = decontaminate.ItemIndex.build(list(enumerate(items)))
    assert index.lengths.tolist() == [len(t) for t in items]
    texts = [f"See “this”: 问题是，{t}没有人知道。" for t in items] + ["没有人知道这个问题", None]
    assert list(decontaminate.search(pa.array(texts), index)) == [(i, i, 0, 6, len(t)) for i, t in enumerate(items)]
    edited = items[0].replace("首", "省")
    assert [m[:3] for m in decontaminate.search(pa.array([f"问题是，{edited}没有人知道。"]), index)] == [(0, 0, 1)]


def test_tagger_learns_the_spans_of_the_patterns():
    draw = random.Random(3)  # addresses and numbers made up for the test
    made = [f"some words {draw.choice(['a', 'be'])} {''.join(draw.choices('abcdef', k=5))}@mail.example.com and "
            f"{draw.randrange(99)}.{draw.randrange(255)}.2.{draw.randrange(99)} then text" for _ in range(500)]
    tagger = personal_data.train([(t, personal_data.pattern_spans(t)) for t in made[:400]])
    found = personal_data.tagged_spans(tagger, made[400:])
    wanted = [personal_data.pattern_spans(t) for t in made[400:]]
    assert sum(len(set(f) & set(w)) for f, w in zip(found, wanted)) >= 0.8 * sum(map(len, wanted))
    assert personal_data.tagged_spans(tagger, ["", "no digits here"]) == [[], []]


def test_quality_scores_tell_held_out_texts_apart(spark):
    texts = brute.stored_texts("sf0.01")
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet")
    labels = spark.read.parquet(path)
    docs = spark.createDataFrame([*texts.items(), (5000, None), (5001, "")], "doc_id long, text string")
    scores = quality_classifier.score_quality(docs, labels.where("doc_id % 3 > 0"))
    assert scores.count() == len(texts) + 2 and scores.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    held = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert sum((r["score"] >= quality_classifier.THRESHOLD) == bool(r["quality"]) for r in held) >= 0.9 * len(held)


def test_quality_scores_learn_from_every_labelled_text(spark):
    # Made up for the test: of 9,000 documents one is good, and only it has capitals.
    docs = spark.range(9_000).selectExpr("id AS doc_id")
    for good in (77, 4_321):
        marked = docs.withColumn("text", F.when(F.col("doc_id") == good, "GOOD TEXT").otherwise("poor text"))
        labels = docs.select("doc_id", (F.col("doc_id") == good).cast("int").alias("quality"))
        scores = {r["doc_id"]: r["score"] for r in quality_classifier.score_quality(marked, labels).collect()}
        assert scores.pop(good) > max(scores.values())


def test_every_labelled_text_is_compared_with_the_other_kind(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "GROUP_ROWS", 100)
    for good in (3, 997):  # of 1,000 documents
        found = spark.range(1_000).selectExpr("id AS doc_id", f"int(id < {good}) AS quality", "array(float(id)) AS features")
        groups = quality_classifier.group_labelled(found).collect()
        assert len(groups) == 11 and all(set(g["quality"]) == {0, 1} for g in groups)
        assert {x for g in groups for x in g["features"]} == set(range(1_000))


def test_the_most_common_words_are_those_above_a_count(spark):
    counts = spark.createDataFrame([(w, n) for w, n in zip("abcdefg", (9, 5, 5, 3, 1, 1, 1))], "word string, n long")
    kept = lambda words: {r["word"] for r in lattice.most_common(counts, words).collect()}
    assert [kept(n) for n in (0, 1, 2, 3, 6, 7)] == [set(), {"a"}, {"a"}, set("abc"), set("abcd"), set("abcdefg")]


def test_a_sample_has_the_smallest_hashes(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    ids = lambda df: [r["doc_id"] for r in df.collect()]
    assert ids(hash_sample(rows, 50, "doc_id", "text")) == ids(rows.orderBy(F.xxhash64("doc_id")).limit(50))
    nameless = rows.selectExpr("CAST(null AS long) AS doc_id", "text")
    assert len(ids(hash_sample(nameless, 50, "doc_id", "text"))) == 50
