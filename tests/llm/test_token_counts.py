"""Token counts against the tokenizer library's own encoding."""

import os
import random

import pytest

from orderlens.llm import jobs
from orderlens.llm.bpe import load
from orderlens.llm.token_counts import CHUNK, TokenCounter, count_tokens
from tests.llm.brute import odd_documents, stored_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up: contractions and their beginnings, special tokens, other scripts, words longer than a chunk.
ODD_TEXTS = [
    "it's we'll they're I'd 'street' !'s ''s 'r 'v 'l 'l'l 'rx 'r're '", "don'T CAN'T ’s it'", "",
    "<|endoftext|>a<|startoftext|>' '<|endoftext|>", "İstanbul ΑΣ ΣΑΣ. ǅ ß", "été été ế",
    "日本語のテキスト、これは。１２３ ४५" * 60, "x" * 5000, "ab" * 3000 + " c", "a" * (CHUNK - 1) + " b", "a" * CHUNK + "b",
    "\x1ca\x1fb\x85c d　e​f \x00 ", "1234 5.6 ½ ²³ Ⅷ", "😀😀 👩‍👩‍👧 🇩🇪",
]


def library_counts(texts):
    return [len(e.ids) for e in load(PATH).encode_batch(texts, add_special_tokens=False)]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(PATH)


def test_odd_texts(counter):
    assert counter.count_texts(list(ODD_TEXTS)) == library_counts(ODD_TEXTS)
    assert [counter.count_texts([t])[0] for t in ODD_TEXTS] == library_counts(ODD_TEXTS)


def test_random_texts(counter):
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcdeorthin'sltrvm '.,1é") for _ in range(draw.randrange(1500))) for _ in range(400)]
    texts += ["".join(chr(draw.choice([32, 39, draw.randrange(33, 0x3000), draw.randrange(0x3000, 0xD800)])) for _ in range(99))
              for _ in range(400)]
    assert counter.count_texts(list(texts)) == library_counts(texts)


def test_every_token_of_the_vocabulary_is_one(counter):
    merges = counter.merges
    for token in merges.tokens:
        if token.endswith(merges.end) and token != merges.end:
            word, n = token.removesuffix(merges.end), 0
            at = ("", (("", 0),))
            for letter in word:
                at, certain = merges.read(at, letter)
                n += certain
            assert n + merges.finish(at) == 1, token


def test_a_new_machine_after_too_many_states(counter, monkeypatch):
    monkeypatch.setattr("orderlens.llm.token_counts.MOST_STATES", 10)
    for _ in range(2):
        assert counter.count_texts(["some words"]) == library_counts(["some words"])


def test_documents(spark):
    docs = odd_documents(spark, repeated=True)
    texts = [r["text"] or "" for r in docs.collect()]
    found = [(r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, PATH).collect()]
    assert sorted(found) == sorted(zip([len(t.encode()) for t in texts], library_counts(texts)))
    assert count_tokens(docs.limit(0), PATH).count() == 0


def test_the_job(spark, small):
    texts = stored_texts()
    n = library_counts([t or "" for t in texts.values()])
    found = {r["doc_id"]: (r["n_tokens"], r["over_limit"]) for r in jobs.counted_tokens(spark, small).collect()}
    assert found == {i: (k, k > 2048) for i, k in zip(texts, n)}
