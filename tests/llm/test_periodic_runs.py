"""Repeated passages against a search of every period at every word."""

import random

from orderlens.llm import jobs
from orderlens.llm.periodic_runs import collapse_runs
from tests.llm.brute import odd_documents, words

SCHEMA = "doc_id long, text string, runs string, collapsed long"


def all_runs(w):
    found = {}
    for period in range(1, len(w) // 3 + 1):
        start = 0
        while start + period < len(w):
            end = start
            while end + period < len(w) and w[end] == w[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((*stretch, period) for stretch, period in found.items())


def collapsed(w, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(x for i, x in enumerate(w) if i not in repeated)


def made_up_texts():
    """Texts over few and many words, with copied stretches of any period, long ones among them."""
    draw = random.Random(3)
    for i in range(400):
        n, letters = draw.choice([5, 80, 300, 2000 if i % 20 == 0 else 200]), draw.choice(["a", "aB", "abc", None])
        w = [draw.choice(letters) if letters else str(draw.randrange(99)) for _ in range(n)]
        for _ in range(draw.randrange(1, 5)):
            start = draw.randrange(n)
            period, end = 1 + (n - start) // draw.randrange(3, 9), draw.randrange(start, n + 1)
            for k in range(start + period, end):
                w[k] = w[k - period]
        yield i, draw.choice([" ", "\n\t", "  "]).join(w)


def test_every_run_is_found(spark):
    texts = dict(made_up_texts())
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], SCHEMA).repartition(3)
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert found.keys() == texts.keys()
    assert sum(len(r["runs"]) for r in found.values()) > 150
    for i, text in texts.items():
        runs = all_runs(words(text))
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == collapsed(words(text), runs)


def test_odd_rows(spark):
    docs = odd_documents(spark, repeated=True)
    found = collapse_runs(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        if r["doc_id"] in (1, 2, 3):
            assert (r["runs"], r["collapsed"]) == ([], "")
        if r["doc_id"] in (10, 11):
            assert [tuple(x) for x in r["runs"]] == [(0, 1400, 7)] and r["collapsed"] == "the cat sat on the mat and"
    assert collapse_runs(docs.limit(0)).count() == 0


def test_the_passage_repeated_most_often_for_its_period(spark):
    phrase = "a b c d e f g h".split()
    text = " ".join(phrase * 4 + ["x"] + ["na"] * 40 + ["y"] + ["no"] * 40)
    (r,) = jobs.repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) == (3, 33, 40, 1, 40_000)
    (r,) = jobs.repeated_passages(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect()
    assert (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) == (0, None, None, None, None)
