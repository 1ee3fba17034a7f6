"""Near-duplicate groups against comparing all documents, and connected components."""

from __future__ import annotations

import random

import pytest

from orderlens.llm.components import connected_components
from orderlens.llm.near_dedup import keep_one_of_each, near_duplicates
from tests.llm import brute


def family(seed: int, members: int, edits: int) -> list[str]:
    """Copies of one text made up for the test, each with its own few changed words."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    return [" ".join(f"e{draw.randrange(10**6)}" if i in set(draw.sample(range(200), edits)) else w
                     for i, w in enumerate(base)) for _ in range(members)]


def test_groups_match_a_comparison_of_all_documents(spark):
    texts = [*brute.stored_texts("sf0.01").values(), *family(1, 150, 1), *family(2, 30, 3), *family(3, 30, 4)]
    random.Random(0).shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, 2, 80).collect()}
    want = brute.components(dict(enumerate(texts)), 2, 80)
    assert sum(got[d] != want[d] for d in want) <= 0.002 * len(want)
    assert {r["doc_id"] for r in keep_one_of_each(docs, 2, 80).select("doc_id").collect()} == {d for d in got if got[d] == d}


@pytest.mark.parametrize("size", [2, 5])
def test_odd_rows_have_defined_groups(spark, size):
    docs = brute.odd_documents(spark, repeated=True)
    rows = near_duplicates(docs, size).collect()
    assert len(rows) == docs.count()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows if r["doc_id"] is not None}
    texts = {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] is not None}
    want = brute.components(texts, size, 80)
    assert got == {d: (len(brute.shingles(t, size)), want[d]) for d, t in texts.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(203, 201), (201, 202), (202, 203), (300, 300)]
    random.Random(1).shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)} | {201: 201, 202: 201, 203: 201}
