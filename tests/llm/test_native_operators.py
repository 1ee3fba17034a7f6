"""Line removal, sharding and quality rules against plain versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.llm import line_dedup, quality_rules, sharding
from tests.llm import brute


def stored(spark):
    return spark.createDataFrame(list(brute.stored_texts().items()), "doc_id long, text string")


@pytest.mark.parametrize("rows", ["stored", "odd"])
def test_repeated_lines_go_from_all_but_the_first_document(spark, rows):
    docs = stored(spark) if rows == "stored" else brute.odd_documents(spark)
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == brute.drop_lines({r["doc_id"]: r["text"] for r in docs.collect()})


def test_line_removal_keeps_every_row_and_column(spark):
    docs = brute.odd_documents(spark, repeated=True)
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert out.count() == docs.count()
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_line_removal_takes_columns_of_any_name(spark):
    docs = stored(spark)
    names = ["runs", "_runs", "_doc", "line", "position", "key", "rows", "found", "n.chars"]
    clashing = docs.withColumns({c: F.lit(c) for c in [*names, "n_lines", "n_dropped"]})
    out = line_dedup.drop_repeated_lines(clashing)
    assert out.columns == [*docs.columns, *names, "n_lines", "n_dropped"]
    plain = ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(out.select(*plain).collect()) == sorted(line_dedup.drop_repeated_lines(docs).select(*plain).collect())
    assert {tuple(r) for r in out.select(*[f"`{c}`" for c in names]).collect()} == {tuple(names)}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 1009])
def test_permutation_covers_every_place_once_and_can_be_reversed(spark, n):
    rows = spark.range(n).select("id", sharding.permute(F.col("id"), n, seed=5).alias("place"))
    back = rows.select("id", "place", sharding.row_at(F.col("place") % 4, F.floor(F.col("place") / 4), n, 4, seed=5).alias("row"))
    got = back.collect()
    assert sorted(r["place"] for r in got) == list(range(n))
    assert all(r["id"] == r["row"] for r in got)


def test_shards_are_gapless_even_and_repeatable(spark):
    rows = brute.odd_documents(spark, repeated=True).select("doc_id", "text")
    placed = [sharding.assign_shards(part, ["doc_id", "text"], 4).collect() for part in (rows, rows.repartition(7))]
    slots = {s: sorted(r["slot"] for r in placed[0] if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(map(str, placed[0])) != [] and {(r["doc_id"], r["text"], r["shard"], r["slot"]) for r in placed[0]} == {
        (r["doc_id"], r["text"], r["shard"], r["slot"]) for r in placed[1]}
    assert sharding.assign_shards(rows.limit(0), ["doc_id", "text"], 4).count() == 0


@pytest.mark.parametrize("rows", ["stored", "odd"])
def test_rule_figures_match_a_plain_count(spark, rows):
    docs = stored(spark) if rows == "stored" else brute.odd_documents(spark, repeated=True)
    ledger = quality_rules.rule_ledger(docs)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = sorted((str(r["doc_id"]), *[r[n] for n in names]) for r in ledger.collect())
    assert got == sorted((str(r["doc_id"]), *brute.rule_figures(r["text"])) for r in docs.collect())


def test_policies_and_ablation_read_the_failure_bits(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 4), (5, 1)], "doc_id long, failures long")
    assert [r["kept"] for r in quality_rules.apply_policy(ledger, "base").orderBy("doc_id").collect()] == [
        True, False, False, True, False]
    found = {r["rule"]: (r["n_failed"], r["n_only_this_rule"]) for r in quality_rules.ablation(ledger, "1").collect()}
    assert found["few_words"] == (3, 2) and found["repeated_passages"] == (1, 0) and found["symbols"] == (1, 1)
    assert quality_rules.ablation(ledger.limit(0), "1").count() == 0
