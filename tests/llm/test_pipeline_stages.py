"""Stages of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_the_line_stage_keeps_the_documents_own_columns(spark):
    docs = spark.createDataFrame(
        [(1, "a shared line\none of its own", 7, 28), (2, "a shared line", 8, 13), (3, "A shared line \nanother text", 9, 27), (4, None, 5, None)],
        "doc_id long, text string, n_lines long, n_chars long")
    out = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [
        (1, "a shared line\none of its own", 7, 28), (3, "another text", 9, 12), (4, "", 5, 0)]
    assert corpus_pipeline.drop_repeated_lines(spark, docs.limit(0), "").count() == 0
