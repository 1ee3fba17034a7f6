"""Removal of lines that other documents hold too.

A line's key is the line without surrounding ASCII white space and with A-Z lower-cased.  A key of
at least ``min_chars`` characters that occurs in several documents stays only in the document
with the smallest ``doc_id``; there all its lines stay.  Texts never travel with the keys: the
duplicate search moves two 64-bit hashes, a document number and a position for each line, and
returns the lines to drop as run lengths per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.expressions import bind, lower_ascii, strip_white_space, whole_text
from orderlens.runtime import cut_lineage

# Parts that the rows of one key are first searched in, so that a line that many documents share
# is not one task's work.
KEY_PARTS = 64
_KEY = ["key_1", "key_2"]


def _lines(text: str | Column) -> Column:
    return F.split(whole_text(text), "\n")


def line_keys(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row per line long enough to compare: a 128-bit key, the document and the position."""
    key = lower_ascii(strip_white_space(F.col("line")))
    return (
        docs.select("doc_id", F.posexplode(_lines("text")).alias("position", "line"))
        .select("doc_id", "position", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("key_1"), F.xxhash64(F.lit(1), "key").alias("key_2"), "doc_id", "position")
    )


def repeated_lines(keys: DataFrame) -> DataFrame:
    """The (doc_id, position) of every line to drop.

    Keys are range-partitioned and sorted by document and position, and the first document of
    each key is streamed over its later rows.  This runs first within ``KEY_PARTS`` parts of each
    key, then over the parts' first documents."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(KEY_PARTS)).alias("part")

    def streamed(rows: DataFrame, by: list[str]) -> DataFrame:
        window = Window.partitionBy(*by).orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, 0)
        return rows.repartitionByRange(*by).withColumn("first_doc", F.first("doc_id").over(window))

    parts = cut_lineage(streamed(keys.select("*", part), [*_KEY, "part"]))
    is_first = F.col("doc_id").eqNullSafe(F.col("first_doc"))
    later = parts.where(~is_first)
    firsts = streamed(parts.where(is_first).drop("first_doc", "part"), _KEY).where(~is_first)
    return later.select("doc_id", "position").unionByName(firsts.select("doc_id", "position"))


def dropped_runs(dropped: DataFrame) -> DataFrame:
    """Lines to drop as a run-length bitmap per document: ``runs`` of (start, length) in order."""
    place = Window.partitionBy("doc_id").orderBy("position")
    run = F.col("position") - F.row_number().over(place)
    return (
        dropped.withColumn("run", run).groupBy("doc_id", "run")
        .agg(F.min("position").alias("start"), F.count(F.lit(1)).cast("int").alias("length"))
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("runs"))
    )


def _kept(lines: Column, runs: Column) -> Column:
    """The lines between the runs."""
    end = lambda r: r.start + r.length
    before = F.transform(runs, lambda r, i: F.slice(
        lines, F.coalesce(end(F.get(runs, i - 1)), F.lit(0)) + 1,
        r.start - F.coalesce(end(F.get(runs, i - 1)), F.lit(0))))
    last = end(F.element_at(runs, -1))
    return F.concat(F.flatten(before), F.slice(lines, last + 1, F.size(lines)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """All documents, ``text`` without its repeated lines, plus ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line and becomes an empty text.  Rows that share a
    ``doc_id`` (or have none) count as one document, so they never take lines from each other, and
    a line dropped for one of them is dropped by position for all.  Other columns pass through; those
    named like the two counts are replaced by them."""
    runs = dropped_runs(repeated_lines(cut_lineage(line_keys(docs, min_chars))))
    # Columns of the documents and of the result stay apart, whatever the documents' are called.
    rows, found = docs.alias("rows"), runs.alias("found")
    joined = rows.join(found, F.col("rows.doc_id").eqNullSafe(F.col("found.doc_id")), "left")
    text, dropped = F.col("rows.text"), F.col("found.runs")
    kept = F.when(dropped.isNull(), whole_text(text)).otherwise(bind(
        _lines(text), lambda lines: bind(dropped, lambda r: F.array_join(_kept(lines, r), "\n"))))
    others = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return joined.select(
        *[kept.alias(c) if c == "text" else F.col(f"rows.`{c}`") for c in others],
        F.size(_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(F.aggregate(dropped, F.lit(0).cast("long"), lambda n, r: n + r.length), F.lit(0)).alias("n_dropped"),
    )
