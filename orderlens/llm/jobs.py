"""One job per corpus operator: each takes a session and a folder of tables, and returns a
DataFrame over the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    decontaminate, lattice, line_dedup, merkle, near_dedup, periodic_runs, personal_data, quality_classifier,
    quality_rules, sharding, token_counts, token_files, tokenize,
)
from orderlens.llm.expressions import hash_bucket, whole_text
from orderlens.runtime import cut_lineage, output_dir
from orderlens.sources.tables import read_table

SHARDS = 8
END_OF_DOCUMENT = 2
TRAINING_WINDOW = 2048  # tokens


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that several documents hold stay in the first one only: counts and digest per text."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded to ids and decoded again: token count and digests of both."""
    return tokenize.encode_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle into equally long shards."""
    text = whole_text("text")
    sizes = cut_lineage(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")))
    placed = sharding.assign_shards(sizes, ["doc_id", "text_crc32", "size"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    held_out = hash_bucket("doc_id", 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scores = quality_classifier.score_quality(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= quality_classifier.THRESHOLD).cast("int").alias("predicted"))


def quality_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of every document, with the verdict of the current policy."""
    ledger = quality_rules.rule_ledger(read_table(spark, folder, "documents"))
    judged = quality_rules.apply_policy(quality_rules.apply_policy(ledger, "1"), "base", "_base")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~F.col("_base")).alias("base_failed"), "kept", "failures")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the edits between them."""
    return decontaminate.find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, compared by two-word shingles."""
    groups = near_dedup.near_duplicates(read_table(spark, folder, "documents"), size=2)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's tokens written to compressed shard files, and its place read back from them."""
    out = output_dir(spark, "packed_tokens", folder)
    files = token_files.write_tokens(
        read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), out, END_OF_DOCUMENT)
    return token_files.read_tokens(files, out)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every text under two models learned from nine tenths of them."""
    held_out = hash_bucket("doc_id", 10) == 0
    scores = lattice.score_texts(read_table(spark, folder, "documents"), ~held_out, tokenizer_file("piece_bpe_32k.model"))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every text."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The passages of every text that repeat with a fixed period: how many, the one repeated most
    often for its period, and digests of all of them and of the text without the repeats."""
    more_often = F.expr("""array_sort(runs, (a, b) -> int(CASE
        WHEN a.length * b.period != b.length * a.period THEN sign(b.length * a.period - a.length * b.period)
        WHEN a.start != b.start THEN sign(a.start - b.start) ELSE sign(a.period - b.period) END))""")
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs.collapse_runs(docs).withColumn("_most", F.get(more_often, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_most.start", "_most.length", "_most.period",
        F.expr("1000 * _most.length div _most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(listed, lambda r: F.concat(r, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def rows_checked(docs: DataFrame, received: Column) -> DataFrame:
    """A manifest of all documents by language, and the check of every row against it with the text
    ``received`` in place of its own."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select("doc_id", F.col("lang").alias("group"), merkle.row_digest([*columns, "text"]).alias("digest"),
                       merkle.row_digest([*columns, received]).alias("claimed"))
    return merkle.check_rows(merkle.build_manifest(rows))


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's bytes and tokens, and whether the tokens are more than a training window holds."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TRAINING_WINDOW)
