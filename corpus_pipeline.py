"""A corpus cleaned for training in five stages.

Each stage takes a session, the documents that the stage before kept, and the folder with the other
tables.  Its result is written and read back before the next stage starts, so a lost executor never
repeats earlier stages.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontaminate, line_dedup, near_dedup, quality_classifier, tokenize
from orderlens.llm.jobs import tokenizer_file
from orderlens.runtime import cut_lineage
from orderlens.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality ranking puts below its threshold."""
    scores = quality_classifier.score_quality(docs, read_table(spark, sf_dir, "labels"))
    poor = scores.where(F.col("score") < quality_classifier.THRESHOLD).select("doc_id").distinct()
    return docs.join(poor, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines stay in the first document that holds them; documents left without any line go."""
    others = F.struct(*docs.drop("text").columns).alias("others")  # apart from the counts that are added
    kept = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", others)).where(F.col("n_dropped") < F.col("n_lines"))
    return kept.select("others.*", "text").withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs).select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return tokenize.encode_documents(docs, tokenizer_file("word_bpe_49k.json"), texts=True).drop("decoded")


STAGES = [
    ("quality", drop_poor_texts),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
