"""Quality rules with a ledger: every rule is evaluated once, and policies only read its bits.

``rule_ledger`` stores the measurements of each text and one failure bit per rule.  A policy is
the set of rules it enforces, so a new policy version, or the question what a rule costs, needs
no further pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.expressions import bind, strip_white_space, whole_text, words

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"


def _rules() -> dict[str, Column]:
    """Each rule as a condition that is true for a text that fails it."""
    n = F.col("n_words")
    return {
        "few_words": n < 10,
        "repeated_passages": 100 * F.col("n_repeat_words") > 20 * n,
        "symbols": 100 * F.col("n_symbols") > 30 * n,
        "repeated_lines": 100 * F.col("n_dup_lines") > 40 * F.col("n_lines"),
        "long_words": F.col("word_chars") > 20 * n,
        "short_words": F.col("word_chars") < 2 * n,
    }


# The order of the bits.
RULE_NAMES = ("few_words", "repeated_passages", "symbols", "repeated_lines", "long_words", "short_words")
BASE_RULES = ("few_words", "repeated_passages")
# Policies by version: the rules that each enforces.
POLICIES: dict[str, tuple[str, ...]] = {"base": BASE_RULES, "1": RULE_NAMES}


def rule_mask(rules: Iterable[str]) -> int:
    return sum(1 << RULE_NAMES.index(r) for r in set(rules))


def _covered_words(windows: Column) -> Column:
    """How many words stand in windows whose hash occurs twice or more: sort the windows by hash,
    keep those equal to a neighbour, and add up the union of their spans in text order."""
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = bind(by_hash, lambda s: F.filter(s, lambda e, k: (
        e.h.eqNullSafe(F.get(s, k - 1).h) | e.h.eqNullSafe(F.get(s, k + 1).h))))
    starts = F.sort_array(F.transform(repeated, lambda e: e.i))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda a, p: F.struct((a.words + F.least(F.lit(WINDOW), p + WINDOW - a.end)).alias("words"),
                              (p + WINDOW).alias("end")),
        lambda a: a.words)


def repeated_words(of: Column) -> Column:
    """Words within ``WINDOW``-word windows that occur more than once in the text."""
    hashes = F.transform(of, lambda w: F.xxhash64(w))
    windows = bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    counted = bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered_words(w)))
    return F.when(F.size(of) < WINDOW + 1, 0).otherwise(counted)


def measure(docs: DataFrame) -> DataFrame:
    """One row per document with the figures that the rules compare."""
    text = whole_text("text")
    full_lines = F.filter(F.split(text, "\n"), lambda line: strip_white_space(line) != "")
    by_words = bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    by_lines = bind(full_lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.select(
        "doc_id", by_words.alias("w"), by_lines.alias("l"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    ).select("doc_id", "w.*", "l.*", "n_symbols")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failures``, the bit mask of the rules it fails.

    A null or empty text has no words and fails ``few_words``.  Each row is judged by itself, so
    repeated rows, null IDs and further columns change nothing."""
    rules = _rules()
    bits = [F.when(rules[name], 1 << i).otherwise(0) for i, name in enumerate(RULE_NAMES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs).withColumn("failures", total.cast("long"))


def apply_policy(ledger: DataFrame, version: str, name: str = "kept") -> DataFrame:
    """Add whether a policy version keeps the document."""
    return ledger.withColumn(name, F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[version]))) == 0)


def ablation(ledger: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: the documents that fail it, and those that only it removes.

    The ledger is first counted by failure mask, so at most 2^rules rows meet the rules."""
    mask = rule_mask(POLICIES[version])
    counted = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULE_NAMES.index(r)).cast("long").alias("bit"))
                                for r in POLICIES[version]]))
    fails = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        counted.select("failed", "n", rules.alias("r")).groupBy("r.rule").agg(
            F.coalesce(F.sum(F.when(fails, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only_this_rule"))
    )
