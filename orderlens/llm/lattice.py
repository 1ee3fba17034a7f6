"""Document probabilities from a subword lattice.

Words are spelled in the pieces of an existing vocabulary.  Every way to spell a word counts: a
forward recursion over its characters adds up the probabilities of all segmentations.  No piece
crosses white space, so a document's probability is the product over its words and one end token.
The vocabulary file ranks its pieces but gives no probabilities, so those come from the training
texts: how often each piece is used there.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm.bpe import FragmentCache
from orderlens.runtime import cut_lineage, map_arrow

# Most frequent words whose counts every task holds; all others are looked up by a join.
COMMON_WORDS = 100_000
# Distinct words a task counts before it hands them on.
COUNTED_AT_ONCE = 300_000
# Words whose lattice score a Python worker keeps, about 200 bytes each.
REMEMBERED = 1_000_000
SMOOTHING = 0.1
_TINY, _LOG_TINY = 1e-200, -200.0


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, in UTF-8, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (UTF-8) and ``n`` over all texts, added up within each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return made

        for batch in batches:
            for text in batch.column("text"):
                counts.update(words_of(text.as_py()))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    return docs.select("text").transform(map_arrow, run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=2)
def _pieces(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def count_pieces(counts: DataFrame, path: str) -> dict[int, int]:
    """How often each vocabulary piece is used to spell the counted words: at most one entry per
    piece of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: Counter[int] = Counter()
        for batch in batches:
            words = [w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()]
            for ids, n in zip(_pieces(path).encode(words, num_threads=1), batch.column("n").to_pylist()):
                for i in ids:
                    used[i] += n
        yield pa.RecordBatch.from_arrays([pa.array(used.keys(), pa.int32()), pa.array(used.values(), pa.int64())],
                                         names=["piece", "n"])

    rows = counts.transform(map_arrow, run, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    return {r["piece"]: r["n"] for r in rows}


class Lattice:
    """Probabilities of vocabulary pieces, and of words over all their segmentations."""

    def __init__(self, path: str, used: dict[int, int], documents: int):
        vocabulary = _pieces(path)
        size = vocabulary.get_piece_size()
        total = sum(used.values()) + documents + SMOOTHING * size
        share = [(used.get(i, 0) + SMOOTHING) / total for i in range(size)]
        self.pieces = {vocabulary.id_to_piece(i): share[i] for i in range(size)
                       if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))}
        self.bytes = {int(vocabulary.id_to_piece(i)[1:-1], 16): share[i] for i in range(size) if vocabulary.is_byte(i)}
        self.longest = max(map(len, self.pieces))
        # The pieces letter by letter: each letter leads to the probability of the piece that ends
        # there (or 0) and to the letters that may follow.
        self.letters: dict[str, list] = {}
        for piece, p in self.pieces.items():
            node = self.letters
            for letter in piece[:-1]:
                node = node.setdefault(letter, [0.0, {}])[1]
            node.setdefault(piece[-1], [0.0, {}])[0] = p
        self.spelled: FragmentCache | None = None
        self.end = math.log10((documents + SMOOTHING) / total)

    def word(self, word: str) -> float:
        """The log10 probability of a word.  Long words keep their recursion in range by a scale."""
        text, letters = "▁" + word, self.letters
        size = len(text)
        reached, scale = [1.0] + [0.0] * size, 0.0
        for start, letter in enumerate(text):
            before = reached[start]
            if 0.0 < before < _TINY:
                last = min(size, start + self.longest) + 1
                reached[start:last] = [x / _TINY for x in reached[start:last]]
                before, scale = before / _TINY, scale + _LOG_TINY
            found, end = letters.get(letter), start + 1
            if not found or not found[0]:  # spelled by its bytes
                reached[end] += before * math.prod([self.bytes[b] for b in letter.encode("utf-8", "replace")])
            while found:
                p, following = found
                if p:
                    reached[end] += before * p
                if end == size:
                    break
                found = following.get(text[end])
                end += 1
        return math.log10(reached[-1]) + scale


def most_common(counts: DataFrame, words: int) -> DataFrame:
    """The rows of ``counts`` with the highest ``n``, at most ``words`` of them.  Equally frequent words
    come all or not at all.

    The bound on ``n`` comes from the number of words with each count.  There are few different counts,
    at most the square root of twice all words, so one task can add them up."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("_words"))
    so_far = F.sum("_words").over(Window.orderBy(F.desc("n")))
    least = sizes.withColumn("_so_far", so_far).where(F.col("_so_far") <= words).agg(F.min("n")).first()[0]
    return counts.where(F.col("n") >= least) if least is not None else counts.limit(0)


def score_texts(docs: DataFrame, training: Column, path: str, common: int = COMMON_WORDS) -> DataFrame:
    """Score every text with counts and probabilities learned from the rows where ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end token), ``n_known`` (those met in training),
    ``train_tokens``, ``base_score`` (a smoothed word-unigram model) and ``score`` (the lattice), both
    log10 probabilities.  A null or empty text is its end token alone; without training rows every
    token is unknown.  Each row is scored by itself, also when rows repeat or have no ``doc_id``."""
    spark = docs.sparkSession
    learned = docs.where(training)
    counts = cut_lineage(count_words(learned))
    documents = learned.count()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    train_tokens, distinct = totals["n"] + documents, totals["words"] + (documents > 0)
    log_total = math.log10(train_tokens + SMOOTHING * (distinct + 1))
    known = {bytes(r["word"]): math.log10(r["n"] + SMOOTHING) for r in most_common(counts, common).collect()}
    shared = spark.sparkContext.broadcast((known, Lattice(path, count_pieces(counts, path), documents)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, lattice = shared.value
        spelled = lattice.spelled = lattice.spelled or FragmentCache(  # kept for the worker's later tasks
            lambda words: [lattice.word(w.decode("utf-8", "replace")) for w in words], REMEMBERED)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                logs = list(map(known.get, words))
                rare = Counter([w for w, x in zip(words, logs) if x is None])
                rows.append((len(words), len(words) - rare.total(), sum(x for x in logs if x is not None),
                             sum(spelled.look_up(words)) + lattice.end, [*rare.items()]))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *names])

    names = ["n_words", "n_common", "common_score", "score", "rare"]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(),
             pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))]
    read = cut_lineage(docs.select("doc_id", "text").transform(
        map_arrow,
        run, "doc_id long, n_words long, n_common long, common_score double, score double, "
             "rare array<struct<word: binary, times: long>>").withColumn("row", F.monotonically_increasing_id()))
    rare = (
        read.select("row", F.inline("rare")).join(counts, "word", "left").groupBy("row")
        .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"),
             F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_score"))
    )
    end = math.log10(documents + SMOOTHING)
    return read.drop("rare").join(rare, "row", "left").select(
        "doc_id", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(documents > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + end
         - (F.col("n_words") + 1) * log_total).alias("base_score"),
        "score")
