"""Text quality scores learned from preference pairs (Bradley-Terry).

A document is described by a few figures of its whole text.  Labelled documents are dealt to groups, all
pairs of a good and a poor one in a group are compared, and weights are fitted so that the good one scores
higher: logistic loss on the difference of the two.  A quantile of all their scores then becomes the threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.runtime import cut_lineage, map_arrow, with_dense_index

# About as many labelled documents form a group, in which every good one is compared with every poor one.
GROUP_ROWS = 1_000
# The score given to the threshold quantile; documents below it are rejected.
THRESHOLD = 0.3

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"
FEATURES = (
    ["log_words", "upper", "digit", "white", "non_ascii", "marked_words", "word_length", "distinct_words",
     "distinct_pairs", "top_word", "repeated_lines"]
    + [f"byte_{b}" for b in _PUNCTUATION]
)


def describe(text: str | None) -> np.ndarray:
    """The features of one whole text; a null one counts as empty."""
    text = text or ""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(1, int(raw.sum()))
    words = text.split()
    n = max(1, len(words))
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    marks = int(raw[list(_PUNCTUATION)].sum())
    shares = np.sqrt(raw[list(_PUNCTUATION)] / n)
    letters = max(1, int(raw[65:91].sum() + raw[97:123].sum()))
    return np.concatenate([[
        np.log1p(len(words)), raw[65:91].sum() / letters, raw[48:58].sum() / size, (raw[32] + raw[9:14].sum()) / size,
        raw[128:].sum() / size, min(3.0, marks / n), min(5.0, np.log1p(len(text) / n)), len(counts) / n,
        len(set(zip(words, words[1:]))) / max(1, len(words) - 1), max(counts.values(), default=0) / n,
        1 - len(set(lines)) / max(1, len(lines)),
    ], shares])


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(t.as_py()) for t in batch.column("text")]
            values = np.asarray(rows, np.float32).reshape(-1)
            offsets = np.arange(0, len(values) + 1, len(FEATURES), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["doc_id", "features"])

    return docs.select("doc_id", "text").transform(map_arrow, run, "doc_id long, features array<float>")


@dataclass(frozen=True)
class Ranking:
    """A fitted ranking: linear weights on clipped standard scores, and the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, features: Column) -> Column:
        parts = F.zip_with(features, F.array(*[
            F.struct(F.lit(float(m)).alias("m"), F.lit(float(s)).alias("s"), F.lit(float(w)).alias("w"))
            for m, s, w in zip(self.mean, self.scale, self.weights)]),
            lambda x, p: F.greatest(F.lit(-5.0), F.least(F.lit(5.0), (x - p.m) / p.s)) * p.w)
        return F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)

    def score(self, features: Column) -> Column:
        """0 to 1, rising with the strength; the threshold quantile gets ``THRESHOLD``."""
        shift = float(np.log(THRESHOLD / (1 - THRESHOLD)) - self.threshold)
        return 1 / (1 + F.exp(-(self.strength(features) + shift)))


def group_labelled(found: DataFrame) -> DataFrame:
    """Labelled documents in groups that all hold good and poor ones: arrays of their ``quality`` and ``features``.

    Each document is in one group, or in several if its kind has fewer documents than there are groups."""
    groups, dealt = 1 + found.count() // GROUP_ROWS, []
    for kind in (0, 1):
        numbered, rows = with_dense_index(found.where(F.col("quality") == kind), ["doc_id", "features"])
        places = F.sequence(F.col("idx") % groups, F.lit(groups - 1).cast("long"), F.lit(max(1, rows)).cast("long"))
        dealt.append(numbered.select(F.explode(places).alias("group"), F.struct("doc_id", "quality", "features").alias("row")))
    rows = F.array_sort(F.collect_list("row"))
    return cut_lineage(dealt[0].union(dealt[1]).groupBy("group").agg(rows.alias("rows")).select(
        F.col("rows.quality").alias("quality"), F.flatten("rows.features").alias("features")))


def _add_up(groups: DataFrame, figures: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all groups of an array computed from a group's features and its good rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for quality, features in zip(batch.column("quality"), batch.column("features")):
                x = features.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, len(FEATURES))
                total = total + figures(x, quality.values.to_numpy(zero_copy_only=False) == 1)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["total"])

    found = groups.transform(map_arrow, run, "total array<double>").collect()
    return np.sum([r["total"] for r in found], axis=0) if found else np.zeros(2 + 2 * len(FEATURES))


def _compare(z: np.ndarray, good: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Sums over all pairs of a good and a poor row: their number, then slopes and curvature of the loss."""
    better, worse = z[good], z[~good]
    p = 1 / (1 + np.exp(np.clip(np.subtract.outer(better @ w, worse @ w), -30, 30)))
    q = p * (1 - p)
    mixed = better.T @ q @ worse
    curve = (better.T * q.sum(1)) @ better + (worse.T * q.sum(0)) @ worse - mixed - mixed.T
    return np.concatenate([[p.size], p.sum(1) @ better - p.sum(0) @ worse, curve.ravel()])


def learn_ranking(features: DataFrame, labels: DataFrame, ridge: float = 1e-3) -> Ranking:
    """Fit weights on preference pairs of all labelled documents.

    The threshold is the quantile of their scores that the share of poor ones names.  Without both
    kinds there is nothing to prefer: every weight is 0 and all score alike, above the threshold."""
    labelled = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    found, columns = cut_lineage(features.join(labelled, "doc_id")), len(FEATURES)
    sums = _add_up(found.select(F.array("quality").alias("quality"), "features"),
                   lambda x, good: np.concatenate([[len(x), good.sum()], x.sum(0), (x * x).sum(0)]))
    rows, good_rows = sums[:2]
    if good_rows in (0, rows):
        return Ranking(np.zeros(columns), np.ones(columns), np.zeros(columns), -1.0)
    mean = sums[2:2 + columns] / rows
    scale = np.sqrt(np.maximum(0, sums[2 + columns:] / rows - mean ** 2)) + 1e-6
    groups = group_labelled(found)
    w = np.zeros(columns)
    for _ in range(12):  # Newton steps on the logistic loss
        def slopes(x: np.ndarray, good: np.ndarray, w: np.ndarray = w) -> np.ndarray:
            return _compare(np.clip((x - mean) / scale, -5, 5), good, w)

        sums = _add_up(groups, slopes)
        pairs = max(1, sums[0])
        slope = ridge * w - sums[1:1 + columns] / pairs
        step = np.linalg.solve(sums[1 + columns:].reshape(columns, columns) / pairs + ridge * np.eye(columns), slope)
        w = w - step
        if np.abs(step).max() < 1e-4:
            break
    ranking = Ranking(mean, scale, w, 0.0)
    threshold = found.agg(F.percentile_approx(ranking.strength(F.col("features")), float(1 - good_rows / rows), 100_000))
    return Ranking(mean, scale, w, threshold.first()[0])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document, from a ranking learned
    on ``labels`` (``doc_id``, ``quality`` 1 or 0).  Null and empty texts are scored as texts
    without words; labels of no document and other values of ``quality`` are left out."""
    features = cut_lineage(text_features(docs))
    ranking = learn_ranking(features, labels)
    return features.select("doc_id", ranking.score(F.col("features")).alias("score"))
