"""Groups of near-duplicate documents, by a chosen-path similarity join.

A document is the set of its word shingles.  Independent trees sort documents by minwise shingles:
a node picks one or two hash functions, and each sends a document on to the child named by its
minimum.  Similar documents share a path in nearly every tree.  A node's documents are first
compared with one of them, which joins large groups of copies in as many comparisons as they have
members.  Documents that are still apart from the rest of their node are compared with all of it if
they are few, and the node branches further if they are many.  Full shingle sets decide every link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.expressions import bind
from orderlens.llm.words import Words, mix, word_pieces
from orderlens.runtime import cut_lineage, map_arrow

MINIMA = 40
TREES = 8
# Branchings before nodes are first compared, and in each further turn.
DEPTH = 3
# Documents apart from the rest of their node that are compared with all of it.
FEW_APART = 500
# Documents of the node's largest component that one task compares them with at a time.
BLOCK = 200

_draw = np.random.default_rng(2)
_FACTORS = _draw.integers(0, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(piece: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of every row, end to end, and where each row's begin.  A
    row of fewer than ``size`` words has one shingle of all of them, a row without words none."""
    words, first = piece.hashes, piece.first
    joined = words[:max(0, len(words) - size + 1)].copy()
    for k in range(1, size):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(joined)])
    rows = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            rows.append(np.unique(joined[a:b - size + 1]))
        else:
            short = words[a:a + 1].copy()
            for k in range(a + 1, b):
                short = mix(short * np.uint64(0x9E3779B97F4A7C15) + words[k:k + 1])
            rows.append(mix(short + np.uint64(1)) if b > a else words[:0])
    return np.concatenate([words[:0], *rows]), np.cumsum([0, *map(len, rows)])


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set and ``MINIMA`` minwise values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in word_pieces(batch.column("text")):
                values, first = shingle_sets(piece, size)
                n = np.diff(first)
                full = np.flatnonzero(n)
                minima = np.zeros((len(n), MINIMA), np.uint32)
                if len(full):
                    for k, factor in enumerate(_FACTORS):
                        minima[full, k] = np.minimum.reduceat(values * factor >> np.uint64(32), first[full])
                digests = [hashlib.blake2b(values[a:b], digest_size=16).digest() for a, b in zip(first[:-1], first[1:])]
                offsets = np.arange(0, minima.size + 1, MINIMA, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(piece.rows.start, len(n)), pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(minima.reshape(-1).view(np.int32)))],
                    names=["doc_id", "n_shingles", "digest", "minima"])

    return docs.select("doc_id", "text").transform(
        map_arrow,
        run, "doc_id long, n_shingles long, digest binary, minima array<int>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and its whole set of ``shingles``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in word_pieces(batch.column("text")):
                values, first = shingle_sets(piece, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(piece.rows.start, len(first) - 1),
                     pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))],
                    names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").transform(map_arrow, run, "doc_id long, shingles array<long>")


def _branch(rows: DataFrame, depth: int, minimum: Callable[[Column, int, int], Column]) -> DataFrame:
    """Send the documents of every node ``depth`` branchings down.  A document goes on to one child,
    and from every fourth node to a second.  The node alone picks the hash functions, so all its
    documents use the same ones; ``minimum(node, level, k)`` gives the k-th one's minimum."""
    for level in range(depth):
        node = F.col("node")
        child = lambda k: F.xxhash64(node, F.lit(k), minimum(node, level, k))
        children = F.when(F.pmod(F.xxhash64(node), F.lit(4)) == 0, F.array(child(0), child(1))).otherwise(F.array(child(0)))
        rows = rows.withColumn("node", F.explode(children))
    return rows


def _sketched_minimum(node: Column, level: int, k: int) -> Column:
    """One of the stored minima; each level has its own, so a path never uses one twice."""
    width = MINIMA // DEPTH
    return F.get("minima", (F.pmod(F.xxhash64(node, F.lit(k)), F.lit(width)) + level * width).cast("int"))


def _fresh_minimum(node: Column, level: int, k: int) -> Column:
    """The minimum of a hash function that only this node uses, over the full set."""
    return bind(F.xxhash64(node, F.lit(k)), lambda seed: F.array_min(F.transform("shingles", lambda s: F.xxhash64(seed, s))))


def _shared(rows: DataFrame) -> DataFrame:
    """(node, doc, n) of the nodes that hold several documents, with the node's size and its lead, a
    document picked at random.  Trees thus have different leads to compare a document with."""
    rows = rows.select("node", "doc", "n").distinct()
    nodes = rows.groupBy("node").agg(
        F.count(F.lit(1)).alias("size"), F.min_by("doc", F.xxhash64("doc", "node")).alias("lead")).where("size > 1")
    return rows.join(nodes, "node")


def _close(n: str, m: str, percent: int) -> Column:
    """Whether two set sizes allow the similarity."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets share at least ``percent`` of their union."""
    both = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    )
    shared = F.size(F.array_intersect("x", "y"))
    return both.select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("total")).where(
        100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def _compare_all(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the documents of different components in each of some small nodes.  Python reads one
    node at a time and returns a link only where it joins groups that no earlier link of the node
    has joined, so a node gives fewer links than it has documents."""
    def run(rows: pa.Table) -> pa.Table:
        docs = rows["doc"].to_pylist()
        shingles = [np.asarray(x.values) for x in rows["shingles"]]
        component = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
        sizes = np.array([len(x) for x in shingles])
        owner = np.repeat(np.arange(len(docs)), sizes)
        order = np.argsort(values := np.concatenate(shingles), kind="stable")
        values, owner = values[order], owner[order]
        found, joined = [], component.copy()
        largest = np.bincount(component).argmax()
        for i in np.flatnonzero(component != largest):  # one of them is in every pair to compare
            mine = shingles[i]
            held = mine[np.minimum(np.searchsorted(mine, values), len(mine) - 1)] == values
            common = np.bincount(owner[held], minlength=len(docs))
            close = 100 * common >= percent * (len(mine) + sizes - common)
            for group in np.unique(joined[close]):
                if group != joined[i]:
                    found.append((docs[i], docs[np.flatnonzero(close & (joined == group))[0]]))
                    joined[joined == group] = joined[i]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    sorted_sets = sets.select(F.col("doc_id").alias("doc"), F.sort_array("shingles").alias("shingles"))
    return nodes.select("node", "doc", "component").join(sorted_sets, "doc").groupBy("node").applyInArrow(
        run, "a long, b long")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Split nodes into blocks of about ``BLOCK`` documents of the node's largest component, each
    with all the node's other documents.  Documents of one component need no comparison."""
    blocks = F.ceil(F.col("main.members") / BLOCK).cast("int")
    own = F.array(F.pmod(F.xxhash64("doc"), blocks).cast("int"))
    every = F.sequence(F.lit(0), blocks - 1)
    block = F.explode(F.when(F.col("component") == F.col("main.component"), own).otherwise(every))
    return nodes.withColumn("block", block).select(F.xxhash64("node", "block").alias("node"), "doc", "component")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Two documents are linked if their sets of ``size``-word shingles share at least ``percent`` of
    their union; A-Z count as lower case.  Documents with equal sets are one from the start, so
    copies cost nothing further.  Null and empty texts have no shingles and are linked with nothing.
    Rows that share a ``doc_id`` come out once each.  Rows without one are grouped by equal sets
    only, and then belong to the smallest ``doc_id`` of that set, if any has one."""
    every = cut_lineage(sketches(docs, size))
    filled = every.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = cut_lineage(filled.groupBy("digest").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("minima").alias("minima")))

    trees = F.explode(F.array(*[F.lit(t).cast("long") for t in range(TREES)])).alias("node")
    nodes = cut_lineage(_shared(_branch(classes.select(trees, "doc", "n", "minima"), DEPTH, _sketched_minimum)))
    texts = nodes.select(F.col("doc").alias("doc_id")).distinct()
    sets = cut_lineage(full_sets(docs.join(texts, "doc_id", "left_semi"), size).dropDuplicates(["doc_id"]))
    sizes = classes.select(F.col("doc").alias("a"), F.col("n").alias("m"))
    links = None
    while True:
        # Every document against the lead of its node: large groups join in few comparisons.
        pairs = nodes.where(F.col("doc") != F.col("lead")).join(sizes, F.col("lead") == F.col("a")).where(
            _close("n", "m", percent)).select(F.least("a", "doc").alias("a"), F.greatest("a", "doc").alias("b")).distinct()
        found = similar_pairs(pairs, sets, percent)
        links = cut_lineage(found if links is None else links.unionByName(found))
        groups = cut_lineage(connected_components(links))

        # What the nodes still hold apart.  Of two documents, one was the lead.
        named = nodes.where("size > 2").join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
            "component", F.coalesce("component", "doc"))
        counts = named.groupBy("node", "component").agg(F.count(F.lit(1)).alias("members"))
        main = counts.groupBy("node").agg(
            F.max(F.struct("members", "component")).alias("main"), F.sum("members").alias("held")).where(
            F.col("held") > F.col("main.members"))
        named = cut_lineage(named.drop("size", "lead").join(main, "node"))
        others = F.col("held") - F.col("main.members")
        new = _compare_all(_blocks(named.where(others <= FEW_APART)), sets, percent)
        links = cut_lineage(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(new))
        large = named.where(others > FEW_APART).select("node", "doc", "n")
        if large.isEmpty():
            break
        held = large.join(sets.withColumnRenamed("doc_id", "doc"), "doc")
        nodes = cut_lineage(_shared(_branch(held, DEPTH, _fresh_minimum)))

    groups = connected_components(links)
    named = classes.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        "digest", F.coalesce("component", "doc").alias("component"))
    return every.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest
    ``doc_id``.  Documents without words and rows without a ``doc_id`` stay."""
    groups = near_duplicates(docs, size, percent)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
