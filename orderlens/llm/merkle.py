"""A Merkle tree over the rows of a table, which shows whether a row is still the one it was.

Rows are grouped, and each group has a tree of its own; the trees' roots, in the groups' order, are
the leaves of one more tree.  A node is the SHA-256 of up to ``FAN_OUT`` nodes below it.  Only every
third level is stored, in blocks of the nodes that share their next stored node.  A proof needs the
levels between as well: the task that reads a block makes them again, takes what it needs, and
forgets them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.combine import positions
from orderlens.runtime import cut_lineage, map_arrow

FAN_OUT = 8
# Levels from one stored level to the next, and the nodes that share a stored node there.
LEVELS = 3
BLOCK = FAN_OUT ** LEVELS

# For each level from a node up: the digests to its left and to its right under the same parent.
Path = list[tuple[str, str]]


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values, each with its length before it, so that no two rows look alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(nodes: list[str], in_tree: int) -> list[list[str]]:
    """A block's nodes and the levels above them up to the next stored one.  The last level is one
    node.  ``in_tree`` nodes stand on the block's level, and a level of one node ends the tree."""
    levels = [nodes]
    while in_tree > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])
        in_tree = -(-in_tree // FAN_OUT)
    return levels


def path_within(levels: list[list[str]], place: int) -> Path:
    """The neighbours of a block's node and of the nodes above it, up to the next stored one."""
    path = []
    for level in levels[:-1]:
        first = place - place % FAN_OUT
        path.append(("".join(level[first:place]), "".join(level[place + 1:first + FAN_OUT])))
        place //= FAN_OUT
    return path


def fold(node: str, path: Path) -> str:
    """The root that a node leads to."""
    for left, right in path:
        node = digest(left + node + right)
    return node


@dataclass
class Forest:
    """The stored levels of some trees, from the leaves up, and each tree's root."""

    levels: list[DataFrame]  # tree, in_tree, block, nodes
    roots: DataFrame  # tree, digest


def _grow(leaves: DataFrame, order: list[Column], carried: Sequence[str] = ()) -> Forest:
    """Trees over ``leaves`` (``tree``, ``digest`` and the ``carried`` columns), each in ``order``."""
    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                in_tree, nodes = row["in_tree"].as_py(), row["nodes"].values.field("digest").to_pylist()
                made.append((row["tree"].as_py(), -(-in_tree // BLOCK), row["block"].as_py(),
                             levels_above(nodes, in_tree)[-1][0]))
            columns = zip(*made) if made else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [pa.string(), pa.int64(), pa.int64(), pa.string()])],
                names=["tree", "in_tree", "place", "digest"])

    numbered = positions(leaves, [F.col("tree"), *order])
    trees = cut_lineage(numbered.groupBy("tree").agg(F.min("position").alias("_first"), F.count("*").alias("in_tree")))
    nodes = numbered.join(trees, "tree").withColumn("place", F.col("position") - F.col("_first"))
    levels = []
    while True:
        levels.append(cut_lineage(nodes.groupBy("tree", "in_tree", F.expr(f"place div {BLOCK}").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", *carried))).alias("nodes"))))
        nodes = levels[-1].transform(map_arrow, climb, "tree string, in_tree long, place long, digest string")
        if levels[-1].where(F.col("in_tree") > BLOCK).isEmpty():
            return Forest(levels, cut_lineage(nodes.select("tree", "digest")))
        carried = ()


def _descend(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """What is known of each stored node: its ``path`` to the root, ``subroot`` and ``root``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = levels_above([n["digest"] for n in row["nodes"]], row["in_tree"])
                upper = [(p["left"], p["right"]) for p in row["path"]]
                n = len(row["nodes"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * n), pa.array([x["place"] for x in row["nodes"]], pa.int64()),
                     pa.array([path_within(levels, i) + upper for i in range(n)], _PATH),
                     pa.array([row["subroot"]] * n, pa.string()), pa.array([row["root"]] * n, pa.string())],
                    names=["tree", "block", "path", "subroot", "root"])

    return blocks.join(above, ["tree", "block"]).transform(map_arrow, run, _ABOVE)


_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_ABOVE = "tree string, block long, path array<struct<left:string,right:string>>, subroot string, root string"


@dataclass
class Manifest:
    """The trees of all groups, and the tree over their roots."""

    rows: Forest
    groups: Forest


def build_manifest(rows: DataFrame) -> Manifest:
    """Trees over ``rows`` (``doc_id``, ``group``, ``digest`` and ``claimed``), one for each group.

    A tree's leaves ascend by ``doc_id``, null first; rows that share one follow by digest.  Groups
    ascend as bytes, null first.  ``claimed`` is a digest to check later in the row's place, or null."""
    leaves = cut_lineage(rows.select(  # so that the rows themselves are read once
        F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("tree"), "doc_id", "digest", "claimed"))
    below = _grow(leaves, [F.col("doc_id"), F.col("digest"), F.col("claimed")], ["doc_id", "claimed"])
    tops = below.roots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    return Manifest(below, _grow(tops, [F.col("of")], ["of"]))


def check_rows(manifest: Manifest, paths: bool = False) -> DataFrame:
    """Every row's proof, and the root that its claimed digest leads to along it.

    Returns ``doc_id``, ``leaf``, ``subroot`` (its group's root), ``root``, ``proof_sha256`` (of all
    neighbours from the leaf up), ``folded_root`` and ``verified``; with ``paths`` also the ``path``
    itself.  Rows that share a ``doc_id`` come out once each; an empty table has no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = levels_above([n["digest"] for n in row["nodes"]], row["in_tree"])
                upper = [(p["left"], p["right"]) for p in row["path"]]
                made = []
                for i, node in enumerate(row["nodes"]):
                    path = path_within(levels, i) + upper
                    folded = fold(node["claimed"] or node["digest"], path)
                    made.append((node["doc_id"], node["digest"], row["subroot"], row["root"],
                                 digest("".join([left + right for left, right in path])), folded,
                                 folded == row["root"]) + ((path,) if paths else ()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names=names)

    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", *(["path"] if paths else [])]
    kinds = [pa.int64(), *[pa.string()] * 5, pa.bool_(), _PATH]
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, " \
             "verified boolean" + (", path array<struct<left:string,right:string>>" if paths else "")

    no_path = F.array().cast("array<struct<left:string,right:string>>")
    known = manifest.groups.roots.select("tree", F.lit(0).cast("long").alias("block"), no_path.alias("path"),
                                         F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for blocks in reversed(manifest.groups.levels):
        known = _descend(blocks, known)
    # The leaves of the upper tree are the roots of the lower ones.
    of = manifest.groups.levels[0].select(F.explode("nodes").alias("n")).select(
        F.col("n.place").alias("block"), F.col("n.of").alias("of"), F.col("n.digest").alias("top"))
    known = known.join(of, "block").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("top").alias("subroot"), "root")
    for blocks in reversed(manifest.rows.levels[1:]):
        known = _descend(blocks, known)
    return manifest.rows.levels[0].join(known, ["tree", "block"]).transform(map_arrow, run, schema)
