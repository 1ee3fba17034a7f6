"""The manifest against trees built in plain Python, over groups of one row up to several blocks."""

from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from orderlens.llm import merkle

SCHEMA = "doc_id long, lang string, text string, digest string, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def value(x):
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


def climb(nodes):
    """A tree's root, and for each leaf the digests beside its path."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i - i % 8:i - i % 8 + 8]
            proofs[leaf] += run[:i % 8] + run[i % 8 + 1:]
        at = [i // 8 for i in at]
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows, values=lambda r: r[:3]):
    """{doc_id: (leaf, subroot, root, proof digest)} for distinct rows without equal doc_ids."""
    rows = sorted(rows, key=lambda r: ((r[1] or "").encode(), r[1] is not None, r[0]))
    trees = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    leaves = [[h(*map(value, values(r))) for r in tree] for tree in trees]
    tops = [climb(tree) for tree in leaves]
    root, above = climb([top for top, _ in tops])
    return {r[0]: (leaf, top, root, h(*proof, *upper)) for tree, found, (top, proofs), upper in zip(trees, leaves, tops, above)
            for r, leaf, proof in zip(tree, found, proofs)}


def table(spark, rows):
    """Rows with columns named like the operator's own."""
    return spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)


def checked(docs, received="text", **options):
    rows = docs.select("doc_id", F.col("lang").alias("group"), merkle.row_digest(["doc_id", "lang", "text"]).alias("digest"),
                       merkle.row_digest(["doc_id", "lang", received]).alias("claimed"))
    return merkle.check_rows(merkle.build_manifest(rows), **options).collect()


def test_trees_of_every_size(spark):
    sizes = {None: 1, "": 2, "de": 8, "en": 5000, "fr": 513, "é": 65}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i * 7919 % 100_003 - 50, lang, None if i % 5 == 0 else f"text {i} é" * (i % 3)) for i, lang in enumerate(langs)]
    found = checked(table(spark, rows), F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found} == expected(rows)
    assert len(found) == len(rows)
    texts = {r[0]: r[2] for r in rows}
    for r in found:
        changed = r["doc_id"] % 2 == 0 and bool(texts[r["doc_id"]])
        assert r["verified"] == (not changed) == (r["folded_root"] == r["root"])


def test_paths_lead_to_the_root(spark):
    rows = [(i, "a" if i % 3 else "b", str(i)) for i in range(700)]
    for r in checked(table(spark, rows), paths=True):
        assert merkle.fold(r["leaf"], [tuple(p) for p in r["path"]]) == r["root"]


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (None, "en", "a"), (None, None, None)]
    found = checked(table(spark, rows))
    assert len(found) == 5 and all(r["verified"] for r in found)
    assert len({r["root"] for r in found}) == 1


def test_one_row_and_none(spark):
    (only,) = checked(table(spark, [(1, "en", "a")]))
    assert only["leaf"] == only["subroot"] == only["root"] and only["proof_sha256"] == h()
    assert checked(table(spark, [])) == []
