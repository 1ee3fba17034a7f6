"""Plain per-text versions of what the corpus operators compute, and the rows they are tested on."""

from __future__ import annotations

import os
import re
from collections import Counter

import duckdb

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, word string"

# Rows made up for the tests: missing, empty and odd texts, ties, repeated rows and clashing names.
ODD_ROWS = [
    (1, None, "en", "x"), (2, "", "en", None), (3, " \t\n ", None, "x"), (4, "one", "en", "x"),
    (5, "A line that repeats\nand one that does not\na LINE that repeats \n", "en", "x"),
    (6, "\ta line that repeats\nshort\nshort", "en", "x"), (7, "short\nÉcole des lignes égales", "fr", "x"),
    (8, "école des lignes égales\nÉCOLE des lignes égales", "fr", "x"), (9, "x" * 50_000, "en", "x"),
    (10, "the cat sat on the mat and " * 200, "en", "x"), (11, "the cat sat on the mat and " * 200, "en", "x"),
    (12, "\x1cfield\x1fone two　three  four\n\n five", "en", "x"),
    (13, "it's <|endoftext|> we'lĺ été 日本 \U0001f600 #a *b $c %d", "en", "x"),
]


def odd_documents(spark, repeated: bool = False):
    rows = ODD_ROWS + ([ODD_ROWS[4], ODD_ROWS[4], (None, "one", "en", "x"), (None, None, None, None)] if repeated else [])
    return spark.createDataFrame(rows, SCHEMA)


def stored_texts(name: str = "sf0.001") -> dict[int, str]:
    path = os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet")
    return dict(duckdb.sql(f"SELECT doc_id, text FROM '{path}'").fetchall())


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    w = [lower_ascii(x) for x in words(text)]
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    """The smallest document each one reaches by similar pairs, from comparing all that share a shingle."""
    sets = {d: shingles(t, size) for d, t in texts.items()}
    holders: dict[tuple, list[int]] = {}
    low = {d: d for d in texts}

    def root(d: int) -> int:
        while low[d] != d:
            d = low[d]
        return d

    for d in sorted(texts):
        shared = Counter(e for s in sets[d] for e in holders.get(s, ()))
        for e, n in shared.items():
            if 100 * n >= percent * (len(sets[d]) + len(sets[e]) - n):
                a, b = sorted((root(d), root(e)))
                low[b] = a
        for s in sets[d]:
            holders.setdefault(s, []).append(d)
    return {d: root(d) for d in texts}


def drop_lines(texts: dict[int, str | None], min_chars: int = 10) -> dict[int, tuple[int, int, str]]:
    keys = {d: [lower_ascii(x.strip(" \t\n\v\f\r")) for x in (t or "").split("\n")] for d, t in texts.items()}
    first: dict[str, int] = {}
    for d in sorted(texts):
        for k in keys[d]:
            first.setdefault(k, d)
    out = {}
    for d, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x, k in zip(lines, keys[d]) if len(k) < min_chars or first[k] == d]
        out[d] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def rule_figures(text: str | None) -> tuple[int, int, int, int, int]:
    w = words(text)
    lines = [x for x in (text or "").split("\n") if words(x)]
    windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    covered = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(5)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
