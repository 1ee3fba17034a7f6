"""Finding benchmark items in texts, also when some of their words were edited.

A random walk (CGK) turns edit distance into Hamming distance: it reads a word, and moves on or
stays as a random function of that word and the step says.  Two windows that differ by few edits
soon read the same words at the same steps again.  So a few sampled steps serve as a hash key.  A
key is made at every word of every text and at every word of every item, with several walks;
a shared key proposes the item-sized window there, and its exact edit distance decides.

Short items have few walks that end inside them, so they also get a key for any four of five words in
a row.  If at most a fifth of an item's words were changed, added or removed, some five words in a
row have at most one of these edits, and that key is shared.

In scripts written without spaces, every character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import mix, word_pieces
from orderlens.runtime import map_arrow

WALKS = 3
STEPS = 10
SAMPLED = 4  # steps in a key
# Items of fewer words also get keys of four of five words in a row; longer ones have walks enough.
SHORT_WORDS = 20
_PICKS = [(0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)]
# Quotes or brackets around an item change its first and last word: of five words, these are left.
_MIDDLE = (0, 1, 2)
# Words an item needs at least: shorter ones occur by chance.
MIN_WORDS = 5
# Edits allowed, as a share of the item's characters.
MAX_EDITS = 0.2
# Items that tasks hold at once; more are searched in further passes.
ITEMS_AT_ONCE = 20_000
_FILTER_BITS = 22

_draw = np.random.default_rng(1)
_FACTORS = _draw.integers(0, 1 << 63, (WALKS, STEPS), np.uint64) * np.uint64(2) + np.uint64(1)
_SAMPLES = [sorted(_draw.choice(STEPS, SAMPLED, replace=False).tolist()) for _ in range(WALKS)]


def walk_keys(words: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a walk from every word: its key, the last word read and how many words the key holds."""
    at = np.arange(len(words))
    key, last, held = np.zeros(len(words), np.uint64), np.full(len(words), -1), np.zeros(len(words), np.int8)
    for step in range(_SAMPLES[walk][-1] + 1):
        word = words.take(at, mode="clip")
        if step in _SAMPLES[walk]:
            key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
            held += at != last
            last = at.copy()
        at += (word * _FACTORS[walk, step] >> np.uint64(63)).astype(np.int64)
    return mix(key), last, held


def picked_keys(words: np.ndarray, picks: tuple[int, ...]) -> np.ndarray:
    """For every word, a key of the words that many places after it."""
    at, key = np.arange(len(words)), np.zeros(len(words), np.uint64)
    for step in picks:
        key = (key ^ words.take(at + step, mode="clip")) * np.uint64(0x9E3779B97F4A7C15)
    return mix(key)


def count_words(text: str) -> int:
    return sum(len(p.hashes) for p in word_pieces(pa.array([text], pa.string()), split_unspaced=True))


def normal_form(text: str) -> str:
    return b" ".join(text.encode("utf-8", "replace").lower().split()).decode()


def best_match(item: str, text: str) -> tuple[int, int]:
    """The fewest edits (insert, delete, replace) that turn ``item`` into some part of ``text``, and
    where that part ends.  Bit-parallel: one integer holds a column of the edit-distance table."""
    m, masks = len(item), {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << m - 1
    up, down, edits = full, 0, m
    best = (m, 0)
    for j, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(across | up) & full, up & across
        edits += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~((same | down) | right_up) & full, right_up & (same | down)
        if edits < best[0]:
            best = (edits, j)
    return best


@dataclass
class KeyTable:
    """Keys, sorted, with the item and the word that each starts at."""

    keys: np.ndarray
    places: np.ndarray
    seen: np.ndarray  # which low bits occur, to pass over most words quickly

    @classmethod
    def build(cls, keys: np.ndarray, item: np.ndarray, offset: np.ndarray) -> KeyTable:
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[(keys & np.uint64(len(seen) - 1)).astype(np.int64)] = True
        return cls(keys[order], np.stack([item, offset], 1)[order], seen)

    def propose(self, made: np.ndarray) -> np.ndarray:
        """(item, first word) for every item key among those made at each word of a text."""
        at = np.flatnonzero(self.seen[(made & np.uint64(len(self.seen) - 1)).astype(np.int64)])
        first, last = np.searchsorted(self.keys, made[at]), np.searchsorted(self.keys, made[at], side="right")
        n = last - first
        entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.stack([self.places[entry, 0], np.repeat(at, n) - self.places[entry, 1]], 1)


@dataclass
class ItemIndex:
    """The keys of some benchmark items: a table for each walk, and one for the short items."""

    ids: list
    texts: list[str]
    lengths: np.ndarray
    walks: list[KeyTable]
    short: KeyTable

    @classmethod
    def build(cls, items: list[tuple]) -> ItemIndex:
        """From (id, text) pairs; items of fewer than ``MIN_WORDS`` words are left out."""
        items = [(i, normal_form(t)) for i, t in items if t]
        pieces = list(word_pieces(pa.array([t for _, t in items], pa.string()), split_unspaced=True))
        lengths = np.concatenate([np.zeros(0, np.int64), *(np.diff(p.first) for p in pieces)])
        words = np.concatenate([np.zeros(0, np.uint64), *(p.hashes for p in pieces)])
        long_enough = lengths >= MIN_WORDS
        words, items = words[np.repeat(long_enough, lengths)], [i for i, k in zip(items, long_enough) if k]
        lengths = lengths[long_enough]
        item = np.repeat(np.arange(len(items)), lengths)
        ends = np.cumsum(lengths)
        offset = np.arange(len(words)) - (ends - lengths)[item]
        walks = []
        for walk in range(WALKS):
            keys, last, held = walk_keys(words, walk)
            # A key of fewer words is too common to tell an item by.
            usable = (last < ends[item]) & (held >= 3)
            walks.append(KeyTable.build(keys[usable], item[usable], offset[usable]))
        of = lengths[item]
        usable = [(of < SHORT_WORDS) & (offset + picks[-1] < of) for picks in _PICKS] + [(of == 5) & (offset == 1)]
        keys = [picked_keys(words, picks)[u] for picks, u in zip([*_PICKS, _MIDDLE], usable)]
        short = KeyTable.build(np.concatenate(keys), *(np.concatenate([x[u] for u in usable]) for x in (item, offset)))
        return cls([i for i, _ in items], [t for _, t in items], lengths, walks, short)

    def propose(self, words: np.ndarray) -> np.ndarray:
        """(item, first word) of every window that shares a key with an item."""
        found = [table.propose(walk_keys(words, walk)[0]) for walk, table in enumerate(self.walks)]
        if len(self.short.keys):
            found += [self.short.propose(picked_keys(words, picks)) for picks in [*_PICKS, _MIDDLE]]
        return np.unique(np.concatenate(found), axis=0)


def search(texts: pa.Array, index: ItemIndex) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, edits, first word, words) of the best window for each item found in a row."""
    for piece in word_pieces(texts, split_unspaced=True):
        best: dict[tuple[int, int], tuple] = {}
        proposed = index.propose(piece.hashes) if len(piece.hashes) else np.zeros((0, 2), np.int64)
        previous = None
        for item, start in proposed.tolist():
            length = int(index.lengths[item])
            middle = min(max(start + length // 2, 0), len(piece.hashes) - 1)
            row = int(np.searchsorted(piece.first, middle, side="right")) - 1
            slack = length // 4 + 1
            if previous and previous[:2] == (item, row) and start - previous[2] <= slack // 2:
                continue  # the window before covers this one
            previous = (item, row, start)
            a = max(start - slack, int(piece.first[row]))
            b = min(start + length + slack, int(piece.first[row + 1]))
            if a >= b:
                continue
            window = normal_form(piece.data[piece.starts[a]:piece.ends[b - 1]].tobytes().decode("utf-8", "replace"))
            edits, end = best_match(index.texts[item], window)
            if edits <= MAX_EDITS * len(index.texts[item]):
                last = a + count_words(window[:end]) - 1
                made = (edits, max(a, last - length + 1) - int(piece.first[row]), length)
                best[row, item] = min(best.get((row, item), made), made)
        for (row, item), found in best.items():
            yield piece.rows.start + row, item, *found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds with at most ``MAX_EDITS`` edits:
    ``doc_id``, ``item_id``, ``edits``, ``item_chars``, ``first_word`` and ``n_words``.

    White space and the case of A-Z don't count.  Items without a text or with fewer than
    ``MIN_WORDS`` words (characters, in scripts written without spaces), and null or empty documents, match nothing.  Items may repeat; each is
    reported by its own ``item_id``.  Documents that hold no item have no row."""
    items = ((r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").orderBy("item_id", "text").toLocalIterator())
    schema = "doc_id long, item_id long, edits int, item_chars int, first_word int, n_words int"
    found = docs.sparkSession.createDataFrame([], schema)
    while block := list(islice(items, ITEMS_AT_ONCE)):
        found = found.unionByName(_search_block(docs, block, schema))
    return found


def _search_block(docs: DataFrame, block: list[tuple], schema: str) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex.build(block))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = index.value
        for batch in batches:
            ids = batch.column("doc_id")
            rows = [(ids[row].as_py(), held.ids[item], edits, len(held.texts[item]), first, n)
                    for row, item, edits, first, n in search(batch.column("text"), held)]
            names = ["doc_id", "item_id", "edits", "item_chars", "first_word", "n_words"]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 4)], names=names)

    return docs.select("doc_id", "text").transform(map_arrow, run, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item.  Documents without a ``doc_id`` that hold one
    cannot be told from others without one, so all of those go."""
    found = find_benchmark_items(docs, benchmark).select(F.col("doc_id").alias("_doc")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_doc"]), "left_anti")
