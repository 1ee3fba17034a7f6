"""Stretches of words that repeat with a fixed period, such as a phrase said over and over.

Short periods are found by comparing the words with themselves, shifted by each of them.  Longer
ones are found scale by scale.  A scale hashes every stretch as long as its longest period and keeps
the smallest hash of each window.  Within a repeating stretch the windows repeat too, so the same
hash is kept again exactly one period later.  Such pairs are seeds, which are extended word by word
in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlens.llm.words import mix
from orderlens.runtime import map_arrow

# A run holds this many periods and this many words at least.
PERIODS = 3
WORDS = 24
# Longest period found by shifting alone.
SHIFTS = 16
# Words worked on at once; a longer text is one piece of its own.
PIECE_WORDS = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

Run = tuple[int, int, int]  # start, length, period


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts end to end, and how many each text has.  A null text has none."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    words = split.flatten()
    blank = pc.equal(words, "")  # the only word of a text without words
    if pc.any(blank).as_py():
        counts[counts == 1] -= blank.to_numpy(zero_copy_only=False)[(np.cumsum(counts) - counts)[counts == 1]]
        words = words.filter(pc.invert(blank))
    return words, counts


def shifted_runs(seq: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """(start, length) of every longest stretch of ``seq`` that keeps ``period``."""
    same = np.zeros(max(0, len(seq) - period) + 2, bool)
    same[1:-1] = seq[:-period] == seq[period:]
    bounds = np.flatnonzero(same[1:] != same[:-1])
    starts, lengths = bounds[::2], bounds[1::2] - bounds[::2] + period
    long = lengths >= max(WORDS, PERIODS * period)
    return zip(starts[long].tolist(), lengths[long].tolist())


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(to_come[:n], so_far[width - 1:width - 1 + n])


def prefix_sums(seq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the words before each place, weighted by powers of a base, and what undoes the
    weights: together they give the hash of any stretch."""
    powers = np.cumprod(np.full(len(seq), _BASE), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(seq.astype(np.uint64)) * powers, dtype=np.uint64)])
    return sums, np.cumprod(np.full(len(sums), _INVERSE), dtype=np.uint64)


def seeds(sums: np.ndarray, inverse: np.ndarray, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in every run with a period from ``shortest`` to ``longest`` (at most half as long
    again), each with the distance to the next place that holds the same words."""
    width = 2 * shortest + 1 - longest  # a first window and its repeat fit into three periods
    hashes = mix((sums[longest:] - sums[:-longest]) * inverse[:-longest])
    # The place, in the low bits, tells windows with the same smallest hash apart.
    low = np.uint64((1 << len(sums).bit_length()) - 1)
    kept = window_minima(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), width) & low
    kept = kept[np.concatenate([[True], kept[1:] != kept[:-1]])].astype(np.int64)
    order = kept[np.argsort(hashes[kept], kind="stable")]
    distance = np.diff(order)
    found = (hashes[order[1:]] == hashes[order[:-1]]) & (distance >= shortest) & (distance <= longest)
    return order[:-1][found], distance[found]


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches have in common from their starts on."""
    done, step = 0, 64
    while done < min(len(a), len(b)):
        x, y = a[done:done + step], b[done:done + step]
        differ = x[:len(y)] != y[:len(x)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), 2 * step
    return done


def find_runs(seq: np.ndarray, longest_text: int) -> list[Run]:
    """Every run of a sequence that holds texts of at most ``longest_text`` words, by start and period.

    A run is a longest stretch that repeats with its smallest period and holds ``PERIODS`` of it and
    ``WORDS`` words at least."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(SHIFTS, longest_text // PERIODS) + 1):
        for stretch in shifted_runs(seq, period):
            found.setdefault(stretch, period)  # a multiple of the period gives the same stretch
    shortest, sums = SHIFTS + 1, prefix_sums(seq)
    while PERIODS * shortest <= longest_text:
        longest = 3 * shortest // 2
        places, periods = seeds(*sums, shortest, longest)
        ends: dict[int, int] = {}
        for i in np.lexsort((places, periods)).tolist():
            place, period = int(places[i]), int(periods[i])
            if place < ends.get(period, 0):
                continue  # in the stretch found last
            start = place - _agreement(seq[:place][::-1], seq[:place + period][::-1])
            ends[period] = place + _agreement(seq[place:], seq[place + period:])
            length = ends[period] + period - start
            if length >= max(WORDS, PERIODS * period):
                found[start, length] = min(period, found.get((start, length), period))
        shortest = longest + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def runs_by_text(words: pa.Array, counts: np.ndarray) -> list[list[Run]]:
    """The runs of every text, from all words end to end.  Starts count from the text's first word.

    Texts of similar length are searched together, so only long ones are searched for long periods."""
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    made: list[list[Run]] = [[] for _ in counts]
    order = np.argsort(counts, kind="stable")
    begins, ends = (np.cumsum(counts) - counts)[order], np.cumsum(counts[order])
    first = int(np.searchsorted(counts[order], WORDS))
    while first < len(order):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + PIECE_WORDS, side="right")))
        sizes = counts[order[first:last]]
        # A number of its own ends each text, so no run crosses from one text to the next.
        starts = np.cumsum(sizes + 1) - sizes - 1
        seq = np.repeat(begins[first:last] - starts, sizes + 1) + np.arange(starts[-1] + sizes[-1] + 1)
        seq = ids.take(seq, mode="clip")
        seq[starts + sizes] = -1 - np.arange(len(sizes))
        for start, length, period in find_runs(seq, int(sizes[-1])):
            text = int(np.searchsorted(starts, start, side="right")) - 1
            made[order[first + text]].append((start - int(starts[text]), length, period))
        first = last
    return made


def collapse_runs(docs: DataFrame) -> DataFrame:
    """For each document its ``runs`` (word number, length and period, by start and period) and its
    ``collapsed`` text: words joined by one space, without those that a run repeats.

    Words are split at ASCII white space and compared exactly.  Overlapping runs are all reported;
    a word goes if any run holds it after that run's first period.  A null, empty or blank text has no
    runs and an empty collapsed text.  Rows that share a ``doc_id`` come out once each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = split_words(batch.column("text"))
            found = runs_by_text(words, counts)
            ends = np.cumsum(counts)
            kept = np.ones(len(words), bool)
            for end, n, runs in zip(ends.tolist(), counts.tolist(), found):
                for start, length, period in runs:
                    kept[end - n + start + period:end - n + start + length] = False
            left = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _RUNS), texts],
                                             names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").transform(
        map_arrow, run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
