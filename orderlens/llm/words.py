"""Hashes of all words of many texts at once.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.  The texts of an
Arrow batch lie in one buffer, so the word bounds and a 64-bit hash of every word come from a
few passes over its bytes instead of a loop over words.  On request, every character of a script
that is written without spaces is a word of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; a longer text is one piece of its own.
PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32
# Thai to Burmese, Khmer, Tai and Javanese letters, Chinese and Japanese characters and their punctuation.
_UNSPACED = np.zeros(1 << 18, bool)
for _first, _last in ((0xE00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x2E80, 0xA4CF),
                      (0xA980, 0xA9DF), (0xF900, 0xFAFF), (0xFE30, 0xFE4F), (0xFF00, 0xFFEF), (0x20000, 0x3FFFF)):
    _UNSPACED[_first:_last + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(0, n - 1), base, np.uint64)]), dtype=np.uint64)


_POWERS = {b: _powers(b, PIECE_BYTES) for b in (_BASE, _INVERSE)}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    return _POWERS[base][:n] if n <= PIECE_BYTES else _powers(base, n)


@dataclass
class Words:
    """The words of some rows: hash, bounds in ``data``, and for each row its first word's index."""

    rows: slice
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than rows
    data: np.ndarray


def word_pieces(texts: pa.Array, split_unspaced: bool = False) -> Iterator[Words]:
    """The words of a column of texts, in pieces of whole rows.  A null text has no words.  With
    ``split_unspaced``, each character of a script written without spaces is a word."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1)
        yield _words(slice(row, end), whole[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], split_unspaced)
        row = end


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the characters of scripts without spaces start and end in UTF-8 bytes."""
    at = np.flatnonzero(data >= 0xE0)  # characters of three and four bytes
    lead, *rest = (data.take(at + i, mode="clip").astype(np.int64) & 63 for i in range(4))
    long = data[at] >= 0xF0
    code = (lead & 15) << 12 | rest[0] << 6 | rest[1]
    code = np.where(long, (lead & 7) << 18 | rest[0] << 12 | rest[1] << 6 | rest[2], code)
    alone = _UNSPACED.take(code, mode="clip") & (code < len(_UNSPACED))
    return at[alone], np.minimum(at + 3 + long, len(data))[alone]


def _words(rows: slice, data: np.ndarray, offsets: np.ndarray, split_unspaced: bool) -> Words:
    inside = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)  # a text's end also ends its last word
    edge[offsets] = True
    if split_unspaced:
        for bounds in _unspaced(data):
            edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LOWER[data] * _power_table(_BASE, len(data)), dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])
    return Words(rows, hashes, starts, ends, np.searchsorted(starts, offsets), data)
