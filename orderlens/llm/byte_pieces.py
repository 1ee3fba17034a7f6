"""Token ids of many texts at once, for byte-level tokenizers.

Such a tokenizer first divides a text into pieces, such as a word with the space before it, a number
or a row of marks, and encodes each piece by itself.  Most borders between pieces show in two
neighbouring characters, so they come from a few passes over the bytes of a whole Arrow column.
Pieces repeat: the tokenizer encodes only those not met before, and the ids of all texts are put
together from theirs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.bpe import load

# Bytes of text worked on at once; a longer text is worked on alone.
CHUNK_BYTES = 1 << 23
# Bytes of encoded pieces kept per Python worker, about a million pieces.
REMEMBERED_BYTES = 1 << 24

# What a byte says about its character.  UNSURE: perhaps a letter, a mark or white space.
UNSURE, LETTER, DIGIT, MARK, APOSTROPHE, SPACE, BREAK, NO_SPACE = range(8)
_KINDS = np.full(256, UNSURE, np.uint8)
for _byte in range(33, 127):
    _KINDS[_byte] = LETTER if chr(_byte).isalpha() else DIGIT if chr(_byte).isdigit() else MARK
_KINDS[ord("'")], _KINDS[ord(" ")], _KINDS[9:14] = APOSTROPHE, SPACE, BREAK
_KINDS[[0xE0, *range(0xE4, 0xF5)]] = NO_SPACE  # no white space begins with these bytes
# The characters of two bytes, by code point.
_TWO_BYTES = np.array([LETTER if unicodedata.category(chr(c))[0] == "L" else UNSURE for c in range(0x800)], np.uint8)

BETWEEN, BEFORE = 1, 2  # a border between two neighbours, and one before the first of them


def _borders() -> np.ndarray:
    """The borders that two neighbouring kinds of characters show, at ``8 * first + second``.

    The last white space before other text begins a piece; a space shares it with what follows.
    An apostrophe may belong to the letters after it, as in "don't"."""
    found = np.zeros((8, 8), np.uint8)
    visible = [LETTER, DIGIT, MARK, APOSTROPHE]
    found[SPACE, [*visible, NO_SPACE]] = BEFORE
    found[BREAK, [*visible, NO_SPACE]] = BEFORE | BETWEEN
    found[visible, SPACE] = found[visible, BREAK] = BETWEEN
    for first in (LETTER, DIGIT, MARK):
        found[first, [x for x in visible if x != first]] = BETWEEN
    found[MARK, APOSTROPHE] = 0
    return found.ravel()


class PieceEncoder:
    """Encodes texts with the tokenizer file ``path`` and remembers the pieces it met."""

    def __init__(self, path: str):
        self.tokenizer = load(path)
        rules = json.loads(self.tokenizer.to_str())
        before = rules["pre_tokenizer"] or {}
        known = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                 and not before["add_prefix_space"] and not rules["normalizer"])
        self.borders = _borders() if known else np.zeros(64, np.uint8)  # else every text is one piece
        self.added = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.pieces = pa.array([], pa.string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(sizes, sizes[row] + CHUNK_BYTES, side="right")) - 1)
            yield from self._encode_chunk(texts.slice(row, end - row), sizes[row:end + 1] - sizes[row])
            row = end

    def _encode_chunk(self, texts: pa.Array, bounds: np.ndarray) -> Iterator[np.ndarray]:
        _, offsets, data = texts.buffers()
        if not bounds[-1]:
            yield from [self.ids[:0]] * len(texts)
            return
        data = data.slice(int(np.frombuffer(offsets, np.int64)[texts.offset]), int(bounds[-1]))
        cuts = self._cuts(texts, bounds, np.frombuffer(data, np.uint8))
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), data).dictionary_encode()
        ids, ends = self._join(self._find(pieces.dictionary)[pieces.indices.to_numpy()])
        ends = ends[np.searchsorted(cuts, bounds)]
        self._forget(pieces.dictionary)
        for first, last in zip(ends[:-1].tolist(), ends[1:].tolist()):
            yield ids[first:last]

    def _cuts(self, texts: pa.Array, bounds: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Where pieces start in the bytes of some texts, and where the last one ends."""
        kinds = _KINDS[data]
        lead = np.flatnonzero((data >= 0xC2) & (data < 0xE0))
        kinds[lead] = kinds[lead + 1] = _TWO_BYTES[(data[lead] & 31).astype(np.int64) << 6 | data[lead + 1] & 63]
        borders = self.borders[kinds[:-1] << 3 | kinds[1:]]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        borders[inner - 1] = 0  # the neighbours stand in different texts
        if self.added:  # added tokens are found before a text is divided
            for row in np.flatnonzero(pc.match_substring_regex(texts, self.added).to_numpy(zero_copy_only=False)):
                borders[bounds[row]:bounds[row + 1]] = 0
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = borders & BETWEEN
        cut[:-2] |= borders >= BEFORE
        cut[bounds] = True
        return np.flatnonzero(cut)

    def _find(self, pieces: pa.Array) -> np.ndarray:
        """The place of each of some distinct pieces among those remembered; new ones are encoded."""
        at = pc.index_in(pieces, value_set=self.pieces).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        missing = at < 0
        if missing.any():
            at[missing] = len(self.pieces) + np.arange(missing.sum())
            new = pieces.filter(pa.array(missing))
            words = new.to_numpy(zero_copy_only=False).tolist()
            groups = [words[i:i + 100] for i in range(0, len(words), 100)]
            ids, counts = [self.ids], []
            for first in range(0, len(groups), 100):  # the library's results are large
                some = groups[first:first + 100]
                for group, made in zip(some, self.tokenizer.encode_batch(some, is_pretokenized=True, add_special_tokens=False)):
                    ids.append(np.array(made.ids, np.uint32))
                    counts.append(np.bincount(np.array(made.word_ids, np.int64), minlength=len(group)))
            self.pieces = pa.concat_arrays([self.pieces, new])
            self.ids = np.concatenate(ids)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])
        return at

    def _join(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of remembered pieces one after another, and where each piece ends, from 0 on."""
        starts = self.ends[at]
        ends = np.concatenate([[0], np.cumsum(self.ends[at + 1] - starts)])
        return self.ids[np.repeat(starts - ends[:-1], np.diff(ends)) + np.arange(ends[-1])], ends

    def _forget(self, latest: pa.Array) -> None:
        """Keep only the ``latest`` pieces when all of them take too much room."""
        if self.pieces.nbytes > REMEMBERED_BYTES:
            self.ids, self.ends = self._join(self._find(latest))
            self.pieces = latest
