"""Counting a tokenizer's tokens by a finite-state machine, without encoding the texts.

The machine reads a text character by character, and each transition says how many tokens it makes
certain.  A state holds what the rest of a word still depends on: the letters that some longer token
could begin with, and the last token before each of them.  States and transitions are made when a
text first needs them.

A text is cut into chunks of equal length, which take their steps together.  White space leads every
state to the same one, so what a chunk does behind its first white space is known at once.  A pass
over the chunks in order then hands each one's last state to the next, and the chunks' beginnings
take their steps from there.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlens.llm.bpe import byte_symbols, load
from orderlens.runtime import map_arrow

# How the supported tokenizers split a text into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
CHUNK = 512
# Characters that take their steps together at most, and texts joined up to that length.
TOGETHER = 1 << 21
# Columns of the transition table.  Further characters are looked up one by one.
COLUMNS = 128
# The machine starts anew when it has more states, so its table takes 256 MB at most.
MOST_STATES = 1 << 19
START, UNKNOWN = 0, 1  # UNKNOWN: somewhere in a word that began in an earlier chunk

# A word's letters that a longer token could begin with, and for each place before, between and
# after them the last token there and the tokens up to there (None: no token could begin there).
Word = tuple[str, tuple]
NO_WORD: Word = ("", (("", 0),))


class Merges:
    """What a vocabulary of merged byte pairs says about where tokens end."""

    def __init__(self, model: dict):
        self.end = model["end_of_word_suffix"]
        self.rank = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self.parts = {a + b: (a, b) for a, b in self.rank}
        if len(self.parts) < len(self.rank):
            raise ValueError("several merges make the same token")
        self.tokens = set(model["vocab"])
        self.open = {""}  # what a longer token, or one that ends a word, begins with
        for token in self.tokens:
            body = token.removesuffix(self.end) if len(token) > len(self.end) else token
            self.open.update(body[:i] for i in range(1, len(body) + (body != token)))
        self.known: dict[tuple[str, str], bool] = {}
        self.same: dict[tuple[str, int], tuple[str, int]] = {}  # one copy of each, as states share many

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether two tokens side by side are what their letters are encoded to.  Undoes the merges
        next to the boundary, the last one first; an earlier merge across it would have come before."""
        found = self.known.get((a, b))
        if found is None:
            x, y, before = a, b, len(self.rank)
            while (found := self.rank.get((x, y), before) >= before) and (x in self.parts or y in self.parts):
                left, right = self.rank.get(self.parts.get(x), -1), self.rank.get(self.parts.get(y), -1)
                if left > right:
                    x, before = self.parts[x][1], left
                else:  # of equal merges, the one further left comes first
                    y, before = self.parts[y][0], right + 0.5
            self.known[a, b] = found
        return found

    def read(self, word: Word, letter: str) -> tuple[Word, int]:
        """The word after one more byte, and the tokens that are certain now."""
        letters, last = word[0] + letter, word[1]
        for i, before in enumerate(last):
            token = letters[i:]
            if before and token in self.tokens and (not before[0] or self.stay_apart(before[0], token)):
                break
        last += ((token, before[1] + 1),)
        while letters not in self.open:
            letters, last = letters[1:], last[1:]
        last = [x if letters[i:] in self.open else None for i, x in enumerate(last)]
        certain = min([x[1] for x in last if x])
        last = [x and (x[0], x[1] - certain) for x in last]
        return (letters, tuple([x and self.same.setdefault(x, x) for x in last])), certain

    def finish(self, word: Word) -> int:
        """The tokens still to come when the word ends here."""
        letters, last = word
        return next((before[1] + 1 for i, before in enumerate(last[:-1]) if before
                     and (token := letters[i:] + self.end) in self.tokens
                     and (not before[0] or self.stay_apart(before[0], token))), 0)


class TokenCounter:
    """The machine for a tokenizer file whose words end in a suffix and are split by ``PATTERN``."""

    def __init__(self, path: str):
        self.tokenizer = load(path)
        made = json.loads(self.tokenizer.to_str())
        if PATTERN not in json.dumps(made["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\") \
                or not made["model"]["end_of_word_suffix"]:
            raise ValueError(f"{path} splits or ends words in another way")
        self.merges = Merges(made["model"])
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.symbols = {b: c for c, b in byte_symbols().items()}
        self.characters: dict[str, list[tuple[str, str]]] = {}
        self.reset()

    def reset(self) -> None:
        # A state: what the word consists of, a beginning that may turn out a contraction, the word.
        self.states = [("", "", NO_WORD), ("?", "", NO_WORD)]
        self.numbers = {s: i for i, s in enumerate(self.states)}
        self.rare: dict[tuple[int, int], int] = {}  # transitions by characters without a column
        self.columns = np.zeros(0x110000, np.uint8)
        self.used = 1
        self.table = np.full((1 << 12) * COLUMNS, -1, np.int32)

    def character(self, c: str) -> list[tuple[str, str]]:
        """What the tokenizer makes of a character: normal form and kind of each one it turns into."""
        if c not in self.characters:
            pieces = lambda text: len(self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
            kind = lambda x: ("space" if not pieces(x) else "letter" if pieces("a" + x) == 1
                              else "digit" if pieces(x + x) == 2 else "other")
            self.characters[c] = [(x, kind(x)) for x in self.tokenizer.normalizer.normalize_str(c)]
        return self.characters[c]

    def _read(self, word: Word, text: str) -> tuple[Word, int]:
        n = 0
        for byte in text.encode():
            word, certain = self.merges.read(word, self.symbols[byte])
            n += certain
        return word, n

    def _whole(self, text: str) -> int:
        word, n = self._read(NO_WORD, text)
        return n + self.merges.finish(word)

    def step(self, state: tuple, c: str, kind: str) -> tuple[tuple, int]:
        """The state after a character in normal form, and the tokens that are certain now."""
        of, beginning, word = state
        n = 0
        if of == "?":
            return self.states[START if kind == "space" else UNKNOWN], 0
        if beginning:
            if beginning + c in CONTRACTIONS:
                return self.states[START], self._whole(beginning + c)
            if any(x.startswith(beginning + c) for x in CONTRACTIONS):
                return ("", beginning + c, NO_WORD), 0
            of, (word, n) = "other", self._read(NO_WORD, "'")
            if beginning != "'":  # the apostrophe stands alone, and a word begins behind it
                n += self.merges.finish(word)
                of, (word, more) = "letter", self._read(NO_WORD, beginning[1:])
                n += more
        if kind != of:
            n += self.merges.finish(word)
            word = NO_WORD
            if kind == "space":
                return self.states[START], n
            if kind == "digit":
                return self.states[START], n + self._whole(c)
            if c == "'":
                return ("", c, NO_WORD), n
        word, more = self._read(word, c)
        return (kind, "", word), n + more

    def transition(self, state: int, code: int) -> int:
        """The next state's number and, in the low byte, the tokens that are certain now."""
        column = int(self.columns[code])
        found = int(self.table[state * COLUMNS + column]) if column else self.rare.get((state, code), -1)
        if found < 0:
            at, n = self.states[state], 0
            for c, kind in self.character(chr(code)):
                at, certain = self.step(at, c, kind)
                n += certain
            number = self.numbers.setdefault(at, len(self.states))
            if number == len(self.states):
                self.states.append(at)
                if len(self.states) * COLUMNS > len(self.table):
                    self.table = np.concatenate([self.table, np.full(len(self.table), -1, np.int32)])
            found = number << 8 | n
            if column:
                self.table[state * COLUMNS + column] = found
            else:
                self.rare[state, code] = found
        return found

    def _follow(self, states: np.ndarray, codes: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """One step of many chunks."""
        found = self.table.take(states * COLUMNS + columns)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            found[missing] = [self.transition(s, c) for s, c in zip(states[missing].tolist(), codes[missing].tolist())]
        return found

    def count(self, codes: np.ndarray, entry: int) -> tuple[np.ndarray, int]:
        """The tokens that each character makes certain, from state ``entry`` on, and the last state."""
        if self.used < COLUMNS:
            for code in np.unique(codes[self.columns[codes] == 0])[:COLUMNS - self.used].tolist():
                self.columns[code], self.used = self.used, self.used + 1
        chunks = -(-len(codes) // CHUNK)
        padded = np.full(chunks * CHUNK, 32, np.uint32)
        padded[:len(codes)] = codes
        by_step = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
        columns = self.columns[by_step].astype(np.int64)
        made = np.zeros((CHUNK, chunks), np.uint8)
        states = np.full(chunks, UNKNOWN, np.int64)
        for step in range(CHUNK):
            found = self._follow(states, by_step[step], columns[step])
            made[step], states = found & 255, found >> 8
        # A chunk without white space leads each state to another one, so it waits for the one before.
        before = np.concatenate([[entry], states[:-1]]).astype(np.int64)
        unbroken = states == UNKNOWN
        for chunk in np.flatnonzero(unbroken).tolist():
            state = int(before[chunk])
            for step, code in enumerate(by_step[:, chunk].tolist()):
                found = self.transition(state, code)
                made[step, chunk], state = found & 255, found >> 8
            states[chunk] = state
            before[chunk + 1:chunk + 2] = state
        # The others' beginnings, up to their first white space.
        lanes = np.flatnonzero(~unbroken)
        state, at_start = before[lanes], np.full(len(lanes), UNKNOWN, np.int64)
        for step in range(CHUNK):
            if not len(lanes):
                break
            found = self._follow(state, by_step[step, lanes], columns[step, lanes])
            known = self._follow(at_start, by_step[step, lanes], columns[step, lanes])
            made[step, lanes] = found & 255
            state, at_start = found >> 8, known >> 8
            going = at_start == UNKNOWN
            lanes, state, at_start = lanes[going], state[going], at_start[going]
        return made.T.reshape(-1)[:len(codes)], int(states[-1])

    def count_texts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        special = [0] * len(texts)
        for i, text in enumerate(texts):
            for token in self.special:
                if token in text:
                    special[i] += text.count(token)
                    text = text.replace(token, " ")
            texts[i] = text if text.isascii() else unicodedata.normalize("NFC", text)
        if len(self.states) > MOST_STATES:
            self.reset()
        codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
        upper = (codes >= 65) & (codes <= 90)
        codes = codes + np.uint32(32) * upper
        totals, state = [np.zeros(1, np.int64)], START
        for first in range(0, len(codes), TOGETHER):
            made, state = self.count(codes[first:first + TOGETHER], state)
            totals.append(totals[-1][-1] + np.cumsum(made, dtype=np.int64))
        so_far = np.concatenate(totals)
        ends = np.cumsum([len(t) + 1 for t in texts])
        return (np.diff(so_far[np.concatenate([[0], ends])]) + special).tolist()


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, as the tokenizer file
    ``path`` encodes it without added special tokens.  A special token's own text counts as one.

    A null or empty text has 0 of both.  Rows that share a ``doc_id`` come out once each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(path)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            sizes = pc.binary_length(texts).cast(pa.int64())
            ends = np.cumsum(sizes.to_numpy())
            first, counts = 0, []
            while first < len(texts):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + TOGETHER, side="right")))
                counts += counter.count_texts(texts.slice(first, last - first).to_pylist())
                first = last
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").transform(map_arrow, run, "doc_id long, n_bytes long, n_tokens long")
