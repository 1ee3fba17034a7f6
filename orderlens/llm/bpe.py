"""Byte-pair encoding by forced boundaries.

No merge can join two bytes that never stand side by side within a vocabulary token.  Where the
tokenizer also drops the byte between them, as with white space, a text can be cut for certain:
its fragments are encoded one by one and their ids concatenated.  Fragments repeat, so most are
looked up instead of encoded.
"""

from __future__ import annotations

import json
import os
import re
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

from tokenizers import Tokenizer

# Fragments remembered per Python worker, and the longest one kept.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 40


@lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation or padding.  Spark's tasks use the cores already,
    so it starts no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_symbols() -> dict[str, int]:
    """The byte each vocabulary character stands for: printable bytes stand for themselves, the
    others take the characters from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def inner_pairs(tokenizer: Tokenizer) -> set[tuple[int, int]]:
    """Every pair of bytes that stand side by side within some vocabulary token."""
    symbols = byte_symbols()
    suffix = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix") or ""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    pairs: set[tuple[int, int]] = set()
    for token in tokenizer.get_vocab(with_added_tokens=False):
        if token not in special:
            raw = [symbols[c] for c in (token.removesuffix(suffix) if suffix else token)]
            pairs.update(zip(raw, raw[1:]))
    return pairs


def separators(tokenizer: Tokenizer) -> str:
    """The ASCII characters that force a boundary on both sides and leave no token themselves."""
    joined = {b for pair in inner_pairs(tokenizer) for b in pair}
    return "".join(chr(b) for b in range(128) if b not in joined
                   and not tokenizer.encode(chr(b), add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def fragment_splitter(path: str) -> Callable[[str], list[str]]:
    """Cuts a text into the fragments between forced boundaries."""
    tokenizer = load(path)
    found = separators(tokenizer)
    if not found:
        return lambda text: [text] if text else []
    between = re.compile(f"[^{re.escape(found)}]+").findall
    spaces = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()]
    kept = [c for c in spaces if tokenizer.encode(c, add_special_tokens=False).ids]
    if not set(found) <= set(spaces):
        return between
    # str.split is much faster.  It cuts at all Unicode white space, which is right where the
    # tokenizer drops every such character too.
    return lambda text: between(text) if any(c in text for c in kept) else text.split()


class FragmentCache:
    """Encodings of fragments, made by ``encode`` for those not met before; at most ``room`` are kept."""

    def __init__(self, encode: Callable[[list[str]], list], room: int = REMEMBERED):
        self.encode, self.room, self.known = encode, room, {}

    def look_up(self, fragments: list[str]) -> list:
        """The encoding of every fragment, in order."""
        get = self.known.get
        found = list(map(get, fragments))
        if None in found:
            missing = list({f for f, x in zip(fragments, found) if x is None})
            new = dict(zip(missing, self.encode(missing)))
            found = [new[f] if x is None else x for f, x in zip(fragments, found)]
            if len(self.known) + len(new) > self.room:
                self.known.clear()
            self.known.update((f, x) for f, x in new.items() if len(f) <= LONGEST_REMEMBERED)
        return found


@lru_cache(maxsize=2)
def _encodings(path: str) -> FragmentCache:
    tokenizer = load(path)

    def encode(fragments: list[str]) -> list[tuple[str, str, int]]:
        made = []
        for first in range(0, len(fragments), 50):  # one call for many fragments costs half as much
            group = fragments[first:first + 50]
            whole = tokenizer.encode(" ".join(group), add_special_tokens=False)
            ends = list(accumulate(len(f) + 1 for f in group))
            at = [bisect_right(ends, start) for start, _ in whole.offsets]
            cuts = [bisect_left(at, i) for i in range(len(group) + 1)]
            ids, tokens = [str(i) for i in whole.ids], whole.tokens
            made += [(" ".join(ids[a:b]), " ".join(tokens[a:b]), b - a)
                     for a, b in pairwise(cuts)]
        return made

    return FragmentCache(encode)


def encode_texts(texts: Iterator[str | None], path: str) -> Iterator[tuple[str, str, int]]:
    """For each text its ids joined by spaces, the decoded text and the number of ids.

    The tokenizer has no decoder of its own, so its tokens are joined by spaces, and the decoded
    fragments are joined the same way."""
    split, cache = fragment_splitter(path), _encodings(path)
    for text in texts:
        parts = [p for p in cache.look_up(split(text or "")) if p[2]]
        yield " ".join([p[0] for p in parts]), " ".join([p[1] for p in parts]), sum([p[2] for p in parts])
