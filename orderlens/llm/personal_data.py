"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns with their checks find the well-formed ones.  A character tagger, trained on the spans
that they label in a sample of the texts, adds those that only look like one from their
surroundings and shape.  It reads overlapping windows around digits and @ signs; every character
takes its tag from the window it lies most central in, and spans are built from those tags.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.expressions import hash_sample, whole_text
from orderlens.llm.tagger import Tagger
from orderlens.runtime import map_arrow

KINDS = ("email", "ip", "card", "phone")
# Documents that a tagger is trained on at most, windows drawn from them, and training turns.
TRAINING_DOCUMENTS = 600
TRAINING_WINDOWS = 2_000
TURNS = 250
# How sure the tagger must be of a span, on average over its characters.
CONFIDENCE = 0.9
STRIDE = 32  # characters that each window decides, in the middle of WINDOW
WINDOW = 64

Span = tuple[int, int, int]  # start, kind, end

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A match can only begin where its run of digits does, so others need no try.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HOT = re.compile(r"[0-9@]").search
_NOT_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # an address begins after the last one and after the last @ sign
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = len(before.rstrip(_LOCAL)) + free
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed items, leftmost and non-overlapping within each kind, in text order."""
    if not _HOT(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGITS.sub("", m[0])
            if least <= len(digits) <= most and (kind != 2 or passes_luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


# Character classes: ASCII by itself where it matters, the rest by kind; 0 is outside the text.
_SINGLE = "@.-+()_% \n=\"':,/"
_CLASS = np.full(129, 1, np.int64)
for _c in range(128):
    _CLASS[_c] = (2 if chr(_c).isdigit() else 3 if chr(_c).islower() else 4 if chr(_c).isupper()
                  else 5 + _SINGLE.index(chr(_c)) if chr(_c) in _SINGLE else 1)
CLASSES, TAGS = 5 + len(_SINGLE), 1 + 2 * len(KINDS)  # tags: none, then first and later character of each kind


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The strides near a digit or @ sign, and the character classes of the window around each."""
    if not _HOT(text):
        return np.zeros(0, np.int64), np.zeros((0, WINDOW), np.int64)
    codes = _CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]
    hot = np.flatnonzero((codes == 2) | (codes == 5))
    margin = (WINDOW - STRIDE) // 2
    strides = np.unique(np.clip(np.concatenate([hot - margin, hot, hot + margin]), 0, len(codes) - 1) // STRIDE)
    padded = np.concatenate([np.zeros(margin, np.int64), codes, np.zeros(WINDOW, np.int64)])
    return strides, padded[strides[:, None] * STRIDE + np.arange(WINDOW)]


def _tags(text: str, spans: list[Span], strides: np.ndarray) -> np.ndarray:
    margin = (WINDOW - STRIDE) // 2
    tags = np.zeros(len(text) + margin + WINDOW, np.int64)
    for start, kind, end in spans:
        tags[start + margin:end + margin] = 2 + 2 * kind
        tags[start + margin] = 1 + 2 * kind
    return tags[strides[:, None] * STRIDE + np.arange(WINDOW)]


def train(labelled: list[tuple[str, list[Span]]], seed: int = 0, turns: int = TURNS) -> Tagger:
    """A tagger from texts with their spans; without any window it tags nothing."""
    made = [(windows(t), t, s) for t, s in labelled]
    x = np.concatenate([np.zeros((0, WINDOW), np.int64), *(w[1] for w, _, _ in made)])
    y = np.concatenate([np.zeros((0, WINDOW), np.int64), *(_tags(t, s, w[0]) for w, t, s in made)])
    tagger = Tagger(CLASSES, TAGS, seed)
    if not len(x):
        tagger.p["bias"][0] = 50.0
        return tagger
    chosen = np.random.default_rng(seed).permutation(len(x))[:TRAINING_WINDOWS]
    return tagger.fit(x[chosen].T, y[chosen].T, turns)


def tagged_spans(tagger: Tagger, texts: list[str], confidence: float = CONFIDENCE) -> list[list[Span]]:
    """The spans that the tagger is sure of, for each text."""
    made = [windows(t) for t in texts]
    x = np.concatenate([np.zeros((0, WINDOW), np.int64), *(w for _, w in made)])
    margin = (WINDOW - STRIDE) // 2
    likely = [tagger.probabilities(x[i:i + 256].T)[margin:margin + STRIDE] for i in range(0, len(x), 256)]
    likely = np.concatenate(likely, 1).transpose(1, 0, 2) if likely else np.zeros((0, STRIDE, TAGS))
    tags, sure = likely.argmax(2), likely.max(2)
    found, row = [], 0
    for text, (strides, _) in zip(texts, made):
        spans: list[list] = []  # start, kind, end, summed probability
        mine = slice(row, row := row + len(strides))
        places = (strides[:, None] * STRIDE + np.arange(STRIDE)).reshape(-1)
        hits = np.flatnonzero(tags[mine].reshape(-1))
        for place, tag, p in zip(places[hits].tolist(), tags[mine].reshape(-1)[hits].tolist(), sure[mine].reshape(-1)[hits].tolist()):
            kind = (tag - 1) // 2
            if tag % 2 == 0 and spans and spans[-1][1] == kind and spans[-1][2] == place:
                spans[-1][2:] = [place + 1, spans[-1][3] + p]
            elif place < len(text):
                spans.append([place, kind, place + 1, p])
        found.append([(a, k, b) for a, k, b, p in spans if b - a >= 7 and p / (b - a) >= confidence])
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id``, the number of well-formed items of each kind, ``base_sha256`` of their list,
    and ``spans``, the list with the tagger's additions: ``kind:start:end`` in characters, joined by
    commas.  An addition never touches a well-formed item.  Null and empty texts have no spans.
    Each row is read by itself, also when rows repeat or have no ``doc_id``."""
    text = whole_text("text")
    likely = docs.select("doc_id", text.alias("text")).where(F.col("text").rlike("[0-9@]"))
    sample = hash_sample(likely, training_documents, "doc_id", "text").collect()
    shared = docs.sparkSession.sparkContext.broadcast(train([(r["text"], pattern_spans(r["text"])) for r in sample]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                part = batch.slice(first, 100)
                texts = [t.as_py() or "" for t in part.column("text")]
                rows = []
                for text, added in zip(texts, tagged_spans(shared.value, texts)):
                    base = pattern_spans(text)
                    free = [s for s in added if all(s[2] <= b[0] or b[2] <= s[0] for b in base)]
                    counts = np.bincount([k for _, k, _ in base], minlength=len(KINDS)).tolist()
                    rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(sorted(base + free))))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * len(KINDS) + [pa.string()] * 2)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    schema = "doc_id long, " + "".join(f"n_{k} long, " for k in KINDS) + "base_sha256 string, spans string"
    return docs.select("doc_id", "text").transform(map_arrow, run, schema)
