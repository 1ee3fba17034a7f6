"""A sequence of token ids as a wavelet matrix: one bit plane per bit of the ids' code.

With a few counts per plane it answers, without unpacking the sequence, which token stands at a
place, how often a token occurs up to a place, and where its k-th occurrence is.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512  # bits between two stored counts
_MAGIC = b"WVMX"


class WaveletMatrix:
    def __init__(self, n: int, alphabet: np.ndarray, zeros: np.ndarray, planes: list[np.ndarray], counts: list[np.ndarray]):
        self.n, self.alphabet, self.zeros, self.planes, self.counts = n, alphabet, zeros, planes, counts

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        """From ids of at least 0.  The ids that occur get dense codes, so few planes suffice."""
        n = len(tokens)
        alphabet = np.flatnonzero(np.bincount(tokens)) if n else np.zeros(0, np.int64)
        code = np.zeros(int(alphabet[-1]) + 1 if n else 0, np.uint32)
        code[alphabet] = np.arange(len(alphabet))
        codes = code[tokens]
        if len(alphabet) <= 1 << 16:
            codes = codes.astype(np.uint16)
        zeros, planes, counts = [], [], []
        for level in reversed(range(max(0, len(alphabet) - 1).bit_length())):
            bits = (codes >> level & 1).astype(bool)
            packed = np.packbits(np.pad(bits, (0, -n % BLOCK)), bitorder="little")
            ones = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1, dtype=np.int64)
            planes.append(packed)
            counts.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32))
            low, high = np.flatnonzero(~bits), np.flatnonzero(bits)  # faster than a mask on mixed bits
            zeros.append(len(low))
            codes = np.concatenate([codes.take(low), codes.take(high)])
        return cls(n, alphabet.astype(np.uint32), np.array(zeros, np.int64), planes, counts)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        codes = np.zeros(self.n, np.uint16 if len(self.alphabet) <= 1 << 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            bits, zeros = self._bits(level), self.zeros[level]
            above = np.empty_like(codes)
            above[np.flatnonzero(~bits)] = codes[:zeros]
            above[np.flatnonzero(bits)] = codes[zeros:] | (1 << len(self.planes) - 1 - level)
            codes = above
        return self.alphabet[codes] if self.n else np.zeros(0, np.uint32)

    def _ones(self, level: int, end: int) -> int:
        """Set bits of a plane before ``end``."""
        block, rest = divmod(end, BLOCK)
        first = block * BLOCK // 8
        part = np.unpackbits(self.planes[level][first:first + -(-rest // 8)], count=rest, bitorder="little") if rest else ()
        return int(self.counts[level][block]) + int(np.sum(part))

    def access(self, place: int) -> int:
        """The token at a place."""
        if not 0 <= place < self.n:
            raise IndexError(place)
        code = 0
        for level in range(len(self.planes)):
            bit = self.planes[level][place >> 3] >> (place & 7) & 1
            ones = self._ones(level, place)
            place = int(self.zeros[level]) + ones if bit else place - ones
            code = code << 1 | int(bit)
        return int(self.alphabet[code])

    def _range(self, token: int, end: int) -> tuple[int, int, int]:
        """The token's code, and where its occurrences before ``end`` stand below the last plane."""
        code = int(np.searchsorted(self.alphabet, token))
        if code == len(self.alphabet) or self.alphabet[code] != token:
            return -1, 0, 0
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if code >> len(self.planes) - 1 - level & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return code, start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before ``end``, or in the whole sequence."""
        _, first, last = self._range(token, self.n if end is None else min(end, self.n))
        return last - first

    def select(self, token: int, k: int) -> int:
        """The place of the k-th occurrence of a token, counted from 0."""
        code, first, last = self._range(token, self.n)
        if not 0 <= k < last - first:
            raise IndexError(k)
        place = first + k
        for level in reversed(range(len(self.planes))):
            bit = code >> len(self.planes) - 1 - level & 1
            place = self._place(level, bit, place - int(self.zeros[level]) if bit else place)
        return place

    def _place(self, level: int, bit: int, k: int) -> int:
        """The place of the k-th bit of that value in a plane."""
        counts = self.counts[level].astype(np.int64)
        before = counts if bit else np.arange(len(counts)) * BLOCK - counts
        block = int(np.searchsorted(before, k, side="right")) - 1
        first = block * BLOCK // 8
        bits = np.unpackbits(self.planes[level][first:first + BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def to_bytes(self) -> bytes:
        head = _MAGIC + struct.pack("<QII", self.n, len(self.alphabet), len(self.planes))
        planes = [x.tobytes() for pair in zip(self.counts, self.planes) for x in pair]
        return b"".join([head, self.alphabet.astype("<u4").tobytes(), self.zeros.astype("<i8").tobytes(), *planes])

    @classmethod
    def from_bytes(cls, raw: bytes) -> WaveletMatrix:
        if raw[:4] != _MAGIC:
            raise ValueError("not a wavelet matrix")
        n, letters, levels = struct.unpack_from("<QII", raw, 4)
        at, parts = 20, []
        blocks = -(-n // BLOCK)
        sizes = [("<u4", letters), ("<i8", levels)] + [("<u4", blocks + 1), ("u1", blocks * BLOCK // 8)] * levels
        for kind, count in sizes:
            parts.append(np.frombuffer(raw, kind, count, at))
            at += parts[-1].nbytes
        return cls(n, parts[0], parts[1], parts[3::2], parts[2::2])
