"""Token ids of a corpus as files: one wavelet matrix per shard, in document order.

Documents are range-partitioned and sorted by ``doc_id``; each task encodes its part and writes
files of about ``SHARD_TOKENS`` ids.  A file holds the shard's documents (id and end) and its
wavelet matrix, so a token, a count or an occurrence can be read from that one file.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.byte_pieces import PieceEncoder
from orderlens.llm.wavelet import WaveletMatrix
from orderlens.runtime import cut_lineage, map_arrow

SHARD_TOKENS = 4_000_000


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, so that later tasks know the pieces of earlier ones."""
    return PieceEncoder(path)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors share, and its path there."""
    local = re.match(r"file:/*(/.*)", folder)
    if local or "://" not in folder:
        return fs.LocalFileSystem(), local[1] if local else folder
    return fs.FileSystem.from_uri(folder)


def pack_shard(doc_ids: list[int | None], ends: list[int], tokens: np.ndarray) -> bytes:
    """A file's content: the documents' ids and ends, then the wavelet matrix of all tokens."""
    known = np.array([d is not None for d in doc_ids], "u1")
    ids = np.array([d or 0 for d in doc_ids], "<i8")
    return b"".join([struct.pack("<Q", len(ids)), known.tobytes(), ids.tobytes(), np.array(ends, "<i8").tobytes(),
                     WaveletMatrix.build(tokens).to_bytes()])


def unpack_shard(raw: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    n = struct.unpack_from("<Q", raw)[0]
    known, ids = np.frombuffer(raw, "u1", n, 8), np.frombuffer(raw, "<i8", n, 8 + n)
    ends = np.frombuffer(raw, "<i8", n, 8 + 9 * n)
    return [int(d) if k else None for d, k in zip(ids, known)], ends, WaveletMatrix.from_bytes(raw[8 + 17 * n:])


def write_tokens(docs: DataFrame, path: str, folder: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode all texts with the tokenizer file ``path`` and write them to the shared ``folder``.

    ``end_id`` follows every document, so a null or empty text is one token.  Rows without a
    ``doc_id`` come first, and rows that share one stay side by side.  Returns one row per
    file: ``file``, ``n_tokens`` and ``start``, the tokens in all files before it.  A task that
    runs again writes the same files; each appears under its name only when it is complete."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(path), np.array([end_id], np.uint32)
        system, root = _store(folder)
        made, ids, ends, parts, size = 0, [], [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal made, size
            name = f"{TaskContext.get().partitionId():07d}-{made:05d}.tokens"
            content = pack_shard(ids, ends, np.concatenate(parts))
            with system.open_output_stream(f"{root}/{name}.{(part := uuid.uuid4().hex)}") as out:
                out.write(content)
            system.move(f"{root}/{name}.{part}", f"{root}/{name}")
            row = pa.RecordBatch.from_pydict({"file": [name], "n_tokens": pa.array([size], pa.int64())})
            made, size = made + 1, 0
            for x in (ids, ends, parts):
                x.clear()
            return row

        for batch in batches:
            for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                parts += [tokens, end]
                size += len(tokens) + 1
                ids.append(doc_id)
                ends.append(size)
                if size >= shard_tokens:
                    yield flush()
        if ids:
            yield flush()

    system, root = _store(folder)
    system.create_dir(root, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = cut_lineage(ordered.transform(map_arrow, run, "file string, n_tokens long"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(files: DataFrame, folder: str, texts: bool = False) -> DataFrame:
    """Read written files back: for each document ``start`` (tokens of all documents before it),
    ``n_tokens`` and the CRC-32 of its ids; with ``texts`` also the ``ids`` themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_stream(f"{root}/{row['file']}") as source:
                    ids, ends, matrix = unpack_shard(source.read())
                tokens = matrix.tokens().astype("<u4")
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                made = {"doc_id": pa.array(ids, pa.int64()), "start": starts + row["start"], "n_tokens": ends - starts,
                        "ids_crc32": pa.array([zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64())}
                if texts:
                    made["ids"] = pa.array([tokens[a:b].astype(np.int64) for a, b in zip(starts, ends)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(made)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if texts else "")
    return files.repartition(tasks, "file").transform(map_arrow, run, schema)
