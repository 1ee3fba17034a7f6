"""Encoding the texts of a table and decoding them back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.bpe import encode_texts
from orderlens.runtime import map_arrow


def encode_documents(docs: DataFrame, path: str, texts: bool = False) -> DataFrame:
    """Encode every whole text with the tokenizer file ``path`` and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, and the SHA-256 of the ids (decimal, joined by spaces) and of
    the decoded text; with ``texts`` also ``ids`` and ``decoded`` themselves.  A null text is
    encoded as an empty one: no ids, an empty decoded text.  Every worker opens ``path`` itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda value: hashlib.sha256(value.encode("utf-8", "replace")).hexdigest()
        for batch in batches:
            for start in range(0, batch.num_rows, 200):  # the encodings of a full batch would be large
                part = batch.slice(start, 200)
                made = [(n, digest(ids), digest(text)) + ((ids, text) if texts else ())
                        for ids, text, n in encode_texts((t.as_py() for t in part.column("text")), path)]
                columns = [pa.array(c, k) for c, k in zip(zip(*made), kinds)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if texts else [])]
    kinds = [pa.int64(), *[pa.string()] * (len(names) - 2)]
    schema = "doc_id long, n_tokens long" + "".join(f", {c} string" for c in names[2:])
    return docs.select("doc_id", "text").transform(map_arrow, run, schema)
