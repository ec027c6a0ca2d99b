"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fareloom.llm.arrays import iter_text_chunks, expand_group_indices
from fareloom.llm.encoder import Encoder, Vocabulary, read_vocabulary

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result into pieces of ``capacity`` tokens.

    Only a document's first piece can be shorter. Returns one row per piece with ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (packed as little-endian uint32). Null or empty text
    yields only ``end_id``. Every row is treated as a document, including duplicates and rows with a null id. Other
    columns are ignored. Executors do not need access to ``tokenizer_file``.
    """
    if capacity < 1:
        raise ValueError(
            f"A sequence needs room for at least one token, got {capacity}"
        )
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        tuple(read_vocabulary(tokenizer_file))
    )
    tokenize = partial(
        _tokenize_batches, vocabulary=vocabulary, capacity=capacity, end_id=end_id
    )
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, from_arrow_schema(_PIECES_SCHEMA)
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for docs, _ in iter_text_chunks(batches):
        encoder = encoder or Encoder(Vocabulary(*vocabulary.value))
        encoded = encoder.encode(docs["text"])
        token_counts = np.array([len(doc_tokens) for doc_tokens in encoded])
        token_ids = np.insert(
            np.concatenate(encoded), np.cumsum(token_counts), end_id
        ).astype("<u4")
        doc_lengths = token_counts + 1
        rows, piece_indices = expand_group_indices((doc_lengths - 1) // capacity + 1)
        ends = (doc_lengths[rows] - 1) % capacity + 1 + piece_indices * capacity
        starts = np.maximum(ends - capacity, 0)
        byte_offsets = np.concatenate(
            [[0], np.cumsum(ends - starts) * token_ids.itemsize]
        ).astype(np.int32)
        packed_ids = pa.Array.from_buffers(
            pa.binary(),
            len(rows),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
        )
        yield pa.record_batch(
            [
                docs["doc_id"].take(rows),
                piece_indices,
                starts,
                ends - starts,
                packed_ids,
            ],
            schema=_PIECES_SCHEMA,
        )
