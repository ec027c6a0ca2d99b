"""Build each document's set of word shingles, sorted in a global order with the rarest shingles first.

Two optimizations shrink the sets while preserving every overlap. A shingle unique to one document contributes only to
that document's set size. Shingles that occur in exactly the same documents are merged into one *token*, weighted by
the number of shingles, so a passage shared by two documents is a single token regardless of its length.

Counting takes one scan and two shuffles. Each task first pre-aggregates within a *chunk* of its documents: those that
contain a given shingle form a *document group*, and only the group id (the ``holders`` column) is shuffled with the
shingle. Even a passage found in a third of all documents therefore emits one posting per chunk. The *chunk index* (the
``roster`` column) maps each group to its member documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fareloom.llm.arrays import (
    HASH_MULTIPLIER,
    TextBuffer,
    to_list_array,
    byte_class,
    flatten,
    parent_row_indices,
    find_run_starts,
    splitmix64,
    iter_text_chunks,
    expand_group_indices,
)

TEXT_BYTES_PER_CHUNK = 4 * 2**20
TEXT_BYTES_PER_BUCKET = 8 * 2**20
# Token layout: the bit length of its document frequency, followed by this many bits of a hash of its documents.
_HASH_BITS = 57

_WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
_LONGS = pa.list_(pa.int64())
_INTS = pa.list_(pa.int32())
_CHUNK_INDEX_TYPE = pa.struct(
    {"doc_ids": _LONGS, "sizes": _LONGS, "holder_sizes": _INTS, "members": _INTS}
)
_POSTINGS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "chunk": pa.int64(),
        "shingles": _LONGS,
        "holders": _INTS,
        "counts": _INTS,
        "roster": _CHUNK_INDEX_TYPE,
    }
)
_SHARED_TOKENS_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "tokens": _LONGS,
        "holders": _INTS,
        "weights": _INTS,
        "roster": _CHUNK_INDEX_TYPE,
    }
)
_SETS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_shingles": pa.int64(), "tokens": _LONGS, "weights": _INTS}
)


def build_ordered_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ascending ``tokens`` and their ``weights``.

    The overlap of two documents is the total weight of their common tokens.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(shuffle_partitions, text_bytes // TEXT_BYTES_PER_BUCKET)
    # Sort so that chunking is deterministic across task retries.
    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    indexed_docs = sorted_docs.withColumn("place", F.monotonically_increasing_id())
    postings = indexed_docs.mapInArrow(
        partial(_emit_postings, width=width, buckets=buckets),
        from_arrow_schema(_POSTINGS_SCHEMA),
    )
    by_bucket = postings.repartitionById(buckets, F.col("bucket")).groupBy("bucket")
    shared_tokens = by_bucket.applyInArrow(
        _count_shared_shingles, from_arrow_schema(_SHARED_TOKENS_SCHEMA)
    )
    return shared_tokens.groupBy("chunk").applyInArrow(
        _assemble_chunk_sets, from_arrow_schema(_SETS_SCHEMA)
    )


def hash_shingles(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each ``width``-word shingle. A text with fewer words is one shingle."""
    starts, ends = texts.tokens(_WORD_BYTES)
    word_hashes = texts.hashes(starts, ends)
    bounds = np.searchsorted(starts, texts.offsets)
    word_counts = np.diff(bounds)
    rows, shingle_offsets = expand_group_indices(
        np.maximum(word_counts - width + 1, word_counts > 0)
    )
    shingle_starts = bounds[rows] + shingle_offsets
    available_words = word_counts[rows]
    hashes = np.zeros(len(rows), np.uint64)
    for offset in range(width):
        hashes = hashes * HASH_MULTIPLIER + word_hashes.take(
            shingle_starts + offset, mode="clip"
        ) * (offset < available_words)
    return rows, splitmix64(hashes)


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's distinct shingles, bucketed by hash, and its chunk index under a negative bucket id."""
    for docs, texts in iter_text_chunks(batches, TEXT_BYTES_PER_CHUNK):
        rows, hashes = hash_shingles(texts, width)
        order = np.argsort(hashes, kind="stable")
        order = order[find_run_starts(hashes[order], rows[order])]
        rows, hashes = rows[order], hashes[order]
        run_starts = find_run_starts(hashes)
        group_ids, group_sizes, members = _build_doc_groups(rows, run_starts, len(docs))

        chunk_id = docs["place"][0].as_py()
        chunk_index = {
            "doc_ids": docs["doc_id"].to_numpy(),
            "sizes": np.bincount(rows, minlength=len(docs)),
            "holder_sizes": group_sizes,
            "members": members,
        }
        index_bucket = -1 - int(splitmix64(np.array([chunk_id]))[0] % buckets)
        yield from _build_arrow_table(
            _POSTINGS_SCHEMA,
            bucket=[index_bucket],
            chunk=[chunk_id],
            roster=[chunk_index],
        ).to_batches()

        shingles = hashes[run_starts].view(np.int64)
        order = np.argsort(shingles % buckets * len(group_sizes) + group_ids)
        shingles = shingles[order]
        group_ids = group_ids[order]
        bucket_ids, output_rows = np.unique(shingles % buckets, return_inverse=True)
        flat_columns = {
            "shingles": shingles,
            "holders": group_ids,
            "counts": group_sizes[group_ids],
        }
        list_columns = {
            name: to_list_array(values, output_rows, len(bucket_ids))
            for name, values in flat_columns.items()
        }
        yield from _build_arrow_table(
            _POSTINGS_SCHEMA,
            bucket=bucket_ids,
            chunk=np.full(len(bucket_ids), chunk_id),
            **list_columns,
        ).to_batches()


def _build_doc_groups(
    rows: np.ndarray, run_starts: np.ndarray, doc_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate the runs of ``rows`` into groups. Return each run's group id, the group sizes and flattened members.

    The first ``doc_count`` ids are reserved for single-document groups.
    """
    run_lengths = np.diff(run_starts, append=len(rows))
    multi_doc_runs = np.flatnonzero(run_lengths > 1)
    signatures = np.add.reduceat(splitmix64(rows), run_starts)[multi_doc_runs]
    _, unique_runs, inverse_indices = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    group_ids = rows[run_starts]
    group_ids[multi_doc_runs] = doc_count + inverse_indices
    unique_runs = multi_doc_runs[unique_runs]
    group_indices, member_offsets = expand_group_indices(run_lengths[unique_runs])
    group_sizes = np.concatenate(
        [np.ones(doc_count, np.int64), run_lengths[unique_runs]]
    )
    members = np.concatenate(
        [
            np.arange(doc_count),
            rows[run_starts[unique_runs][group_indices] + member_offsets],
        ]
    )
    return (
        group_ids.astype(np.int32),
        group_sizes.astype(np.int32),
        members.astype(np.int32),
    )


def _count_shared_shingles(postings: pa.Table) -> pa.Table:
    """Aggregate a bucket's shared shingles into weighted tokens per chunk. Chunk index rows are passed through."""
    if postings["roster"][0].is_valid:
        return _build_arrow_table(
            _SHARED_TOKENS_SCHEMA, chunk=postings["chunk"], roster=postings["roster"]
        )
    shingles, group_ids, counts = (
        flatten(postings[name]) for name in ("shingles", "holders", "counts")
    )
    chunk_ids = postings["chunk"].to_numpy()
    order = np.argsort(shingles)
    run_starts = find_run_starts(shingles[order])
    doc_frequencies = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    order = order[
        np.repeat(doc_frequencies > 1, np.diff(run_starts, append=len(order)))
    ]
    rows = parent_row_indices(postings["shingles"])[order]
    group_ids = group_ids[order]
    run_starts = find_run_starts(shingles[order])

    signatures = np.add.reduceat(
        splitmix64(splitmix64(chunk_ids)[rows] ^ splitmix64(~group_ids)), run_starts
    )
    frequency_bit_lengths = np.frexp(doc_frequencies[doc_frequencies > 1])[1].astype(
        np.int64
    )
    tokens = frequency_bit_lengths << _HASH_BITS | (
        signatures >> (64 - _HASH_BITS)
    ).view(np.int64)
    tokens = np.repeat(tokens, np.diff(run_starts, append=len(order)))

    order = np.lexsort((tokens, rows))
    run_starts = find_run_starts(rows[order], tokens[order])
    unique_indices = order[run_starts]
    posting_rows, output_rows = np.unique(rows[unique_indices], return_inverse=True)
    flat_columns = {
        "tokens": tokens[unique_indices],
        "holders": group_ids[unique_indices],
        "weights": np.diff(run_starts, append=len(order)),
    }
    return _build_arrow_table(
        _SHARED_TOKENS_SCHEMA,
        chunk=chunk_ids[posting_rows],
        **{
            name: to_list_array(v, output_rows, len(posting_rows))
            for name, v in flat_columns.items()
        },
    )


def _assemble_chunk_sets(shared: pa.Table) -> pa.Table:
    """Sum each token's weight across buckets and assign the token to every document in its group."""
    (chunk_index,) = shared["roster"].drop_null()
    doc_ids, set_sizes, group_sizes, members = (
        chunk_index[field.name].values.to_numpy() for field in _CHUNK_INDEX_TYPE
    )
    tokens, unique_indices, inverse_indices = np.unique(
        flatten(shared["tokens"]), return_index=True, return_inverse=True
    )
    weights = np.bincount(inverse_indices, flatten(shared["weights"])).astype(np.int32)
    group_ids = flatten(shared["holders"])[unique_indices]
    token_indices, member_offsets = expand_group_indices(group_sizes[group_ids])
    rows = members[
        (np.cumsum(group_sizes) - group_sizes)[group_ids][token_indices]
        + member_offsets
    ]
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    token_indices = token_indices[order]
    list_columns = {
        "tokens": to_list_array(tokens[token_indices], rows, len(set_sizes)),
        "weights": to_list_array(weights[token_indices], rows, len(set_sizes)),
    }
    return _build_arrow_table(
        _SETS_SCHEMA, doc_id=doc_ids, n_shingles=set_sizes, **list_columns
    )


def _build_arrow_table(schema: pa.Schema, **columns) -> pa.Table:
    """Build a table with ``schema``, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        {
            field.name: columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in schema
        },
        schema,
    )
