"""NumPy views of Arrow batches for vectorized processing of megabytes of text instead of per-word loops."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 2**20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextBuffer(NamedTuple):
    """Contiguous UTF-8 buffer of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def tokens(
        self, run_class: bytes, single_byte_class: bytes | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each token.

        A token is a run of bytes in ``run_class`` or one byte in ``single_byte_class``, and never spans two texts.
        """
        in_token = self.translated(run_class).view(bool)
        is_boundary = np.ones(len(in_token) + 1, bool)
        is_boundary[1:-1] = ~(in_token[1:] & in_token[:-1])
        is_boundary[self.offsets] = True
        if single_byte_class:
            in_token = in_token | self.translated(single_byte_class).view(bool)
        return (
            np.flatnonzero(in_token & is_boundary[:-1]),
            np.flatnonzero(in_token & is_boundary[1:]) + 1,
        )

    def eight_bytes(self, starts: np.ndarray) -> np.ndarray:
        """Read eight ASCII-lowercased bytes at each offset as a little-endian integer."""
        padded = self.data.tobytes().lower() + bytes(8)
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))[starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each ASCII-lowercased token, processing it in eight-byte blocks."""
        token_indices, block_indices = expand_group_indices((ends - starts + 7) >> 3)
        block_starts = starts[token_indices] + 8 * block_indices
        remaining_bytes = (ends[token_indices] - block_starts).view(np.uint64)
        block_values = self.eight_bytes(block_starts) << (
            8 * (8 - np.minimum(remaining_bytes, 8))
        )
        return np.add.reduceat(
            splitmix64(block_values + remaining_bytes * HASH_MULTIPLIER),
            np.flatnonzero(block_indices == 0),
        )


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for each byte that matches ``pattern``."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Yield batch slices with about ``chunk_bytes`` of ``text`` each to bound task memory. Texts are never split."""
    for batch in batches:
        chunk_starts = find_run_starts(
            TextBuffer.of(batch["text"]).offsets[:-1] // chunk_bytes
        )
        for start, row_count in zip(
            chunk_starts, np.diff(chunk_starts, append=len(batch))
        ):
            chunk = batch.slice(start, row_count)
            yield chunk, TextBuffer.of(chunk["text"])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 permutation so that sums of distinct values rarely collide."""
    mixed = values.astype(np.uint64) + HASH_MULTIPLIER
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def expand_group_indices(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for consecutive groups of the given sizes."""
    group_indices = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_indices,
        np.arange(len(group_indices))
        - (np.cumsum(group_sizes) - group_sizes)[group_indices],
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def flatten(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


def parent_row_indices(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each element in ``flatten(list_array)``."""
    return np.repeat(
        np.arange(len(list_array)),
        pc.list_value_length(list_array).fill_null(0).to_numpy(),
    )


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Build a list column from flat values and their row indices, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )
