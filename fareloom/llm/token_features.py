"""Token features for the secret tagger: word shape, surrounding tokens and source file type."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fareloom.llm.arrays import TextBuffer, byte_class

WORD_HASH_BUCKETS = 2**16
SOURCE_HASH_BUCKETS = 64
# Context windows for the word and shape features, as offsets from the token being tagged.
WORD_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1)
SHAPE_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

_LETTERS_AND_DIGITS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
# Each token gets a bitmask of the character classes it contains. The mask is 0 for punctuation.
_CHAR_CLASSES = (rb"[a-f]", rb"[g-z]", rb"[A-Z]", rb"[0-9]", rb"[\x80-\xFF]")
_CHAR_CLASS_BITS = bytes(
    sum(flag << bit for bit, flag in enumerate(flags))
    for flags in zip(*map(byte_class, _CHAR_CLASSES))
)
_NUM_CLASS_COMBINATIONS = 2 ** len(_CHAR_CLASSES)
_LENGTH_BIN_EDGES = (3, 5, 8, 12, 16, 20, 32)
_LENGTH_TO_BIN = np.digitize(np.arange(_LENGTH_BIN_EDGES[-1] + 1), _LENGTH_BIN_EDGES)
_NUM_SHAPES = _NUM_CLASS_COMBINATIONS * (len(_LENGTH_BIN_EDGES) + 1) * 2
# The punctuation ratio distinguishes prose (low) from code and config files (high).
_PUNCTUATION_RATIO_BIN_EDGES = (0.2, 0.35, 0.5)

_TEMPLATE_SIZES = (
    *[WORD_HASH_BUCKETS + 1] * len(WORD_CONTEXT_OFFSETS),
    *[_NUM_SHAPES + 1] * len(SHAPE_CONTEXT_OFFSETS),
    (len(_PUNCTUATION_RATIO_BIN_EDGES) + 1) * _NUM_CLASS_COMBINATIONS,
    SOURCE_HASH_BUCKETS,
    len(_LENGTH_BIN_EDGES) + 1,
)
FEATURE_COUNT = sum(_TEMPLATE_SIZES)


class TokenFeatures(NamedTuple):
    """Token byte offsets, the index of each text's first token, and one feature id per template and token."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    features: np.ndarray


def extract_token_features(
    texts: TextBuffer, source_hashes: np.ndarray
) -> TokenFeatures:
    """Tokenize the texts into alphanumeric runs and single punctuation marks, and compute each token's feature ids."""
    starts, ends = texts.tokens(_LETTERS_AND_DIGITS, _PUNCTUATION)
    bounds = np.searchsorted(starts, texts.offsets)
    token_counts = np.diff(bounds)
    rows = np.repeat(np.arange(len(token_counts)), token_counts)

    word_buckets = (texts.hashes(starts, ends) % WORD_HASH_BUCKETS).view(np.int64)
    class_masks = np.bitwise_or.reduceat(
        texts.translated(_CHAR_CLASS_BITS), starts
    ).astype(np.int64)
    length_bins = _LENGTH_TO_BIN.take(ends - starts, mode="clip")
    is_adjacent_to_prev = (starts == np.roll(ends, 1)) & (rows == np.roll(rows, 1))
    shapes = (
        length_bins * _NUM_CLASS_COMBINATIONS + class_masks
    ) * 2 + is_adjacent_to_prev
    punctuation_ratios = np.bincount(
        rows[class_masks == 0], minlength=len(token_counts)
    ) / np.maximum(token_counts, 1)

    def shift_within_text(
        values: np.ndarray, offset: int, fill_value: int
    ) -> np.ndarray:
        shifted = np.roll(values, -offset)
        for step in range(abs(offset)):
            boundary_indices = (
                bounds[:-1] + step if offset < 0 else bounds[1:] - 1 - step
            )
            shifted[boundary_indices[token_counts > step]] = fill_value
        return shifted

    features = np.stack(
        [
            *(
                shift_within_text(word_buckets, offset, WORD_HASH_BUCKETS)
                for offset in WORD_CONTEXT_OFFSETS
            ),
            *(
                shift_within_text(shapes, offset, _NUM_SHAPES)
                for offset in SHAPE_CONTEXT_OFFSETS
            ),
            np.digitize(punctuation_ratios, _PUNCTUATION_RATIO_BIN_EDGES)[rows]
            * _NUM_CLASS_COMBINATIONS
            + class_masks,
            (source_hashes % SOURCE_HASH_BUCKETS)[rows],
            length_bins,
        ]
    )
    features += np.cumsum([0, *_TEMPLATE_SIZES[:-1]])[:, None]
    return TokenFeatures(starts, ends, bounds, features)
