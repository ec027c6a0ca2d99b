"""Encode text with a ``tokenizers`` file, using the faster ``tiktoken`` where the token ids are guaranteed to match."""

from __future__ import annotations

import json
import re
import sys
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from fareloom.llm.arrays import TextBuffer

# The byte-level pre-tokenizer's split regex and the character classes it depends on.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHAR_CLASSES = (r"\p{L}", r"\p{N}", r"\s")
# tiktoken's runtime can be quadratic in the byte length of a run with no word break.
MAX_RUN_LENGTH = 2000


class Vocabulary(NamedTuple):
    """A tokenizer's JSON ``definition``, with optional tiktoken ``ranks`` for texts that do not match ``reserved``."""

    definition: str
    ranks: dict[bytes, int] | None = None
    reserved: str = ""


def read_vocabulary(tokenizer_file: str) -> Vocabulary:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    ranks = _extract_mergeable_ranks(tokenizer, json.loads(definition)["model"])
    if ranks is None:
        return Vocabulary(definition)
    added_token_patterns = [
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return Vocabulary(
        definition,
        ranks,
        "|".join([*added_token_patterns, *_find_unicode_mismatches()]),
    )


class Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_ranks = vocabulary.ranks and _build_tiktoken_encoding(
            SPLIT_PATTERN, vocabulary.ranks
        )
        self._reserved = vocabulary.reserved

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text without adding special tokens."""
        texts = texts.fill_null("")
        return [
            (
                self._by_ranks.encode_to_numpy(text)
                if use_tiktoken
                else np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids,
                    np.uint32,
                )
            )
            for text, use_tiktoken in zip(texts.to_pylist(), self._are_plain(texts))
        ]

    def _are_plain(self, texts: pa.Array) -> np.ndarray:
        use_tiktoken = np.full(len(texts), bool(self._by_ranks))
        if self._reserved:
            use_tiktoken &= ~np.asarray(pc.match_substring_regex(texts, self._reserved))
        data, offsets = TextBuffer.of(texts)
        is_break = np.zeros(len(data) + 1, bool)
        is_break[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] < 0x80)
        )
        is_break[offsets] = True
        breaks = np.flatnonzero(is_break)
        use_tiktoken[
            np.searchsorted(offsets, breaks[1:][np.diff(breaks) > MAX_RUN_LENGTH]) - 1
        ] = False
        return use_tiktoken


def _extract_mergeable_ranks(
    tokenizer: Tokenizer, model: dict
) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if merging by lowest id may differ from the tokenizer's merge list.

    The two agree for byte-level BPE where ids increase in merge order and every token encodes to itself.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        model.get("type", "BPE") != "BPE"
        or model.get("dropout")
        or model.get("ignore_merges")
        or tokenizer.normalizer
    ):
        return None
    if (
        not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        return None
    # Printable bytes map to themselves; the rest map to consecutive code points starting at 256.
    alphabet = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    byte_decoder = dict(
        zip(range(256, 512), sorted(set(range(256)).difference(alphabet)))
    )
    token_to_id = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, alphabet), *merged_tokens]
    if any(
        [part.value for part in tokenizer.model.tokenize(token)] != [token]
        for token in tokens
    ):
        return None
    if (np.diff([token_to_id[token] for token in merged_tokens]) <= 0).any():
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): token_to_id[token]
        for token in tokens
    }


@cache
def _find_unicode_mismatches() -> list[str]:
    """Return the characters that tiktoken and tokenizers classify differently because their Unicode versions differ."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    chunks = [
        part.tobytes().decode("utf-32-le") for part in np.array_split(code_points, 64)
    ]
    mismatches = set()
    for char_class in _CHAR_CLASSES:
        matcher = _build_tiktoken_encoding(
            char_class, {bytes([value]): value for value in range(256)}
        )
        char_filter = normalizers.Replace(Regex(f"[^{char_class}]+"), "")
        for text in chunks:
            mismatches |= set(matcher.decode(matcher.encode_ordinary(text))) ^ set(
                char_filter.normalize_str(text)
            )
    return sorted(mismatches)


def _build_tiktoken_encoding(
    pattern: str, ranks: dict[bytes, int]
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
