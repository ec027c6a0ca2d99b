from __future__ import annotations

import math
import os
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareloom.llm import packing, queries, tokenizing
from fareloom.llm.encoder import Encoder, read_vocabulary
from fareloom.llm.island import Island
from tests.llm import by_hand

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "a",
    "the",
    "'s",
    "'",
    "1",
    ".",
    "é",
    "😀",
    "\x00",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    vocabulary = read_vocabulary(path)
    assert bool(vocabulary.ranks) == (request.param == queries.TOKENIZER_NAME)
    return Encoder(vocabulary), Tokenizer.from_file(path)


def reference_pieces(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        offsets = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        pieces += [
            (doc_id, n, a, b - a, ids[a:b].tobytes())
            for n, (a, b) in enumerate(zip(offsets, offsets[1:]))
        ]
    return pieces


def triplet_lengths(num_bins: int) -> list[int]:
    """Return lengths that exactly fill ``num_bins`` bins of 100, three per bin: a hard case for best-fit decreasing."""
    rng, lengths = Random(0), []
    for _ in range(num_bins):
        first = rng.randint(38, 49)
        second = rng.randint(25, (100 - first) // 2)
        lengths += [first, second, 100 - first - second]
    return lengths


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
@example(["x" * 100_000, " " * 100_000 + "x", "\U000105c0's \U00013460's \U00010d40's"])
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_sample_documents_are_split_correctly_and_packed_near_optimally(
    spark, medium_dir, table, tokenizer_file
):
    actual = queries.best_fit_packing(spark, medium_dir).collect()
    expected = reference_pieces(
        [(row["doc_id"], row["text"]) for row in table("documents")],
        tokenizer_file,
        2048,
    )
    assert sorted(row[:5] for row in actual) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    lengths = by_hand.sequence_lengths(actual, 2048)
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 2048)


def test_edge_case_documents_round_trip_through_packed_sequences(spark, tokenizer_file):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, "twice"),
        (5, "twice"),
        (None, "no id"),
    ]
    rows.append((6, by_hand.random_text(Random(0), 20_000)))
    docs = by_hand.with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, text string"), "length ids piece"
    )
    packed_df = packing.pack(
        tokenizing.tokenize_into_pieces(docs, tokenizer_file, 16), 16
    )
    by_hand.sequence_lengths(packed_df.collect(), 16)
    actual = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in packing.assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    expected = [
        (piece[0], piece[4]) for piece in reference_pieces(rows, tokenizer_file, 16)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_island_search_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = triplet_lengths(60)
    greedy_bin_count = (
        Island(np.array(lengths), 100, np.random.default_rng(0)).founders()[0].max() + 1
    )
    pieces = spark.createDataFrame(list(enumerate(lengths)), "number int, length int")
    first, second = (
        sorted(
            packing.pack(pieces, 100, packing.SearchConfig(generations=150)).collect()
        )
        for _ in range(2)
    )
    assert first == second
    assert len(by_hand.sequence_lengths(first, 100)) < greedy_bin_count


def test_multiple_shards_and_invalid_lengths(spark):
    lengths = [None, 0, 101, 100, *[50] * 400]
    pieces = by_hand.with_conflicting_columns(
        spark.createDataFrame([[n] for n in lengths], "length int"),
        "place piece offset bin",
    )
    actual = packing.pack(
        pieces, 100, packing.SearchConfig(pieces_per_shard=100)
    ).collect()
    assert {row.length for row in actual if row.sequence_id is None} == {None, 0, 101}
    assert {row.place for row in actual} == {"clash"}
    sequence_lengths = by_hand.sequence_lengths(
        [row for row in actual if row.sequence_id is not None], 100
    )
    assert sum(sequence_lengths) == 20_100 and len(sequence_lengths) <= 203


def test_empty_table(documents, tokenizer_file):
    assert (
        packing.pack(
            tokenizing.tokenize_into_pieces(documents([]), tokenizer_file)
        ).collect()
        == []
    )
