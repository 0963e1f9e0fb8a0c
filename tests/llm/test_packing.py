"""Compare the packing plan with brute force, and packed documents with the tokenizers library."""

import random
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loginlens.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from loginlens.llm.packing_plan import (
    best_fit_decreasing,
    plan_sequences,
    reduce_by_dominance,
)
from loginlens.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
)

CAPACITY = 30
PIECE_SCHEMA = "doc_id long, piece int, length long"

lengths_strategy = st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=10)


def count_lengths(lengths):
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def expand_patterns(patterns):
    return [
        [length for length, count in runs for _ in range(count)]
        for runs, copies in patterns
        for _ in range(copies)
    ]


@cache
def fewest_sequences(lengths, rooms=()):
    if not lengths:
        return len(rooms)
    choices = [
        (rooms[:i] + rooms[i + 1 :], free_space) for i, free_space in enumerate(rooms)
    ]
    return min(
        fewest_sequences(lengths[1:], tuple(sorted((*others, free_space - lengths[0]))))
        for others, free_space in [*choices, (rooms, CAPACITY)]
        if free_space >= lengths[0]
    )


def assert_contiguous(rows, capacity):
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    for _, sequence_rows in groupby(sorted_rows, lambda row: row.sequence_id):
        offsets, lengths = zip(*((row.offset, row.length) for row in sequence_rows))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity


@settings(max_examples=300, deadline=None, database=None)
@given(lengths=lengths_strategy)
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(count_lengths(lengths))
    remaining_lengths = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(expand_patterns(fixed_patterns), remaining_lengths)) == sorted(
        lengths
    )
    assert all(
        sum(sequence) <= CAPACITY for sequence in expand_patterns(fixed_patterns)
    )
    optimum = fewest_sequences(tuple(sorted(lengths, reverse=True)))
    assert (
        len(expand_patterns(fixed_patterns))
        + fewest_sequences(tuple(remaining_lengths[::-1]))
        == optimum
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    lengths=st.lists(st.integers(1, CAPACITY), max_size=12), copies=st.integers(1, 7)
)
def test_batched_best_fit_matches_sequential_best_fit(lengths, copies):
    loads = []
    for length in sorted(lengths * copies, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    packed = expand_patterns(best_fit_decreasing(count_lengths(lengths * copies)))
    assert sorted(map(sum, packed)) == sorted(loads)


def test_dominance_reduction_packs_singletons_pairs_and_triples():
    fixed_patterns, remaining_counts = reduce_by_dominance(
        count_lengths([29, 20, 10, 12, 9, 7])
    )
    assert expand_patterns(fixed_patterns) == [[29], [20, 10], [12, 9, 7]]
    assert not remaining_counts.any()


def test_plan_for_trillions_of_pieces_has_few_patterns_and_little_padding():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    patterns = plan_sequences(histogram, 512)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(patterns) < 3 * 512
    assert (
        total_tokens
        <= 512 * sum(copies for _, copies in patterns)
        < 1.001 * total_tokens
    )


def test_packing_handles_skewed_lengths_edge_cases_and_extra_columns(spark, either_way):
    rng = random.Random(3)
    rows = [(n, 0, rng.choice([7, rng.randint(1, CAPACITY)])) for n in range(400)]
    rows += [(5, 0, 7)] * 20 + [(None, None, 3)]
    pieces_df = spark.createDataFrame(
        [*rows, (900, 0, None), (901, 0, 0)], PIECE_SCHEMA
    )
    packed_rows = pack_pieces(
        with_clashing_columns(pieces_df).selectExpr("*", "-1 AS offset"), CAPACITY
    ).collect()

    assert to_sorted_tuples(row[:3] for row in packed_rows) == to_sorted_tuples(rows)
    assert {row.rank for row in packed_rows} == {"extra"}
    assert_contiguous(packed_rows, CAPACITY)
    planned_sequences = expand_patterns(
        plan_sequences(Counter(length for *_, length in rows), CAPACITY)
    )
    assert {row.sequence_id for row in packed_rows} == set(
        range(len(planned_sequences))
    )


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_preserves_all_tokens_and_splits_only_long_documents(spark, id_bytes):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        prose(random.Random(4), 20_000),
    ]
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(documents(spark, texts)), path, 64, 0, id_bytes
    )
    packed_df = pack_pieces(pieces_df, 64)
    rows = sorted(packed_df.collect())
    assert_contiguous(rows, 64)

    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (
            b"".join(row.ids for row in doc_rows)
            == np.array(expected, f"<u{id_bytes}").tobytes()
        )
        assert [row.piece for row in doc_rows] == list(range(-(-len(expected) // 64)))
        assert [row.start + row.length for row in doc_rows] == [
            *accumulate(r.length for r in doc_rows)
        ]
        assert all(row.length == len(row.ids) / id_bytes == 64 for row in doc_rows[1:])

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        assert sequences[row.sequence_id].startswith(row.ids, id_bytes * row.offset)


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="lengths"):
        plan_sequences({CAPACITY + 1: 1}, CAPACITY)


def test_empty_input_returns_no_pieces(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), resolve_vocabulary_path("byte_bpe_50k.json"), 64, 0
    )
    assert pack_pieces(pieces_df, 64).collect() == []
