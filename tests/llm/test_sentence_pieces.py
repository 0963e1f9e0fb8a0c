"""Test n-best segmentation against brute force and SentencePiece, and verify round trips."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loginlens.llm.piece_model import SCORE_UNIT, PieceModel
from loginlens.llm.sentence_pieces import PieceCodec, Segmenter
from loginlens.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
)

# Append these bytes to a model file to set its type to unigram or enable whitespace collapsing.
UNIGRAM_MODEL_SPEC = b"\x12\x02\x18\x01"
COLLAPSE_WHITE_SPACE = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.load(path)


@pytest.fixture(scope="module")
def all_scores(model):
    """Return a function that scores every segmentation of a text, without byte fallback."""
    piece_ids = model.node_pieces[model.node_pieces >= 0]
    scores = dict(
        zip(
            model.surfaces.take(piece_ids).to_pylist(),
            model.scores[piece_ids] * SCORE_UNIT,
        )
    )

    def score_paths(suffix):
        prefixes = (
            suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in scores
        )
        return (
            [
                scores[p] + score
                for p in prefixes
                for score in score_paths(suffix[len(p) :])
            ]
            if suffix
            else [0]
        )

    return lambda text: sorted(score_paths(f" {text}".encode()), reverse=True)


@settings(max_examples=60, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("the ré.,%", min_size=1, max_size=11), min_size=1, max_size=4
    ),
    n_best=st.integers(1, 9),
)
def test_n_best_paths_match_brute_force(model, all_scores, texts, n_best):
    for text, segmentations in zip(
        texts, Segmenter(model, n_best).segment(pa.array(texts)).to_pylist()
    ):
        assert [row["score"] for row in segmentations] == all_scores(text)[:n_best]
        assert [row["rank"] for row in segmentations] == list(
            range(1, len(segmentations) + 1)
        )
        assert len({tuple(row["ids"]) for row in segmentations}) == len(segmentations)
        for row in segmentations:
            assert (
                b"".join(model.surfaces.take(row["ids"]).to_pylist()).decode()
                == f" {text}"
            )
            assert model.scores[row["ids"]].sum() * SCORE_UNIT == row["score"]


def test_pieces_do_not_span_non_adjacent_ambiguous_segments(model, all_scores):
    # The best-scoring alternatives are in "%%%" and ",%%%", and "%," is also in the vocabulary.
    text = "Ed%%% a,%%%"
    (segmentations,) = Segmenter(model, 3).segment(pa.array([text])).to_pylist()
    assert [row["score"] for row in segmentations] == all_scores(text)[:3]
    assert all(row["round_trips"] for row in segmentations)


def test_n_best_scores_match_sentencepiece_unigram_model(path):
    processor = SentencePieceProcessor(
        model_proto=Path(path).read_bytes() + UNIGRAM_MODEL_SPEC
    )
    text = "the quick brown fox jumps over another lazy dog, twice."
    segmenter = Segmenter(PieceModel.load(path, ranks_as_zipf=False), 8)
    (segmentations,) = segmenter.segment(pa.array([text])).to_pylist()
    reference_paths = processor.nbest_encode(text, nbest_size=8)
    expected = [sum(map(processor.get_score, ids)) for ids in reference_paths]
    assert [row["score"] for row in segmentations] == expected


def test_round_trips_edge_case_long_and_duplicate_texts(spark, model, path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random.Random(1), 60_000),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    codec = PieceCodec(spark, model)
    encoded_df = codec.encode(
        with_clashing_columns(documents(spark, texts, doc_ids)), 3
    )
    rows = encoded_df.withColumn("decoded", codec.decoded("ids")).collect()

    processor = SentencePieceProcessor(model_file=path)
    text_by_id = dict(zip(doc_ids, texts))
    assert to_sorted_tuples(
        [row.doc_id] for row in rows if row.rank == 1
    ) == to_sorted_tuples(zip(doc_ids))
    assert [(row.rank, row.score, row.ids) for row in rows if row.doc_id == 0] == [
        (1, 0, [])
    ]
    for row in rows:
        assert (
            row.decoded == processor.decode(row.ids) == (text_by_id[row.doc_id] or "")
        )
        assert row.round_trips


def test_decodes_null_special_and_invalid_ids(spark, model, path):
    processor = SentencePieceProcessor(model_file=path)
    hello_ids = processor.encode("hello")
    cases = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None],
        [10**6],
        [processor.piece_to_id("<0xFF>")],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in cases], "ids array<int>"
    ).coalesce(1)
    decoded = [
        text
        for (text,) in ids_df.select(PieceCodec(spark, model).decoded("ids")).collect()
    ]
    assert decoded == ["", "", "hello", "hello ⁇ ", "⁇ ", "\ufffd"]


def test_empty_input_returns_no_rows(spark, model):
    assert PieceCodec(spark, model).encode(documents(spark, []), 2).collect() == []


def test_rejects_model_with_lossy_normalisation(path, tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        Path(path).read_bytes() + COLLAPSE_WHITE_SPACE
    )
    with pytest.raises(ValueError, match="normalise"):
        PieceModel.load(str(tmp_path / "lossy.model"))
