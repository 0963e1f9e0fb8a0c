"""N-best SentencePiece segmentation and decoding for full documents.

Training on multiple segmentations of a text (subword regularization) makes a model robust to how
its input is tokenized.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.batches import (
    CHUNK_BYTES,
    TextFunction,
    array_from_buffer,
    lengths_to_offsets,
    find_run_starts,
    to_struct_array,
    text_udf,
    to_utf8_buffer,
)
from loginlens.llm.lattice import Lattice
from loginlens.llm.piece_model import SCORE_UNIT, PieceModel
from loginlens.llm.segments import SEGMENT_CHUNK_BYTES, SegmentCache, split_segments

_SEGMENTATION_TYPE = (
    "struct<rank: int, score: double, ids: array<int>, round_trips: boolean>"
)
_LATTICE_BYTES = 128 << 10


class PieceCodec:
    """Column functions that encode text to piece ids and decode it with a SentencePiece model."""

    def __init__(self, spark: SparkSession, model: PieceModel):
        surfaces = model.surfaces.take(
            model.node_pieces[model.node_pieces >= 0]
        ).to_pylist()
        if any(map(re.compile(rb"[^\x00- ][ \n]|[a-z][,.]").search, surfaces)):
            raise ValueError(
                "The model has pieces that reach across the ends of words."
            )
        self._arrays = spark.sparkContext.broadcast(vars(model))

    def segmentations(self, text: Column | str, n_best: int) -> Column:
        """Return an array of the ``n_best`` most probable segmentations of a text.

        Each has a 1-based ``rank``, a ``score`` (the sum of the piece log-probabilities) and the
        piece ``ids``. The array is shorter if fewer segmentations exist; a null or empty text has
        one, with no ids. Tie order depends only on the text. Each segmentation is also decoded,
        and ``round_trips`` indicates whether the result matches the input.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1.")
        model_broadcast = self._arrays

        def create_segment_fn() -> TextFunction:
            return Segmenter(PieceModel(**model_broadcast.value), n_best).segment

        return text_udf(
            create_segment_fn, f"array<{_SEGMENTATION_TYPE}>", SEGMENT_CHUNK_BYTES
        )(text)

    def decoded(self, ids: Column | str) -> Column:
        """Decode an array of piece ids to text. Every segmentation round-trips exactly.

        A null array is treated as empty. Control ids produce no output, null and unknown ids decode
        to the model's unknown-piece marker, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        model_broadcast = self._arrays

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = PieceModel(**model_broadcast.value)
            for batch in batches:
                chunk_starts = find_run_starts(
                    batch.offsets.to_numpy()[:-1] // CHUNK_BYTES
                )
                for start, end in pairwise([*chunk_starts, len(batch)]):
                    yield _decode_ids(model, batch[start:end])

        return F.make_valid_utf8(
            F.arrow_udf(decode_batches, "binary")(ids).cast("string")
        )

    def encode(self, documents: DataFrame, n_best: int) -> DataFrame:
        """Explode each document's :meth:`segmentations` into one row each, with its ``doc_id``.

        Texts are not truncated and no shuffle is needed. Duplicate rows and rows with a null id are
        encoded as usual. Extra columns are ignored, and empty input returns an empty result.
        """
        return documents.select(
            "doc_id", F.inline_outer(self.segmentations("text", n_best))
        )


class Segmenter:
    """Finds a document's N-best paths from the best paths of its segments.

    Every path passes through the segment boundaries. The N best can deviate from the best path
    only in the N - 1 segments with the smallest score margins, since deviating in just one of those
    already gives N - 1 paths that are at least as good. The search therefore only needs the lattice
    of those candidate segments, regardless of document length.
    """

    def __init__(self, model: PieceModel, n_best: int):
        self._model = model
        self._n_best = n_best
        self._cache = SegmentCache(
            lambda segments: Lattice(model, segments).best_paths()
        )

    def segment(self, texts: pa.StringArray) -> pa.Array:
        """Return a list of the N-best segmentations for each text."""
        # Add a dummy prefix so that the first word has a leading space like every other word.
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        segments, doc_offsets = split_segments(prefixed)
        best_ids, best_scores, margins = self._cache.lookup(segments).flatten()
        ids = best_ids.flatten().to_numpy()
        id_offsets = best_ids.offsets.to_numpy()
        best_scores, margins = best_scores.to_numpy(), margins.to_numpy()
        sizes = pc.binary_length(segments).to_numpy()

        candidates = [
            start + self._closest(margins[start:end])
            for start, end in pairwise(doc_offsets)
        ]
        ranks = []
        scores = []
        id_sequences = []
        counts = []
        searches = zip(
            pairwise(doc_offsets),
            candidates,
            self._lattices(segments, sizes, candidates),
        )
        for (start, end), selected, (lattice, text_index) in searches:
            fixed_score = best_scores[start:end].sum() - best_scores[selected].sum()
            fixed_spans = zip(
                id_offsets[[start, *selected + 1]], id_offsets[[*selected, end]]
            )
            parts = [ids[:0]] * (2 * len(selected) + 1)
            parts[::2] = [ids[low:high] for low, high in fixed_spans]
            boundary_nodes = lattice.first_nodes[text_index] + lengths_to_offsets(
                sizes[selected]
            )
            for rank, (score, edges) in enumerate(
                islice(lattice.paths(text_index), self._n_best), 1
            ):
                pieces, offsets = lattice.pieces[edges], lattice.sources[
                    edges
                ].searchsorted(boundary_nodes)
                parts[1::2] = [pieces[low:high] for low, high in pairwise(offsets)]
                ranks.append(rank)
                scores.append((fixed_score + score) * SCORE_UNIT)
                id_sequences.append(np.concatenate(parts))
            counts.append(ranks[-1])

        lengths = [len(sequence) for sequence in id_sequences]
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(id_sequences)
        )
        originals = texts.take(np.repeat(np.arange(len(texts)), counts)).cast(
            pa.binary()
        )
        rows = to_struct_array(
            rank=pa.array(ranks, pa.int32()),
            score=pa.array(scores),
            ids=id_lists,
            round_trips=pc.equal(_decode_ids(self._model, id_lists), originals),
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), rows)

    def _closest(self, margins: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the N - 1 smallest score margins."""
        n_candidates = self._n_best - 1
        if len(margins) <= n_candidates:
            return np.arange(len(margins))
        return np.sort(np.argsort(margins, kind="stable")[:n_candidates])

    def _lattices(
        self, segments: pa.StringArray, sizes: np.ndarray, candidates: list[np.ndarray]
    ) -> Iterator[tuple[Lattice, int]]:
        """Yield the lattice and text index of each document's concatenated candidate segments."""
        offsets = lengths_to_offsets([sizes[selected].sum() for selected in candidates])
        for start, end in pairwise(
            [*find_run_starts(offsets[:-1] // _LATTICE_BYTES), len(candidates)]
        ):
            chunk = candidates[start:end]
            doc_offsets = lengths_to_offsets([*map(len, chunk)])
            lattice = Lattice(
                self._model, segments.take(np.concatenate(chunk)), doc_offsets
            )
            yield from ((lattice, text_index) for text_index in range(len(chunk)))


def _decode_ids(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, piece_offsets = to_utf8_buffer(model.surfaces.take(ids))
    text_offsets = piece_offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    texts = array_from_buffer(data, text_offsets, pa.binary())
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )
