"""Pack tokenised documents into training sequences, splitting only those that exceed capacity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loginlens.llm.batches import (
    TextFunction,
    array_from_buffer,
    lengths_to_offsets,
    positions_within_runs,
    to_struct_array,
    text_udf,
)
from loginlens.llm.packing_plan import Slot, plan_sequences, assign_slots
from loginlens.llm.segments import SEGMENT_CHUNK_BYTES, SegmentCache, split_segments
from loginlens.llm.vocabularies import load_tokenizer_definition
from loginlens.operators.sequences import RunningAggregate, Sequences
from loginlens.runtime import staged

_MIN_SLICE_ROWS = 250
_PIECES_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``, a binary of unsigned little-endian integers of ``id_bytes`` bytes each. Only a
    document's first piece can be shorter than the capacity.

    A null or empty text produces a single piece containing only ``eos_id``.
    Duplicate rows and rows with a null id are processed normally; other columns are ignored.
    """
    definition = load_tokenizer_definition(tokenizer_path)
    if (
        max(eos_id, *Tokenizer.from_str(definition).get_vocab().values())
        >= 256**id_bytes
    ):
        raise ValueError(
            f"The ids of {tokenizer_path} do not fit into {id_bytes} bytes."
        )
    definition_bc = documents.sparkSession.sparkContext.broadcast(definition)

    def create_chunker() -> TextFunction:
        return _DocumentChunker(
            definition_bc.value, capacity, eos_id, np.dtype(f"<u{id_bytes}")
        ).cut

    chunk_udf = text_udf(create_chunker, _PIECES_TYPE, SEGMENT_CHUNK_BYTES)
    return documents.select("doc_id", F.inline_outer(chunk_udf("text")))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming to minimise the sequence count.

    Sets of pieces that provably belong to an optimal packing are fixed first, and the rest are
    packed by best fit. Both steps use a length histogram of the whole corpus. Each piece is then
    assigned a slot by its rank among pieces of the same length, ordered by ``doc_id`` and
    ``piece``, so the result does not depend on the partitioning.

    Duplicate rows are packed separately, and pieces whose ``length`` is null or 0 are dropped.
    Existing ``sequence_id`` and ``offset`` columns are replaced and all others are preserved.
    Empty input gives empty output.
    """
    content = F.struct(pieces.colRegex("`(?i)(?!(sequence_id|offset)$).*`"))
    rows = staged(
        pieces.where(F.col("length") > 0).select(
            F.col("length").cast("long"),
            F.coalesce(F.col("doc_id"), F.lit(0)).alias("doc_id"),
            F.coalesce(F.col("piece"), F.lit(0)).alias("piece"),
            F.monotonically_increasing_id().alias("row_no"),
            content.alias("content"),
        )
    )
    histogram = dict(rows.groupBy("length").count().collect())
    slots = pieces.sparkSession.createDataFrame(
        list(assign_slots(plan_sequences(histogram, capacity))),
        ", ".join(f"{name} long" for name in Slot._fields),
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    sequence = F.col("first_sequence") + F.call_function(
        "div", rank_in_slot, F.col("per_sequence")
    )
    offset = F.col("first_offset") + rank_in_slot % F.col("per_sequence") * F.col(
        "length"
    )
    by_length = Sequences(
        rows, "length", ("doc_id", "piece", "row_no"), _MIN_SLICE_ROWS
    )
    return (
        by_length.with_running(rank=RunningAggregate("sum", F.lit(1)))
        # Safe to broadcast: the plan has a few patterns per length, so capacity bounds its size.
        .join(F.broadcast(slots), "length")
        .where((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .select("content.*", sequence.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class _DocumentChunker:
    def __init__(self, definition: str, capacity: int, eos_id: int, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._capacity = capacity
        self._end_id = eos_id
        self._id_type = id_type
        self._cache = SegmentCache(self._encode_segments)

    def cut(self, texts: pa.StringArray) -> pa.Array:
        segments, segment_offsets = split_segments(texts)
        tokens = self._cache.lookup(segments)
        offsets = tokens.offsets.to_numpy()[segment_offsets].astype(np.int64)
        ids = np.insert(tokens.flatten().to_numpy(), offsets[1:], self._end_id)

        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // self._capacity)
        piece_index = positions_within_runs(n_pieces)
        unused_capacity = np.repeat(n_pieces * self._capacity - n_tokens, n_pieces)
        start = np.maximum(piece_index * self._capacity - unused_capacity, 0)
        length = (piece_index + 1) * self._capacity - unused_capacity - start
        pieces = to_struct_array(
            piece=piece_index.astype(np.int32),
            start=start,
            length=length,
            ids=array_from_buffer(
                ids, lengths_to_offsets(length) * ids.itemsize, pa.binary()
            ),
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(n_pieces), pieces)

    def _encode_segments(self, segments: pa.StringArray) -> pa.Array:
        encoding = self._tokenizer.encode(
            segments.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(segments) + 1))
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, self._id_type))
