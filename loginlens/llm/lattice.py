"""Subword segmentation lattices with Viterbi decoding and n-best path search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from loginlens.llm.batches import (
    positions_within_runs,
    find_run_starts,
    to_struct_array,
    to_utf8_buffer,
)
from loginlens.llm.piece_model import PieceModel

NO_ALTERNATIVE = np.iinfo(np.int64).max


class Lattice:
    """Segmentation lattices for a batch of texts, with their forward Viterbi scores.

    Each text is one of the ``segments`` or, if ``bounds`` is given, the segments between two
    consecutive bounds. Pieces never cross segment boundaries.

    Text ``t`` has a node before and after each byte, from ``first_nodes[t]`` to ``last_nodes[t]``.
    Edge ``e`` is the piece ``pieces[e]`` from ``sources[e]`` to ``targets[e]``, and edges are
    sorted by target. ``forward`` holds the score of the best path to each node.
    """

    def __init__(
        self,
        model: PieceModel,
        segments: pa.StringArray,
        bounds: np.ndarray | None = None,
    ):
        data, segment_offsets = to_utf8_buffer(segments)
        text_offsets = segment_offsets if bounds is None else segment_offsets[bounds]
        text_lengths = np.diff(text_offsets)
        text_indices = np.arange(len(text_offsets) - 1)
        byte_to_text = np.repeat(text_indices, text_lengths)
        starts, lengths, piece_ids = _find_piece_matches(
            model, data, np.repeat(segment_offsets[1:], np.diff(segment_offsets))
        )
        order = np.argsort(starts + lengths, kind="stable")

        self.first_nodes = text_offsets[:-1] + text_indices
        self.last_nodes = text_offsets[1:] + text_indices
        self.sources = (starts + byte_to_text[starts])[order]
        self.targets = self.sources + lengths[order]
        self.pieces = piece_ids[order]
        self.scores = model.scores[self.pieces]
        self._depths = positions_within_runs(text_lengths + 1)
        self._incoming = np.searchsorted(self.targets, np.arange(len(self._depths) + 1))
        self.forward = self._viterbi()

    def best_paths(self) -> pa.StructArray:
        """Return each text's best path: ``ids``, ``score`` and ``lead`` over the second best."""
        loss = self.forward[self.targets] - self.forward[self.sources] - self.scores
        optimal_edges = np.flatnonzero(loss == 0)
        selected_edges = optimal_edges[find_run_starts(self.targets[optimal_edges])]
        best_edge = np.zeros(len(self.forward), np.int64)
        best_edge[self.targets[selected_edges]] = selected_edges
        loss[selected_edges] = NO_ALTERNATIVE
        min_loss = np.full(len(self.forward), NO_ALTERNATIVE)
        np.minimum.at(min_loss, self.targets, loss)

        is_on_path = np.zeros(len(self.forward), bool)
        nodes = self.last_nodes
        while len(nodes := nodes[self._depths[nodes] > 0]):
            is_on_path[nodes] = True
            nodes = self.sources[best_edge[nodes]]
        path = np.flatnonzero(is_on_path)
        offsets = np.searchsorted(path, [*self.first_nodes, len(self.forward)])
        min_loss[~is_on_path] = NO_ALTERNATIVE
        return to_struct_array(
            ids=pa.ListArray.from_arrays(offsets, self.pieces[best_edge[path]]),
            score=self.forward[self.last_nodes],
            lead=np.minimum.reduceat(min_loss, self.first_nodes),
        )

    def paths(self, text_index: int) -> Iterator[tuple[int, list[int]]]:
        """Yield the score and edges of each path through a text, in descending score order.

        A* extends paths backwards from the end. The forward score of a partial path's first node
        is an exact heuristic for the remainder, so no expansion is wasted. Ties are broken in
        favour of the path closest to the start.
        """
        first = int(self.first_nodes[text_index])
        last = int(self.last_nodes[text_index])
        incoming = self._incoming[first : last + 2].tolist()
        edges = slice(incoming[0], incoming[-1])
        sources = (self.sources[edges] - first).tolist()
        scores = self.scores[edges].tolist()
        forward = self.forward[first : last + 1].tolist()

        tiebreaker = count()
        heap = [(-forward[-1], last - first, next(tiebreaker), 0, None)]
        while heap:
            _, node, _, suffix_score, tail = heapq.heappop(heap)
            if node == 0:
                yield suffix_score, _linked_edges_to_list(tail)
            for edge in range(incoming[node], incoming[node + 1]):
                source = sources[edge - edges.start]
                new_score = suffix_score + scores[edge - edges.start]
                bound = forward[source] + new_score
                heapq.heappush(
                    heap, (-bound, source, next(tiebreaker), new_score, (edge, tail))
                )

    def _viterbi(self) -> np.ndarray:
        """Compute forward scores one byte position at a time, vectorized across all texts."""
        forward = np.where(self._depths == 0, 0, -NO_ALTERNATIVE)
        depths = self._depths[self.targets]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        sources = self.sources[order]
        targets = self.targets[order]
        scores = self.scores[order]
        for start, end in pairwise([*find_run_starts(depths[order]), len(order)]):
            np.maximum.at(
                forward,
                targets[start:end],
                forward[sources[start:end]] + scores[start:end],
            )
        return forward


def _find_piece_matches(
    model: PieceModel, data: np.ndarray, segment_ends: np.ndarray
) -> list[np.ndarray]:
    """Return the start, length and id of every piece match within a segment, longest first.

    Characters with no piece of their own use byte fallback, so every text has a path.
    """
    matches, has_piece = [], np.zeros(len(data), bool)
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int32)
    length = 0
    while len(starts):
        nodes = model.step(nodes, data[starts + length])
        length += 1
        piece_ids = model.node_pieces[nodes]
        match_starts = starts[piece_ids >= 0]
        piece_ids = piece_ids[piece_ids >= 0]
        matches.append((match_starts, np.full(len(match_starts), length), piece_ids))
        has_piece[
            match_starts[model.is_one_character[piece_ids], None] + np.arange(length)
        ] = True
        can_extend = (nodes > 0) & (starts + length < segment_ends[starts])
        starts = starts[can_extend]
        nodes = nodes[can_extend]
    fallback_starts = np.flatnonzero(~has_piece)
    matches.append(
        (
            fallback_starts,
            np.full(len(fallback_starts), 1),
            model.byte_ids[data[fallback_starts]],
        )
    )
    return [np.concatenate(column[::-1]) for column in zip(*matches)]


def _linked_edges_to_list(tail: tuple | None) -> list[int]:
    edges = []
    while tail:
        edge, tail = tail
        edges.append(edge)
    return edges
