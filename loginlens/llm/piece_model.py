"""Array representation of a SentencePiece vocabulary."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# Scores are fixed-point multiples of this unit, so sums and ties are exact.
SCORE_UNIT = 2.0**-20

_SPACE_MARK = "▁"
_FALLBACK_PENALTY = 10


@dataclass(frozen=True)
class PieceModel:
    """Surface forms as bytes (``surfaces``) and log-probabilities, indexed by piece id.

    The pieces are also stored in a byte-level trie. Each edge has the key ``256 * node + byte``;
    ``branch_keys`` holds the sorted keys and ``branch_nodes`` the corresponding child nodes.
    ``node_pieces`` holds the id of the piece that ends at each node, or -1.
    """

    surfaces: pa.BinaryArray
    scores: np.ndarray
    is_one_character: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    branch_keys: np.ndarray
    branch_nodes: np.ndarray
    node_pieces: np.ndarray

    @classmethod
    def load(cls, path: str, ranks_as_zipf: bool = True) -> PieceModel:
        """Load a lossless model, which must have byte fallback and must not normalise text.

        A unigram model's scores are log-probabilities. A BPE model stores merge ranks instead,
        which ``ranks_as_zipf`` converts to log-probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        preserves_text = (
            processor.normalize("ﬁ  A ").replace(_SPACE_MARK, " ") == " ﬁ  A "
        )
        if not (preserves_text and all(map(processor.is_byte, byte_ids))):
            raise ValueError(
                f"{path} must have byte fallback and must not normalise text."
            )

        checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in checks)
        ]
        texts = {
            i: processor.id_to_piece(i).replace(_SPACE_MARK, " ") for i in normal_ids
        }
        piece_bytes = {piece: text.encode() for piece, text in texts.items()}
        surfaces = piece_bytes | {
            piece: bytes([byte]) for byte, piece in enumerate(byte_ids)
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()

        scores = np.array([processor.get_score(piece) for piece in ids])
        if ranks_as_zipf and np.array_equal(scores, np.rint(scores)):
            frequencies = 1 / np.arange(1, len(normal_ids) + 1)
            ids_by_rank = np.array(normal_ids)[
                np.argsort(-scores[normal_ids], kind="stable")
            ]
            scores[ids_by_rank] = np.log(frequencies / frequencies.sum())
        scores[byte_ids] = scores[normal_ids].min() - _FALLBACK_PENALTY
        return cls(
            pa.array([surfaces.get(piece, b"") for piece in ids], pa.binary()),
            np.rint(scores / SCORE_UNIT).astype(np.int64),
            np.array([len(texts.get(piece, "")) == 1 for piece in ids]),
            np.array(byte_ids, np.int32),
            processor.unk_id(),
            *_build_trie(piece_bytes),
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 if the trie has no such edge."""
        keys = 256 * nodes + next_bytes
        indices = np.minimum(
            np.searchsorted(self.branch_keys, keys), len(self.branch_keys) - 1
        )
        return np.where(
            self.branch_keys[indices] == keys, self.branch_nodes[indices], 0
        )


def _build_trie(
    piece_bytes: dict[int, bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    branches, terminal_nodes = {}, []
    for surface in piece_bytes.values():
        node = 0
        for byte in surface:
            node = branches.setdefault(256 * node + byte, len(branches) + 1)
        terminal_nodes.append(node)
    node_pieces = np.full(len(branches) + 1, -1, np.int32)
    node_pieces[terminal_nodes] = list(piece_bytes)
    keys, nodes = np.array(sorted(branches.items()), np.int32).T
    return keys.copy(), nodes.copy(), node_pieces
