"""Whitespace tokenization and dictionary encoding for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loginlens.llm.batches import lengths_to_offsets


class Words:
    """Dictionary-encoded words of a batch of texts, split on ASCII whitespace, in input order.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. ``counts`` holds the
    number of words in each text.
    """

    def __init__(self, texts: pa.StringArray):
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Drop the empty strings produced by leading or trailing whitespace.
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        self.vocabulary = encoded.dictionary
        self.codes = codes[is_word].astype(np.int64)
        self.owners = np.repeat(
            np.arange(len(texts)), word_lists.value_lengths().to_numpy()
        )[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def count(self, vocabulary_mask: pa.BooleanArray) -> np.ndarray:
        """Count the words in each text that are selected by ``vocabulary_mask``."""
        word_mask = vocabulary_mask.to_numpy(zero_copy_only=False)[self.codes]
        return np.bincount(self.owners[word_mask], minlength=len(self.counts))

    def terms(self) -> np.ndarray:
        """Return a term id for each word, shared only by identical words within the same text."""
        term_ids = np.arange(len(self.codes))
        term_id_by_code = np.empty(len(self.vocabulary), np.int64)
        for start, end in pairwise(lengths_to_offsets(self.counts).tolist()):
            codes = self.codes[start:end]
            term_id_by_code[codes] = term_ids[start:end]
            term_ids[start:end] = term_id_by_code[codes]
        return term_ids

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike codes, hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a 0-based id to each distinct pair of 31-bit codes, in order of first appearance."""
    pairs = pa.array(left.astype(np.int64) << 32 | right)
    return pairs.dictionary_encode().indices.to_numpy()
