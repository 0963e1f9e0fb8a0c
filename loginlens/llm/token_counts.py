"""Exact BPE token counting with a fast path that skips merges for single-token words."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loginlens.llm.batches import lengths_to_offsets, text_udf
from loginlens.llm.segments import SEGMENT_CHUNK_BYTES, SegmentCache, split_segments
from loginlens.llm.vocabularies import load_tokenizer_definition


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full ``text``, without a shuffle.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token in
    the text counts as one. Null and empty texts have 0 bytes and 0 tokens. Duplicate rows and rows
    with a null id are counted as usual. Extra columns are ignored, and empty input returns an empty
    result.
    """
    definition = load_tokenizer_definition(tokenizer_path)
    broadcast_args = documents.sparkSession.sparkContext.broadcast(
        (
            definition,
            find_single_token_pretokens(definition),
            _compile_special_token_pattern(definition),
        )
    )
    count_udf = text_udf(
        lambda: TokenCounter(*broadcast_args.value).count, "long", SEGMENT_CHUNK_BYTES
    )
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        count_udf("text").alias("n_tokens"),
    )


def find_single_token_pretokens(definition: str) -> frozenset[str]:
    """Return the pre-tokens that encode to a single token, verified by running the BPE merges.

    Vocabulary membership is not sufficient: an earlier merge can make an entry unreachable.
    """
    tokenizer = Tokenizer.from_str(definition)
    model = tokenizer.model
    suffix = model.end_of_word_suffix or ""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    words = (entry.removesuffix(suffix) for entry in vocab if entry.endswith(suffix))
    return frozenset(word for word in words if len(model.tokenize(word)) == 1)


class TokenCounter:
    """Counts tokens, skipping BPE merges for pre-tokens known to encode to a single token."""

    def __init__(
        self,
        definition: str,
        single_token_pretokens: frozenset[str],
        special_pattern: re.Pattern,
    ):
        tokenizer = Tokenizer.from_str(definition)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._proven = single_token_pretokens
        self._specials = special_pattern
        self._cache = SegmentCache(self._count_segments)

    def count(self, texts: pa.StringArray) -> pa.Array:
        """Return the number of tokens in each text."""
        segments, offsets = split_segments(texts)
        return pa.array(
            np.diff(
                lengths_to_offsets(self._cache.lookup(segments).to_numpy())[offsets]
            )
        )

    def _count_segments(self, segments: pa.StringArray) -> pa.Array:
        return pa.array(map(self._count_segment, segments.to_pylist()), pa.int32())

    def _count_segment(self, segment: str) -> int:
        text_parts = self._specials.split(segment)
        total = len(text_parts) - 1
        for part in text_parts:
            for pre_token, _ in self._pre_tokenise(self._normalise(part)):
                total += 1 if pre_token in self._proven else len(self._merge(pre_token))
        return total


def _compile_special_token_pattern(definition: str) -> re.Pattern:
    """Compile a regex that matches the tokenizer's added tokens at any position, longest first."""
    added_tokens = json.loads(definition)["added_tokens"]
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[option] for token in added_tokens for option in unsupported_options):
        raise ValueError("Added tokens must match exactly as they are written.")
    literals = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return re.compile("|".join(map(re.escape, literals)) or "(?!)")
