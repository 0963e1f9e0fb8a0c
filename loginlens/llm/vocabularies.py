"""Tokenizer file loading. Files are read on the driver, so executors need no local copy."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from loginlens.llm.segments import split_segments

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Covers the cases where a tokenizer might merge across a word boundary.
_SEGMENTATION_PROBE_TEXT = (
    "It's one of the  12 ends.\nNew\n\n line;\r\n\tx = (y), e.g., www.a.org \n"
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name))


def load_tokenizer_definition(path: str) -> str:
    """Load a ``tokenizers`` file and return its JSON with truncation and padding disabled.

    Raises ``ValueError`` if splitting a probe text into segments changes its tokenization.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " ".join([*added_tokens, _SEGMENTATION_PROBE_TEXT])
    texts = [probe, *split_segments(pa.array([probe]))[0].to_pylist()]
    full_ids, *segment_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    if full_ids != [token_id for ids in segment_ids for token_id in ids]:
        raise ValueError(f"The tokens of {path} reach across the ends of words.")
    return tokenizer.to_str()
