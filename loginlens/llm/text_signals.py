"""Document-level quality signals for distinguishing prose from low-quality text."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from loginlens.llm.batches import to_struct_array, text_udf, to_utf8_buffer
from loginlens.llm.words import Words, factorize_pairs

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "n_repeat_words": "words within a run of three that occurs more than once",
    "n_lines": "lines that hold a word",
    "n_letters": "ASCII letters, and all characters outside ASCII",
    "n_exclamations": "exclamation marks",
    "n_plain_words": "words of letters alone, apart from quotes and ordinary punctuation",
    "n_upper_words": "words in capitals",
    "n_function_words": "common articles, prepositions and the like",
    "n_echo_words": "words that equal the word before them",
    "n_top_word": "occurrences of the most frequent word",
}

# The most common function words in English, German, French and Spanish, one language per line.
_FUNCTION_WORDS = """
    the of and to a in is that for it with as was on be by at this have from are
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur ne
    el y los del se las por con no una su para es al lo como
""".split()
_ORDINARY_PUNCTUATION = ".,;:?()\"'“”„‘’«»¿¡"
_ASCII_WHITE_SPACE = list(b" \t\n\v\f\r")
_LETTER_STARTS = [*string.ascii_letters.encode(), *range(0xC0, 0x100)]
_CONTINUATION_BYTES = list(range(0x80, 0xC0))


def text_signals_column(text: Column | str) -> Column:
    """Return a struct column of :data:`SIGNALS`. All fields are 0 for null or empty text."""

    def compute_signals_struct(texts: pa.StringArray) -> pa.Array:
        return to_struct_array(**compute_text_signals(texts, Words(texts)))

    return text_udf(
        lambda: compute_signals_struct, ", ".join(f"{name} long" for name in SIGNALS)
    )(text)


def compute_text_signals(texts: pa.StringArray, words: Words) -> dict[str, np.ndarray]:
    """Compute the :data:`SIGNALS` for a batch of texts and their tokenized words."""
    data, offsets = to_utf8_buffer(texts)
    byte_counts = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )
    n_excluded_bytes = byte_counts[:, _ASCII_WHITE_SPACE + _CONTINUATION_BYTES].sum(
        axis=1
    )
    trimmed_vocab = pc.utf8_trim(words.vocabulary, _ORDINARY_PUNCTUATION)
    n_lines, n_distinct_lines = _count_lines(texts)

    terms = words.terms()
    frequencies = np.bincount(terms)[terms]
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, words.owners, frequencies)
    trigram_repeat_rows = words.owners[
        _in_repeated_trigram(terms, frequencies > 1, words.owners)
    ]
    adjacent_repeat_rows = words.owners[1:][terms[1:] == terms[:-1]]
    return {
        "n_words": words.counts,
        "word_chars": np.diff(offsets) - n_excluded_bytes,
        "n_symbols": byte_counts[:, list(b"#*$%&|<>")].sum(axis=1),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": np.bincount(trigram_repeat_rows, minlength=len(texts)),
        "n_lines": n_lines,
        "n_letters": byte_counts[:, _LETTER_STARTS].sum(axis=1),
        "n_exclamations": byte_counts[:, list(b"!")].sum(axis=1),
        "n_plain_words": words.count(pc.utf8_is_alpha(trimmed_vocab)),
        "n_upper_words": words.count(pc.utf8_is_upper(trimmed_vocab)),
        "n_function_words": words.count(
            pc.is_in(trimmed_vocab, pa.array(_FUNCTION_WORDS))
        ),
        "n_echo_words": np.bincount(adjacent_repeat_rows, minlength=len(texts)),
        "n_top_word": n_top_word,
    }


def _count_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    rows = pc.list_parent_indices(line_lists).to_numpy()[has_word]
    codes = factorize_pairs(
        rows, lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    distinct_line_rows = rows[np.unique(codes, return_index=True)[1]]
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _in_repeated_trigram(
    terms: np.ndarray, is_repeated: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return a mask of words in repeated trigrams. A trigram can repeat only if all its words do."""
    starts = np.flatnonzero(
        is_repeated[:-2] & is_repeated[1:-1] & is_repeated[2:] & (rows[:-2] == rows[2:])
    )
    trigrams = factorize_pairs(
        factorize_pairs(terms[starts], terms[starts + 1]), terms[starts + 2]
    )
    starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(terms), bool)
    is_covered[starts] = is_covered[starts + 1] = is_covered[starts + 2] = True
    return is_covered
