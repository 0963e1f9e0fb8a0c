"""Builders for test corpora. All clean and low-quality text here is synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id root group row version signals content metadata target kept rank score ids length piece "
    "key host path rule verdict slice_no row_no vector cells salt address original outcome"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "  two  spaces ,and\n\n lines.\r\n",
    "It's 1,234.5 o'clock; we'll see...e.g.,this",
    "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|>",
    "nb\u00a0 sp\u2028 line\u3000 wide\x85 next\x1c sep\u200b zero \u00a0x",
    "e\u0301 \u0301 İSTANBUL ΟΔΟΣ ǅ ﬁ ẞ",
    "漢字かな 한국어 🙂👩‍👩‍👧 \U000e0041 \U0010fffd",
    "under▁score ▁ \x00 nul",
    "x" * 3000,
]

_SYLLABLES = "ba de fi go lu mar nes ol pra qui ren sto tu ver wil".split()
_FUNCTION_WORDS = "the of and to a in is that for it".split()


def words(draw: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words, about a third of them English stop words."""
    return [
        (
            draw.choice(_FUNCTION_WORDS)
            if draw.random() < 0.33
            else "".join(draw.choices(_SYLLABLES, k=draw.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(draw: random.Random, count: int = 120) -> str:
    """Generate clean text with ``count`` words."""
    separators = [" ", ", ", ". ", ".\n"]
    weights = [30, 2, 2, 1]
    return "".join(
        word + draw.choices(separators, weights)[0] for word in words(draw, count)
    )


def junk(draw: random.Random, count: int = 120) -> str:
    """Generate low-quality text using one of four corruption patterns."""
    clean_words = words(draw, count)
    return draw.choice(
        [
            " ".join(word + draw.choice("#$%&") * 3 for word in clean_words),
            " ".join(word.upper() + "!!" for word in clean_words),
            " | ".join(word for word in clean_words if len(word) > 4),
            " ".join(word for word in clean_words[:3] for _ in range(count // 3)),
        ]
    )


def documents(spark, texts, ids=None):
    """Create a documents DataFrame, with IDs starting at 0 unless ``ids`` is given."""
    rows = [
        (doc_id, text, "en", f"source{index % 3}", None if text is None else len(text))
        for index, (doc_id, text) in enumerate(
            zip(ids or range(len(texts)), texts, strict=True)
        )
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def with_clashing_columns(df):
    """Add columns whose names could collide with an operator's internal columns."""
    extra_columns = (name for name in CLASHING_COLUMNS if name not in df.columns)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
