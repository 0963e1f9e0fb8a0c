"""Extract the main text from web pages.

Each page is parsed into text blocks. A decision tree classifies each block as content or
boilerplate using its markup context and the word count and link density of it and its neighbours.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.batches import lengths_to_offsets, to_struct_array, text_udf
from loginlens.llm.decision_tree import Tree
from loginlens.llm.html_blocks import compute_block_features, extract_text_blocks
from loginlens.llm.html_examples import generate_labelled_pages

MAX_TRAINING_PAGES = 1000

_MAX_DEPTH = 8
_MIN_LEAF_BLOCKS = 2


def extract_main_text(pages_df: DataFrame, classifier: Tree | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_blocks`` and ``n_content_blocks`` per row.

    Parses the entire ``html``, however long or malformed, without a shuffle. Content blocks are
    joined with a single space; null, empty or content-free pages produce an empty string.
    Duplicate rows and rows with a null id or URL are processed normally, other columns are
    ignored, and empty input produces empty output. The default classifier is trained on the
    built-in labelled pages and breaks ties in favour of keeping a block.
    """
    tree = classifier or fit_block_classifier(generate_labelled_pages())

    def extract_batch(html_batch: pa.StringArray) -> pa.Array:
        page_blocks = [extract_text_blocks(html) for html in html_batch.to_pylist()]
        block_counts = np.array([len(blocks) for blocks in page_blocks])
        is_content = tree.predict(
            np.vstack([compute_block_features(blocks) for blocks in page_blocks])
        )
        content_blocks = list(
            map(
                list,
                map(
                    compress,
                    page_blocks,
                    np.split(is_content, lengths_to_offsets(block_counts)[1:-1]),
                ),
            )
        )
        return to_struct_array(
            text=pa.array(
                [" ".join(block.text for block in blocks) for blocks in content_blocks]
            ),
            n_blocks=block_counts,
            n_content_blocks=np.array([len(blocks) for blocks in content_blocks]),
        )

    schema = "text string, n_blocks long, n_content_blocks long"
    extracted_col = text_udf(lambda: extract_batch, schema)(F.make_valid_utf8("html"))
    extracted_df = pages_df.select("page_id", "url", extracted_col.alias("main"))
    return extracted_df.select("page_id", "url", "main.*")


def train_block_classifier(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> Tree:
    """Train a classifier on a DataFrame of ``html`` and ``content`` (the block texts to keep).

    Larger inputs are deterministically sampled down to ``max_pages`` rows. Rows with a null in
    either column are skipped. A tree trained on no blocks classifies everything as content.
    """
    sample_df = (
        labelled_df.select("html", "content")
        .dropna()
        .orderBy(F.xxhash64("html"), "content")
    )
    return fit_block_classifier(sample_df.limit(max_pages).collect())


def fit_block_classifier(examples: list[tuple[str, list[str]]]) -> Tree:
    """Fit the decision tree on pairs of page HTML and content block texts."""
    features = [compute_block_features([])]
    labels = []
    for html, content in examples:
        blocks = extract_text_blocks(html)
        features.append(compute_block_features(blocks))
        labels += [block.text in content for block in blocks]
    return Tree.fit(
        np.vstack(features), np.array(labels, bool), _MAX_DEPTH, _MIN_LEAF_BLOCKS
    )
