"""Split large candidate groups by prefix filtering, without separating any similar pair.

Pages built from the same template have similar signatures, but few are near duplicates. With each
text's shingles sorted by ascending document frequency, the first shingle that two similar texts
share must come early enough for the required overlap to fit in both (Xiao, Wang, Lin and Yu, 2008).
Texts are therefore linked only by their rarest shingles; template shingles fall outside the prefix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.llm.batches import lengths_to_offsets, text_udf
from loginlens.llm.components import connected_components
from loginlens.llm.minhash import compute_shingle_sets
from loginlens.operators.salting import salted_left_join
from loginlens.runtime import staged


def rare_shingle_components(
    members: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Split groups into components, keeping pairs with Jaccard >= ``min_percent`` together.

    ``members`` must have a ``group``, a unique ``id`` and a ``text`` with at least one word. The
    cost is linear in the number of shingles, and pairs are never enumerated.
    """
    shingles = staged(_explode_shingles(members, shingle_words))
    doc_freqs = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    window = Window.partitionBy("id")
    size, max_overlap = F.col("size"), F.col("room")
    prefixes = staged(
        salted_left_join(shingles, doc_freqs, "shingle", spread_by="id")
        .withColumn("size", F.count("*").over(window))
        .withColumn(
            "room", size + 1 - F.row_number().over(window.orderBy("holders", "shingle"))
        )
        .where(F.col("holders").isNotNull() & (100 * max_overlap >= min_percent * size))
        # The smaller text of a pair must share a higher fraction of its shingles than the larger.
        .withColumn(
            "suits_smaller", (100 + min_percent) * max_overlap >= 2 * min_percent * size
        )
        .select("id", "shingle", "suits_smaller")
    )
    min_ids = (
        prefixes.where("suits_smaller")
        .groupBy("shingle")
        .agg(F.min("id").alias("leader"))
    )
    edges = (
        salted_left_join(prefixes, min_ids, "shingle", spread_by="id")
        .where(F.col("id") != F.col("leader"))
        .select(
            F.greatest("id", "leader").alias("id"),
            F.least("id", "leader").alias("root"),
        )
    )
    return connected_components(edges.distinct())


def _explode_shingles(members: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per ``id`` and ``shingle``, hashed with its group to keep groups disjoint."""

    def build_shingle_lists(texts: pa.StringArray) -> pa.Array:
        sets = compute_shingle_sets(texts, shingle_words)
        offsets = lengths_to_offsets([len(s) for s in sets])
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    shingle = F.explode_outer(
        text_udf(lambda: build_shingle_lists, "array<long>")("text")
    )
    exploded = members.select("id", "group", shingle.alias("shingle"))
    return exploded.select("id", F.xxhash64("group", "shingle").alias("shingle"))
