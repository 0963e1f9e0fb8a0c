"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the input table directory. All stages process texts without truncation and return an
empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginlens.llm.cotraining import filter_by_classifier
from loginlens.llm.jobs import CONTEXT_TOKENS, tokenize_to_context_pieces, read_table
from loginlens.llm.near_duplicates import drop_near_duplicates
from loginlens.llm.packing import pack_pieces
from loginlens.llm.quality_rules import filter_by_rules
from loginlens.runtime import staged


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the co-trained classifier predicts to be high quality.

    Retained rows are unchanged, including duplicates and extra columns. Null text is scored as an
    empty string. The 0.5 threshold is inclusive, and all rows are kept if no labels are usable.
    """
    return filter_by_classifier(docs, read_table(spark, sf_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base check and the weighted vote of the quality rules.

    Retained rows are unchanged, including duplicates and extra columns. Null and empty texts are
    dropped as too short. The 0.5 probability threshold is inclusive.
    """
    return filter_by_rules(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% shingle overlap, keeping the smallest id in each cluster.

    Retained rows are unchanged, including extra columns, and duplicate rows are kept once. Texts
    without words and rows with a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its 16-bit token ids and position in a sequence.

    Every row is packed in full, including duplicates. Null or empty text yields only the end token,
    and extra columns are dropped. Pieces of equal length are placed in id order.
    """
    return pack_pieces(tokenize_to_context_pieces(docs, id_bytes=2), CONTEXT_TOKENS)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
