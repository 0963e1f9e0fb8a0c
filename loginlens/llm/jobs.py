"""Jobs that run each operator with its production settings on tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.cotraining import score_quality
from loginlens.llm.hamming import MultiIndex
from loginlens.llm.html_extraction import extract_main_text
from loginlens.llm.near_duplicates import SimilarityConfig, near_duplicates
from loginlens.llm.packing import pack_pieces, tokenize_into_pieces
from loginlens.llm.piece_model import PieceModel
from loginlens.llm.quality_rules import evaluate_quality_rules
from loginlens.llm.sentence_pieces import PieceCodec
from loginlens.llm.token_counts import count_tokens
from loginlens.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, evaluate_url_rules
from loginlens.llm.vector_search import ApproximationFile
from loginlens.llm.vocabularies import resolve_vocabulary_path

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
NEAR_DUPLICATE = SimilarityConfig(
    min_percent=85, index=MultiIndex(n_chunks=20, chunk_length=6)
)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def best_segmentations(
    spark: SparkSession,
    data_dir: str,
    n_best: int = 3,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's n-best SentencePiece segmentations, each decoded back to text."""
    model = PieceModel.load(
        resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return PieceCodec(spark, model).encode(
        read_table(spark, data_dir, "documents"), n_best
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text signals and estimate its quality from weighted rule votes."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run exact k-NN for every ``query_every``-th embedding in fixed point (8 fractional bits)."""

    def to_fixed_point(component):
        scaled = component.cast("double") * 256
        # Unlike floor(), this returns a double, so infinities and NaN remain detectable.
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")

    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("embedding")
    )
    queries_df = vectors_df.where(F.col("vec_id") % query_every == 0)
    matches_df = ApproximationFile.build(vectors_df).search(queries_df, k)
    return matches_df.withColumn("score", F.col("score").try_cast("long"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return near_duplicates(read_table(spark, data_dir, "documents"), NEAR_DUPLICATE)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    tokenizer_path = resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    rules_df = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    return evaluate_url_rules(read_table(spark, data_dir, "pages"), rules_df)


def tokenize_to_context_pieces(
    documents_df: DataFrame, id_bytes: int, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split their token ids into pieces that fit the context window."""
    tokenizer_path = resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    return tokenize_into_pieces(
        documents_df, tokenizer_path, CONTEXT_TOKENS, END_OF_DOCUMENT_ID, id_bytes
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    documents_df = read_table(spark, data_dir, "documents")
    pieces_df = tokenize_to_context_pieces(
        documents_df, id_bytes=4, tokenizer_dir=tokenizer_dir
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality by semi-supervised learning."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
