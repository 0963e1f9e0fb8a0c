"""Validate job output on the sample tables against reference SQL or the tokenizers library."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loginlens.llm import jobs, jobs_sql
from loginlens.llm.vocabularies import resolve_vocabulary_path
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS_SQL),
        (jobs.duplicate_classes, jobs_sql.DUPLICATE_CLASSES_SQL),
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS_SQL),
    ],
    ids=["nearest_embeddings", "duplicate_classes", "url_verdicts"],
)
def test_job_matches_reference_sql(spark, medium_sample, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{medium_sample}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table().to_pylist()
    assert expected
    assert_same_rows(job(spark, medium_sample), expected)


def test_packing_manifest_matches_reference_checksums_with_minimal_padding(
    spark, small_sample
):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    token_ids = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 0], "<u4")
        for row in pq.read_table(f"{small_sample}/documents.parquet").to_pylist()
    }
    rows = jobs.packing_manifest(spark, small_sample).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert (
        len({row.sequence_id for row in rows})
        <= 1.02 * total_tokens / jobs.CONTEXT_TOKENS + 1
    )
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )


def test_segmentations_round_trip_for_all_documents(spark, small_sample):
    rows = jobs.best_segmentations(spark, small_sample).drop("ids").toPandas()
    assert (
        rows.doc_id.nunique()
        == pq.read_metadata(f"{small_sample}/documents.parquet").num_rows
    )
    assert rows.round_trips.all()
    assert (
        rows.sort_values("rank").groupby("doc_id").score.is_monotonic_decreasing.all()
    )
