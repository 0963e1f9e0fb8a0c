"""End-to-end pipeline tests on a synthetic corpus with low-quality and duplicate documents."""

import random

import pytest

import corpus_pipeline
from loginlens.runtime import staged
from tests.llm.corpus import (
    documents,
    junk,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
)

CLEAN, JUNK = range(150), range(150, 200)
COPIES = range(200, 220)
SHORT = 220
LONG = 221
NULL = 222
EMPTY = 223


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(23)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [prose(rng, rng.randint(100, 400)) for _ in CLEAN] + [
        junk(rng) for _ in JUNK
    ]
    texts += [texts[n % 4] + " again" * (n % 3) for n in COPIES]
    texts += [prose(rng, 49), prose(rng, 30_000), None, ""]
    docs_df = documents(spark, texts)
    docs_df.union(docs_df.where("doc_id = 9")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in range(0, JUNK.stop, 2)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_extra_columns(spark, data_dir):
    docs_df = input_df = with_clashing_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = staged(stage(spark, docs_df, data_dir))
        assert (
            docs_df.dtypes == input_df.dtypes and docs_df.exceptAll(input_df).isEmpty()
        )
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    ids_after_classifier, ids_after_rules, ids_after_dedup = ids_by_stage
    assert set(ids_after_classifier) - {NULL, EMPTY} == {*CLEAN, *COPIES, SHORT, LONG}
    assert ids_after_rules == sorted([*CLEAN, 9, *COPIES, LONG])
    assert ids_after_dedup == [*CLEAN, LONG]

    packed_rows = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    assert (
        sorted(row.doc_id for row in packed_rows if row.piece == 0) == ids_after_dedup
    )
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, data_dir).collect()
    ) == to_sorted_tuples(packed_rows)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(spark, data_dir, stage):
    assert stage(spark, documents(spark, []), data_dir).collect() == []


def test_deduplication_and_packing_handle_null_empty_and_duplicate_rows(
    spark, data_dir
):
    docs_df = documents(
        spark, [None, "", "twice", "twice", "no id"], [1, 2, 3, 3, None]
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, docs_df, data_dir
    ).select("doc_id")
    assert to_sorted_tuples(deduplicated_df.collect()) == to_sorted_tuples(
        zip([1, 2, 3, None])
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).select(
        "doc_id", "length"
    )
    assert to_sorted_tuples(packed_df.collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (None, 3),
    ]
