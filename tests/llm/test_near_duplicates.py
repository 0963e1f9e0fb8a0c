"""Compare near-duplicate detection, the Hamming join and connected components with brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loginlens.llm import near_duplicates as module
from loginlens.llm.components import EDGE_SCHEMA, connected_components
from loginlens.llm.hamming import MultiIndex, hamming_components
from loginlens.llm.jobs import NEAR_DUPLICATE
from loginlens.llm.linking import merge_tile_components
from loginlens.llm.minhash import compute_shingle_sets, compute_signatures
from loginlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from loginlens.llm.rare_shingles import rare_shingle_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
    words,
)


def compute_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_non_root_pairs(roots):
    return sorted((node, root) for node, root in roots.items() if node != root)


def shingles(text):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def classes(texts, percent):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = compute_component_roots(shingle_sets, edges)
    return [(i, len(shingle_sets[i]), root, i == root) for i, root in roots.items()]


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.randrange(10**6)}"
    return edited


@settings(max_examples=200, deadline=None, database=None)
@given(seed=st.integers(0, 2**32), density=st.floats(0, 0.5))
def test_tile_components_match_all_pairs_comparison(seed, density):
    rng = np.random.default_rng(seed)
    tiles = np.sort(rng.integers(4, size=40))
    is_passive = np.concatenate(
        [np.sort(rng.random((tiles == t).sum()) < 0.4) for t in range(4)]
    )
    adjacency = rng.random((40, 40)) < density
    edges = [
        (a, b)
        for a, b in combinations(range(40), 2)
        if adjacency[a, b] and tiles[a] == tiles[b] and not is_passive[a]
    ]
    tile_starts = np.unique(tiles, return_index=True)[1]
    roots = merge_tile_components(
        tile_starts,
        np.arange(40),
        is_passive,
        lambda left, right: adjacency[left, right],
    )
    assert compute_component_roots(
        range(40), enumerate(roots)
    ) == compute_component_roots(range(40), edges)


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(11)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(450, 700) if leaf != 500),
    ]
    edges += [rng.sample(range(1000, 1300), 2) for _ in range(200)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    result_df = connected_components(edges_df, links_per_task=250)
    assert sorted(result_df.collect()) == get_non_root_pairs(
        compute_component_roots(range(1300), edges)
    )


@pytest.mark.parametrize("index", [MultiIndex(4, 3, 1), MultiIndex(2, 5, 2, bits=16)])
def test_hamming_join_matches_exactly_the_pairs_within_radius(
    spark, index, short_slices
):
    rng = np.random.default_rng(12)
    signatures = []
    for distance in [index.radius, index.radius + 1] * 12:
        # Mismatches spread evenly across chunks are the worst case for the index.
        chunk_positions = np.arange(index.length).reshape(index.n_chunks, -1)
        positions = rng.permuted(rng.permutation(chunk_positions), axis=1).T.ravel()[
            :distance
        ]
        original = rng.integers(256, size=index.length, dtype=index.position_type)
        signatures += [original, original + np.isin(range(index.length), positions)]
    hot_bucket = rng.integers(256, size=(60, index.length), dtype=index.position_type)
    hot_bucket[:, : index.chunk_length - index.chunk_errors] = 0
    hot_bucket[:, -3:] %= 4
    signatures += list(hot_bucket)

    pairs = combinations(range(len(signatures)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (signatures[a] != signatures[b]).sum() <= index.radius
    ]
    signatures_df = spark.createDataFrame(
        [*enumerate(map(bytes, signatures))], "id long, signature binary"
    )
    result_df = hamming_components(signatures_df, index, block_rows=8)
    assert (0, 1) in edges and (2, 3) not in edges
    assert sorted(result_df.collect()) == get_non_root_pairs(
        compute_component_roots(range(len(signatures)), edges)
    )


def test_signature_distances_match_binomial_mean_and_variance():
    rng = random.Random(13)
    originals = [[f"w{rng.random()}" for _ in range(204)] for _ in range(400)]
    texts = [
        " ".join(text)
        for original in originals
        for text in (original[:-15], original[15:])
    ]
    signatures = compute_signatures(compute_shingle_sets(pa.array(texts), 5), 120)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(120 * 0.15, rel=0.04)
    assert distances.var() == pytest.approx(120 * 0.15 * 0.85, rel=0.2)
    assert NEAR_DUPLICATE.miss_probability < 1e-6


def test_handles_large_cluster_transitive_chain_and_threshold_boundary(spark):
    rng = random.Random(14)
    base = words(rng, 150)
    distinct_words = [f"w{i}" for i in range(104)]
    texts = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 3, 4]))
        for _ in range(150)
    ]
    chain = [words(rng, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts += [
        *chain,
        distinct_words,
        distinct_words[:89],
        distinct_words[::-1],
        distinct_words[::-1][:88],
    ]
    texts += [base[:60] + words(rng, 40) for _ in range(30)]
    texts = rng.sample([" ".join(text) for text in texts], len(texts))

    config = SimilarityConfig(85, index=NEAR_DUPLICATE.index, block_rows=16)
    result_df = near_duplicates(documents(spark, texts), config)
    assert sorted(result_df.collect()) == classes(texts, 85)


@pytest.mark.parametrize("percent", [80, 85])
def test_rare_shingle_components_never_split_near_duplicates(
    spark, percent, short_slices
):
    rng = random.Random(percent)
    texts = []
    for _ in range(150):
        base = [f"w{rng.random()}" for _ in range(rng.choice([9, 24, 44, 104]))]
        texts += [
            base,
            apply_random_edits(rng, base, rng.choice([0, 0, 1]))[rng.randrange(8) :],
        ]
    texts = [" ".join(text) for text in texts]
    members_df = documents(spark, texts).selectExpr(
        "0 AS group", "doc_id AS id", "text"
    )
    component_by_id = dict(rare_shingle_components(members_df, 5, percent).collect())
    for doc_id, _, root, _ in classes(texts, percent):
        assert component_by_id.get(doc_id, doc_id) == component_by_id.get(root, root)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(21)
    template = [f"t{i}" for i in range(124)]
    pages = [template + [f"w{rng.random()}" for _ in range(15)] for _ in range(200)]
    texts = [" ".join(page) for page in pages + [page[:-2] for page in pages[:40]]]

    max_group_sizes = []
    original_connect = module.connect_the_rest

    def connect_spy(members_df, *args):
        max_group_sizes.append(
            members_df.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return original_connect(members_df, *args)

    monkeypatch.setattr(module, "connect_the_rest", connect_spy)
    config = SimilarityConfig(85, index=NEAR_DUPLICATE.index, block_rows=16)
    result_df = near_duplicates(documents(spark, texts), config)
    assert sorted(result_df.collect()) == classes(texts, 85)
    assert max_group_sizes == [2]


def test_handles_edge_case_short_and_long_texts(spark):
    long_text = prose(random.Random(15), 100_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A b\tC",
        " a B c",
        "a b",
        "É",
        "é",
        long_text,
        long_text + "x",
    ]
    result_df = near_duplicates(with_clashing_columns(documents(spark, texts)))
    assert sorted(result_df.collect()) == classes(texts, 80)


def test_keeps_one_row_per_cluster_when_ids_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(module, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(16)
    first, second = prose(rng), prose(rng)
    texts = [
        first + " more",
        first,
        second,
        second,
        "one text",
        "another",
        None,
        None,
        first,
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [1, 2, 3, 3, 4, 4, 5, 6, None])
    )
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert to_sorted_tuples(
        [row.doc_id] for row in deduplicated_rows
    ) == to_sorted_tuples(zip([1, 3, 4, 5, 6, None]))
    assert set(deduplicated_rows) <= set(docs_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_rejects_index_too_strict_for_similarity_threshold():
    with pytest.raises(ValueError, match="too strict"):
        SimilarityConfig(min_percent=60)
