import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from ordermill.llm import queries
from ordermill.llm.batches import sizes_to_bounds
from ordermill.llm.components import connected_components
from ordermill.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from ordermill.llm.partenum import SignatureScheme, ShingleSets, SimilarityConfig
from ordermill.llm.queries_sql import JACCARD_JOIN_SQL
from tests.llm.corpus import (
    row_multiset,
    make_documents,
    random_text,
    very_long_text,
    with_clashing_columns,
)
from tests.support import assert_tables_equal, run_sql


def smallest_reachable(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_jaccard_join(texts: list[str], similarity: SimilarityConfig) -> Counter:
    size = similarity.shingle_words
    shingle_sets = [
        {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))}
        for w in map(str.split, texts)
    ]
    edges = [
        (left_id, right_id)
        for left_id, a in enumerate(shingle_sets)
        for right_id, b in enumerate(shingle_sets[:left_id])
        if 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    labels = smallest_reachable(range(len(shingle_sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return Counter(
        (doc_id, len(shingles), labels[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    )


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_signature_overlap_exceeds_spare_count_at_threshold(percent):
    scheme = SignatureScheme(percent)
    rng = np.random.default_rng(percent)
    for overlap in [*range(1, 120), *rng.integers(120, 3000, 60)]:
        union = rng.integers(0, 2**64, overlap * 100 // percent, np.uint64)
        for split_index in {overlap, (overlap + len(union)) // 2}:
            pair = [
                np.sort(union[:split_index]),
                np.sort(np.concatenate([union[:overlap], union[split_index:]])),
            ]
            small, large = (
                ShingleSets(shingles, sizes_to_bounds([len(shingles)]))
                for shingles in pair
            )
            small_signatures = set(scheme.signatures(small, False)[0])
            assert any(
                len(small_signatures & set(scheme.signatures(large, is_probe)[0]))
                > max(
                    scheme.spare(small.sizes, False),
                    scheme.spare(large.sizes, is_probe),
                    0,
                )
                for is_probe in (False, True)
            )


def test_query_matches_reference_sql(spark, data_dir):
    assert_tables_equal(
        queries.jaccard_join(spark, data_dir), run_sql(data_dir, JACCARD_JOIN_SQL)
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(5, 80)], ids=str
)
def test_matches_brute_force_on_chains_dense_clusters_and_boilerplate(
    spark, similarity
):
    rng = random.Random(similarity.percent)

    def mutate(text: str) -> str:
        words = text.split()
        position = rng.randrange(len(words))
        return " ".join(
            [
                *words[:position],
                random_text(rng, rng.randrange(3)),
                *words[position + rng.randrange(2) :],
            ]
        )

    texts = [random_text(rng, rng.choice([2, 9, 30, 70, 300])) for _ in range(60)]
    for _ in range(500):
        texts.append(mutate(rng.choice(texts[-80:])).strip() or "word")
    frequent_text = random_text(rng, 90)
    boilerplate = random_text(rng, 25)
    texts += [mutate(mutate(frequent_text)) for _ in range(300)] + [frequent_text] * 100
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(12))}" for _ in range(200)
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(
        make_documents(spark, enumerate(texts)), similarity, block_documents=40
    )
    assert row_multiset(result, "*") == brute_force_jaccard_join(texts, similarity)


def test_counts_links_between_templated_pages_without_pairwise_comparison(spark):
    template = random_text(random.Random(6), 60)
    suffixes = [
        "{0}a",
        "{0}a {0}b {0}c {0}d {0}e {0}f {0}g {0}h",
        " ".join(f"{{0}}x{n}" for n in range(14)),
    ]
    rows = [(n, f"{template} {suffixes[n % 3].format(n)}") for n in range(30_000)]
    result = find_near_duplicates(make_documents(spark, rows)).withColumn(
        "alone", col("component_id") == col("doc_id")
    )
    expected = {
        (57, 19_999, True): 1,
        (57, 19_999, False): 9_999,
        (64, 10_000, False): 10_000,
        (70, 0, True): 10_000,
    }
    assert row_multiset(result, "n_shingles", "n_links", "alone") == expected


def test_handles_edge_case_rows(spark):
    long_text = very_long_text()
    rows = [
        (-1, "A b"),
        (-1, "A b"),
        (2, " a\tB "),
        (None, "a b"),
        (3, None),
        (4, ""),
        (5, "É"),
        (6, "é"),
    ]
    rows += [(7, long_text), (8, f"{long_text} end"), (8, "a b")]
    docs = with_clashing_columns(make_documents(spark, rows))
    expected = [
        (-1, 1, -1, 1),
        (2, 1, -1, 1),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
        (5, 1, 5, 0),
        (6, 1, 6, 0),
    ]
    assert row_multiset(find_near_duplicates(docs), "*") == Counter(
        [*expected, (7, 383_996, 7, 1), (8, 383_997, 7, 1)]
    )
    assert row_multiset(drop_near_duplicates(docs), "doc_id", "row") == Counter(
        (n, "theirs") for n in (-1, -1, None, 3, 4, 5, 6, 7)
    )


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *[(500, leaf) for leaf in range(100, 900)], (7, 7)]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert row_multiset(result, "*") == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("centre", [1, 2, 3])
def test_star_graph_converges_to_smallest_node(spark, centre):
    edges = spark.createDataFrame(
        [(centre, node) for node in (1, 2, 3)], "a long, b long"
    )
    assert row_multiset(connected_components(edges, "a", "b"), "*") == {
        (2, 1): 1,
        (3, 1): 1,
    }


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
