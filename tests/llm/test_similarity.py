"""Test the Jaccard join, embedding join and connected components against brute-force implementations."""

import math
import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import session_settings, spark_work, create_df, collect_sorted_tuples
from wardflow.llm.connectivity import find_connected_components
from wardflow.llm.embeddings import cluster_embeddings
from wardflow.llm.jaccard import (
    drop_near_duplicates,
    cluster_by_jaccard,
    count_runs_for_recall,
)


def compute_expected_clusters(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> list[tuple]:
    clusters = {node: {node} for node in ids}
    for left, right in edges:
        if clusters[left] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (node, degrees[node], min(cluster), node == min(cluster))
        for node, cluster in sorted(clusters.items())
    ]


def cluster_by_jaccard_brute_force(texts: dict[int, str | None]) -> list[tuple]:
    words_by_doc = {
        doc_id: words for doc_id, text in texts.items() if (words := words_of(text))
    }
    shingles = {
        doc_id: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for doc_id, w in words_by_doc.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return compute_expected_clusters(texts, edges)


def generate_near_duplicates() -> dict[int, str | None]:
    base = generate_text(200, 1)
    passage = generate_text(60, 2)
    chain_words = generate_text(400, 3).split()
    long_text = generate_text(30_000, 4)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base] * 6,
        base.replace(" ", "\n"),
        *(replace_random_words(base, 1 + seed % 6, seed) for seed in range(60)),
        *(f"{passage} {generate_text(5 * seed, 100 + seed)}" for seed in range(25)),
        # A chain of near-duplicates whose first and last documents do not overlap.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        # 80 and 79 shared shingles out of 100: at and just below the similarity threshold.
        *(generate_text(length, 5) for length in (104, 84, 83)),
        long_text,
        replace_random_words(long_text, 50, 1),
        f"{generate_text(20_000, 4)} {generate_text(10_000, 6)}",
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, start=-2))


@pytest.mark.parametrize("small_bucket", [1000, 8])
def test_jaccard_clusters_match_brute_force(spark, monkeypatch, small_bucket):
    monkeypatch.setattr("wardflow.llm.jaccard.SLICE_DOCUMENTS", 2 * small_bucket)
    texts = generate_near_duplicates()
    rows = [*texts.items(), *list(texts.items())[:20], (None, texts[0])]
    result_df = cluster_by_jaccard(
        with_conflicting_columns(create_texts_df(spark, rows)),
        small_bucket=small_bucket,
    )
    assert collect_sorted_tuples(result_df) == cluster_by_jaccard_brute_force(texts)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr("wardflow.llm.jaccard._tile_links", None)
    base = generate_text(200, 1)
    result_df = cluster_by_jaccard(
        create_texts_df(
            spark, [(seed, replace_random_words(base, 1, seed)) for seed in range(2500)]
        )
    )
    assert collect_sorted_tuples(result_df, "n_links", "class_id") == [(2499, 0)] * 2500


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    base = generate_text(200, 1)
    rows = [
        (3, base),
        (2, replace_random_words(base, 1, 0)),
        (2, replace_random_words(base, 1, 0)),
        (4, None),
        (5, None),
        (None, base),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_texts_df(spark, rows))
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (4,),
        (5,),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_higher_recall_requires_more_runs():
    assert count_runs_for_recall(1.0, 0.999) == 1
    assert (
        count_runs_for_recall(0.8, 0.9)
        < count_runs_for_recall(0.8, 0.999)
        < count_runs_for_recall(0.5, 0.999)
    )


@pytest.mark.parametrize("cell_rows", [8192, 12])
def test_embedding_clusters_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((6, 20))
    # The noise puts many pairs just above or below the similarity threshold.
    vectors = [centroids[i % 6 * (i % 2)] + rng.normal(0, 0.3, 20) for i in range(180)]
    vectors += [centroids[i % 2] + rng.normal(0, 0.1, 20) for i in range(120)]
    vectors += [vectors[0]] * 4 + [vectors[1] * 1e30, *rng.standard_normal((12, 3))]
    valid_vectors = dict(
        enumerate(np.float32(vector).astype(np.float64) for vector in vectors)
    )
    invalid_vectors = dict(
        enumerate(
            [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]] * 2,
            start=-12,
        )
    )

    def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
        return (
            len(a) == len(b) and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.9
        )

    edges = [
        (a, b)
        for a, b in combinations(valid_vectors, 2)
        if is_similar(valid_vectors[a], valid_vectors[b])
    ]
    rows = [
        *((vec_id, vector.tolist()) for vec_id, vector in valid_vectors.items()),
        *invalid_vectors.items(),
    ]
    embeddings_df = create_df(
        spark,
        [*rows, *rows[:5], (None, rows[0][1])],
        "vec_id long, embedding array<float>",
    )
    result_df = cluster_embeddings(
        with_conflicting_columns(embeddings_df), cell_rows=cell_rows
    )
    assert len(edges) > 500
    assert collect_sorted_tuples(result_df) == compute_expected_clusters(
        [*valid_vectors, *invalid_vectors], edges
    )


def test_dispersed_vectors_are_joined_exactly_without_replicating_to_every_cell(spark):
    rng = np.random.default_rng(1)
    vectors = np.float32(
        np.tile(rng.standard_normal((1500, 64)), (2, 1))
        + rng.normal(0, 0.33, (3000, 64))
    )
    unit_vectors = np.float64(vectors) / np.linalg.norm(
        np.float64(vectors), axis=1, keepdims=True
    )
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist()
    embeddings_df = create_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    with spark_work(spark) as metrics:
        assert collect_sorted_tuples(
            cluster_embeddings(embeddings_df, cell_rows=256)
        ) == compute_expected_clusters(range(3000), edges)
    assert len(edges) > 500
    assert metrics.shuffled_bytes < 4 * vectors.nbytes


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(create_texts_df(spark, [])).collect() == []
    assert (
        cluster_embeddings(
            create_df(spark, [], "vec_id long, embedding array<float>")
        ).collect()
        == []
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((150, leaf) for leaf in range(100, 120)),
        (7, 7),
        (200, 200),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 120), 150)
    ]
    assert (
        collect_sorted_tuples(
            find_connected_components(create_df(spark, edges, "node long, root long"))
        )
        == expected
    )


def test_connected_components_span_many_partitions(spark, monkeypatch):
    monkeypatch.setattr("wardflow.llm.connectivity.PART_EDGES", 10)
    rng = random.Random(0)
    edges = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(400)]
    edges += [
        *pairwise(range(1000, 1100)),
        *((5000, leaf) for leaf in range(2000, 2300)),
    ]
    rng.shuffle(edges)
    clusters = compute_expected_clusters(
        {node for edge in edges for node in edge}, edges
    )
    # With two edges per Arrow batch, almost no components are merged before the first shuffle.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        components_df = find_connected_components(
            create_df(spark, [*edges, *edges[:50], (None, 1)], "node long, root long")
        )
    assert collect_sorted_tuples(components_df) == [
        (node, root) for node, _, root, is_root in clusters if not is_root
    ]
