import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from landfall.llm import queries
from landfall.llm.adaptive_scan import (
    TopKScanner,
    Vectors,
    compute_pruning_ratios,
    random_rotation,
)
from landfall.llm.neighbours import (
    build_index,
    nearest_neighbours,
    probes_for_recall,
    search,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df, with_clashes

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: np.ndarray, step: int, k: int) -> list[tuple]:
    """Return the exact top-k neighbours of every `step`-th vector, using row indices as IDs."""
    results = []
    for query in range(0, len(vectors), step):
        scores = (vectors * vectors[query]).cumsum(axis=1)[:, -1]
        nearest = [
            int(row) for row in np.argsort(-scores, kind="stable") if row != query
        ][:k]
        results += [
            (query, rank, row, scores[row]) for rank, row in enumerate(nearest, start=1)
        ]
    return results


def recall(results: list, ground_truth: list) -> float:
    results, ground_truth = (
        {(row[0], row[2]) for row in rows} for rows in (results, ground_truth)
    )
    return len(results & ground_truth) / len(ground_truth)


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    """Generate vectors with varying norms around 30 centroids; a third of them are identical."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(30, 24))[rng.integers(30, size=1500)]
    vectors = (vectors + rng.normal(0, 0.4, vectors.shape)) * rng.uniform(
        0.7, 1.4, (1500, 1)
    )
    vectors[::3] = vectors[0]
    return vectors


@pytest.fixture(scope="module")
def table(spark, clustered):
    return make_df(spark, enumerate(clustered.tolist()), EMBEDDINGS_SCHEMA)


@pytest.fixture(scope="module")
def index(table):
    return build_index(table, shard_values=24 * 200)


def test_early_pruning_skips_most_comparisons_with_minimal_recall_loss():
    rng = np.random.default_rng(4)
    rotation = random_rotation(96, 16, seed=0)
    vectors = rng.normal(size=(40, 96))[rng.integers(40, size=4000)]
    vectors += rng.normal(0, 0.7, vectors.shape)

    def get_rotated_vectors(rows: np.ndarray) -> Vectors:
        return Vectors.rotated(rows, vectors[rows], rotation)

    scanner = TopKScanner(
        get_rotated_vectors(np.arange(0, 4000, 40)),
        10,
        compute_pruning_ratios(6, 16, 0.002),
    )
    for rows in np.split(np.arange(4000), 40):
        scanner.probe(np.arange(100), get_rotated_vectors(rows))
    results = [
        (query, 0, row)
        for query, top_ids in zip(scanner.queries.ids, scanner.ids)
        for row in top_ids
    ]
    assert recall(results, brute_force_neighbours(vectors, 40, 10)) >= 0.99
    assert scanner.blocks_compared < 0.45 * 100 * 4000 * 6


def test_skewed_inverted_list_is_split_across_shards(index):
    segment_sizes = index.segments.selectExpr("shard", "length(ids) / 8 AS size")
    shard_sizes = [
        size for _, size in segment_sizes.groupBy("shard").sum("size").collect()
    ]
    assert (
        sum(shard_sizes) == 1500
        and max(shard_sizes) < 260 < index.layout.list_sizes.max()
    )


def test_probing_all_lists_at_zero_significance_matches_brute_force(
    index, table, clustered
):
    query_vectors = table.filter("vec_id % 7 = 0")
    results = search(
        index, query_vectors, 8, probes=999, significance=0, queries_per_task=60
    ).collect()
    assert sorted(map(tuple, results)) == brute_force_neighbours(clustered, 7, 8)


def test_few_probes_reach_target_recall_on_clustered_vectors(index, table, clustered):
    query_vectors = table.filter("vec_id % 5 = 0")
    probes = probes_for_recall(
        index, query_vectors, 10, recall=0.97, sample_queries=100
    )
    assert probes < len(index.layout.centroids) / 4
    results = search(index, query_vectors, 10, probes).collect()
    assert recall(results, brute_force_neighbours(clustered, 5, 10)) >= 0.93


def test_sample_data_reaches_target_recall_with_exact_scores(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    embeddings = pq.read_table(data_dir / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    results = sorted(queries.embedding_neighbours(spark, str(data_dir)).collect())
    ground_truth = brute_force_neighbours(vectors, 20, 20)

    assert [row[:2] for row in results] == [row[:2] for row in ground_truth]
    assert recall(results, ground_truth) >= 0.95
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(exact_scores, abs=1e-14)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [3]),
        (3, [3, 5]),
        (3, [4, 0]),
        (4, [-1e30, 0, 7]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [math.nan, 1]),
        (10, [math.inf]),
    ]
    vectors = with_clashes(make_df(spark, [*rows, (None, [9, 9])], EMBEDDINGS_SCHEMA))
    results = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1 OR vec_id > 4"), count=20
    )
    assert_rows_equal(results, [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, -1e30)])


def test_empty_corpus_returns_no_rows(spark):
    vectors = make_df(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    assert nearest_neighbours(vectors.limit(0), vectors, count=3).isEmpty()
