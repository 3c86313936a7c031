import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from landfall.llm import near_dedup, shingles
from landfall.llm.arrays import mix64
from landfall.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from landfall.llm.weighted_minhash import WeightedSampler
from landfall.operators.graphs import connected_components
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df, generate_text, with_clashes


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    """Return (index, smallest index in its component) per text, linking pairs with weighted Jaccard >= 0.8."""
    words = [text.split() for text in texts]
    shingle_counts = [
        Counter(zip(*(doc[shift:] for shift in range(5)))) for doc in words
    ]
    doc_frequency = Counter(shingle for doc in shingle_counts for shingle in doc)
    vectors = [
        Counter(
            {
                s: n * (2 - math.log(doc_frequency[s], len(texts)))
                for s, n in doc.items()
            }
        )
        for doc in shingle_counts
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(vectors), 2):
        if labels[i] != labels[j] and not left.keys().isdisjoint(right):
            if (left & right).total() / (left | right).total() >= 0.8:
                low, high = sorted([labels[i], labels[j]])
                labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "x", "y"])
    return " ".join(filter(None, words))


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(2)
    sampler = WeightedSampler(1000)
    features = mix64(np.arange(1, 3001, dtype=np.uint64))
    for size, noise in ((3, 0.5), (50, 0.2), (3000, 1.5)):
        weights = rng.uniform(0.2, 9, size)
        noisy_weights = weights * rng.lognormal(0, noise, size)
        matches = sampler.signature(features[:size], weights) == sampler.signature(
            features[:size], noisy_weights
        )
        similarity = (
            np.minimum(weights, noisy_weights).sum()
            / np.maximum(weights, noisy_weights).sum()
        )
        assert matches.mean() == pytest.approx(similarity, abs=0.05)


@pytest.mark.parametrize(
    "block_features", [1 << 18, 4000], ids=["whole groups", "small blocks"]
)
def test_clusters_match_brute_force(spark, monkeypatch, block_features):
    monkeypatch.setattr(shingles, "RANGE_BYTES", 20_000)
    rng = random.Random(13)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(70)
    ]
    texts = [
        *chain,
        *variants,
        *(apply_random_edits(rng, variant, 1) for variant in variants[:30]),
    ]
    texts += [f"{generate_text(rng, rng.choice([3, 40]))} {passage}" for _ in range(30)]
    texts += [generate_text(rng, 80) for _ in range(20)]
    texts += [f"{passage} " * repeats for repeats in (9, 10, 20)]
    rng.shuffle(texts)

    expected = brute_force_clusters(texts)
    assert 40 < len({label for _, label in expected}) < 120
    actual = near_duplicate_classes(
        make_df(spark, enumerate(texts)), block_features=block_features
    )
    assert_rows_equal(actual.select("doc_id", "class_id"), expected)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of texts assigned to verification tasks in each run, including repeats."""
    counts = []

    def connected_components_spy(edges):
        counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(near_dedup, "connected_components", connected_components_spy)
    return counts


def test_large_duplicate_and_template_groups_avoid_all_pairs_comparison(
    spark, compared
):
    rng = random.Random(16)
    original = generate_text(rng, 200)
    template = generate_text(rng, 170)
    texts = [f"{original} own{doc_id}" for doc_id in range(600)]
    texts += [f"{template} {generate_text(rng, 18, 10**9)}" for _ in range(600)]

    actual = near_duplicate_classes(
        make_df(spark, enumerate(texts)), block_features=10_000
    )
    expected = [(doc_id, 0 if doc_id < 600 else doc_id) for doc_id in range(1200)]
    assert_rows_equal(actual.select("doc_id", "class_id"), expected)
    assert compared[0] < len(texts)


def test_related_groups_cluster_separately_and_include_their_outliers(spark, compared):
    rng = random.Random(17)
    shared_text = generate_text(rng, 170)
    suffixes = [generate_text(rng, 25) for _ in range(3)]
    texts = [
        f"own{doc_id} {shared_text} {suffixes[doc_id // 400]}" for doc_id in range(1200)
    ]
    # Each outlier is similar to one member of a group, and to no other text.
    for suffix in suffixes * 3:
        member = f"{generate_text(rng, 20)} {shared_text} {suffix}"
        texts += [member, f"{generate_text(rng, 12)} {member}"]

    actual = near_duplicate_classes(
        make_df(spark, enumerate(texts)), block_features=10_000
    )
    groups = [doc_id // 400 for doc_id in range(1200)] + [0, 0, 1, 1, 2, 2] * 3
    expected = [(doc_id, 400 * group) for doc_id, group in enumerate(groups)]
    assert_rows_equal(actual.select("doc_id", "class_id"), expected)
    assert compared[0] < 10 * len(texts)


@pytest.fixture(scope="module")
def odd_documents(spark):
    long_text = generate_text(random.Random(14), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "!"),
        (5, "Two words"),
        (6, "two, WORDS!"),
    ]
    rows += [
        (7, "two"),
        (8, "listed twice", "b"),
        (8, "listed twice", "a"),
        (8, "another text"),
    ]
    rows += [(None, long_text), (9, f"{long_text} and more"), (None, "no id")]
    return with_clashes(make_df(spark, rows))


def test_handles_edge_case_rows(odd_documents):
    assert_rows_equal(
        near_duplicate_classes(odd_documents).drop("doc"),
        [(1, 1, 2, False), (2, 1, 2, True), (3, 3, 1, False), (4, 4, 1, False)]
        + [(5, 5, 2, False), (6, 5, 2, True), (7, 7, 1, False)]
        + [(8, 8, 2, False), (8, 8, 2, False), (8, 8, 1, False)]
        + [(9, 9, 2, False), (None, 9, 2, True), (None, None, 1, False)],
    )


def test_keeps_exactly_one_row_per_cluster(odd_documents):
    deduplicated = drop_near_duplicates(odd_documents)
    assert deduplicated.columns == odd_documents.columns
    expected = [(doc_id, None) for doc_id in (1, 3, 4, 5, 7, 8, 9, None)]
    assert_rows_equal(deduplicated.select("doc_id", "lang"), [*expected, (8, "a")])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).isEmpty()
