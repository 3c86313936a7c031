import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from landfall.llm import queries
from landfall.llm.mixing import mix_sources, plan_mix, rotating_weights, word_count
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df, generate_text, with_clashes

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Compute weighted targets capped at 3x each source's size, iteratively redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def group_by_source(plan: list) -> dict:
    groups = defaultdict(list)
    for row in plan:
        groups[row.source].append(row)
    return groups


def assert_meets_targets(plan: list) -> None:
    groups = group_by_source(plan)
    sources = sorted(groups, key=lambda source: (source is None, source))
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}
    targets = compute_expected_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sources)}
    )
    for source, rows in groups.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        abs_error = abs(sum(row.taken for row in rows) - targets[source])
        assert abs_error <= max(row.size for row in rows) / 2 + 1e-6
        assert max(row.copies for row in rows) <= min(
            3, min(row.copies for row in rows) + 1
        )


def test_word_count_splits_on_ascii_whitespace(spark):
    rng = random.Random(18)
    characters = "aé😀\x00\x1c\x85\xa0   \t\n\x0b\x0c\r"
    texts = [None, *("".join(rng.choices(characters, k=i % 12)) for i in range(3000))]
    word_counts = make_df(spark, enumerate(texts)).select("doc_id", word_count())
    assert_rows_equal(
        word_counts,
        [(i, len((text or "").encode().split())) for i, text in enumerate(texts)],
    )


def test_sample_data_mix_meets_targets(spark, small):
    assert_meets_targets(queries.source_mix(spark, small).collect())


def test_handles_cascading_caps_edge_case_rows_and_repartitioning(spark):
    rng = random.Random(12)
    counts = {
        "hot": 400,
        "B": 1,
        "a": 25,
        "é": 60,
        "😀": 3,
        "\uff21": 40,
        "": 2,
        None: 30,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, generate_text(rng, rng.randint(1, 50)), None, name)
        for i, name in enumerate(sources)
    ]
    rows += [(None, "no\u00a0id\x0bhere", None, "a"), (-1, None, None, "silent")]
    rows += [(-2, " ", None, "B"), *[(-3, "twice", None, "hot")] * 2]
    documents = with_clashes(make_df(spark, rows))
    weights = rotating_weights(documents)

    plan = plan_mix(documents, weights).collect()
    assert len(plan) == len(rows) and [
        row.size for row in plan if row.doc_id is None
    ] == [2]
    assert_meets_targets(plan)

    mixed = mix_sources(documents.repartition(5), weights)
    assert mixed.columns == documents.columns
    assert_rows_equal(
        mixed.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.copies)],
    )


def test_samples_documents_in_proportion_to_priority(spark):
    priorities = [1, 3, 100, 0, None, 1, 3, 1]
    rows = [(i, "one two", "only", priorities[i % 8]) for i in range(8000)]
    rows.append((-1, "unweighted", "other", 1))
    documents = make_df(
        spark, rows, "doc_id long, text string, source string, quality int"
    )
    weights = make_df(
        spark,
        [("only", 0.5), ("only", 2), ("absent", 9), ("other", None)],
        WEIGHTS_SCHEMA,
    )
    plan = plan_mix(documents, weights, budget=0.35, priority=col("quality")).collect()

    sampled_ids = [row.doc_id for row in plan if row.copies]
    assert len(sampled_ids) == 2800 and -1 not in sampled_ids
    sampling_rates = [
        sum(doc_id % 8 == bucket for doc_id in sampled_ids) / 1000
        for bucket in range(8)
    ]
    assert sampling_rates[2:5] == [1, 0, 0]
    assert sampling_rates == pytest.approx([0.2, 0.6, 1, 0, 0, 0.2, 0.6, 0.2], abs=0.05)


def test_empty_input_returns_no_rows(spark):
    documents = make_df(spark, [])
    assert mix_sources(documents, rotating_weights(documents)).isEmpty()
