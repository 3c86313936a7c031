import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import queries
from landfall.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_suffix_array,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df, generate_text, run_reference_sql, with_clashes

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(text: str, items: list[tuple], ngram_size: int) -> tuple:
    words = text.split()
    hit_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item in items:
        item = item.split()
        for start in range(len(words)):
            for item_start in range(len(item)):
                length = len(commonprefix([words[start:], item[item_start:]]))
                longest_match = max(longest_match, length)
                if length >= min(ngram_size, len(item)):
                    hit_positions.update(range(start, start + length))
                    matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids), longest_match or None


@settings(deadline=None)
@given(st.lists(st.integers(-1, 2), min_size=1, max_size=60), st.integers(0, 70))
def test_suffix_array_is_sorted_to_requested_depth(symbols, depth):
    suffix_array = build_suffix_array(np.array(symbols), depth).tolist()
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols))) and prefixes == sorted(
        prefixes
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 150, "broadcast_bytes": 70}],
    ids=["at once", "in parts"],
)
def test_contamination_matches_brute_force_on_random_texts(spark, sizes):
    rng = random.Random(10)
    items = [(size, generate_text(rng, size, 3)) for size in (3, 4, 5, 9, 12, 14)]
    rows = [(doc_id, generate_text(rng, rng.randrange(40), 4)) for doc_id in range(120)]
    result_df = find_contamination(
        make_df(spark, rows * 2), make_df(spark, items, ITEMS_SCHEMA), 5, **sizes
    )

    expected = [
        (doc_id, *brute_force_contamination(text, items, 5)) for doc_id, text in rows
    ]
    columns = "doc_id", "n_words", "n_hit", "item_ids", "longest.length"
    assert_rows_equal(result_df.select(*columns), expected * 2)
    longest_matches_df = result_df.select("doc_id", "longest.*").dropna()
    for doc_id, length, start, item_id, item_start in longest_matches_df.collect():
        doc_words = dict(rows)[doc_id].split()
        item_words = dict(items)[int(item_id)].split()
        assert (
            doc_words[start : start + length]
            == item_words[item_start : item_start + length]
        )


def test_contamination_handles_edge_case_rows(spark):
    item = "One two three four five six seven eight nine ten eleven"
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, "?!"),
        (None, "Grüße"),
        (4, "end start"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "GRüße, GRÜSSE"),
        (3, "the end"),
        (4, "start here"),
    ]
    rows += [
        (5, f"{'filler ' * 200_000}{item.upper().replace(' ', '_')}"),
        (6, item[8:]),
    ]
    documents, benchmark = map(
        with_clashes, (make_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA))
    )

    assert_rows_equal(
        find_contamination(documents, benchmark).select(
            "doc_id", "n_words", "item_ids", "matches"
        ),
        [(1, 0, [], []), (2, 0, [], []), (3, 2, [], []), (4, 2, [], []), (6, 9, [], [])]
        + [(None, 2, [], [(0, 1, None)]), (5, 200_011, ["1"], [(200_000, 11, "1")])],
    )
    assert_rows_equal(
        drop_contaminated(documents, benchmark), documents.filter("doc_id <> 5")
    )


def test_empty_corpus_or_benchmark_yields_no_contamination(spark):
    documents = make_df(spark, [(1, "some words")])
    benchmark = make_df(spark, [(1, "words")], ITEMS_SCHEMA)
    assert find_contamination(documents.limit(0), benchmark).isEmpty()
    assert_rows_equal(drop_contaminated(documents, benchmark.limit(0)), documents)


def test_contamination_matches_reference_ngram_join_on_sample_data(spark, small):
    rows = queries.benchmark_contamination(spark, small).collect()
    assert any(row.contaminated for row in rows)
    assert_rows_equal(
        [row[:6] for row in rows], run_reference_sql(small, "window_hits")
    )
