import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.arrays import pack_columns, slice_text_batches, unpack_columns
from landfall.llm.frames import passes, with_exclusive_prefix_sums
from landfall.llm.words import (
    RollingHasher,
    Words,
    tokenize_normalized,
    tokenize_verbatim,
)
from landfall.session import session_settings
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df

TEXTS = st.lists(
    st.none() | st.text("aZ9 _\n.é€字😀\0", max_size=30), min_size=1, max_size=6
)


def decode_words(words: Words) -> list[list[str]]:
    flat_tokens = words.vocabulary.take(words.ids).to_pylist()
    return [
        flat_tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]


@settings(deadline=None)
@given(TEXTS)
def test_tokenize_verbatim_matches_reference_regex(texts):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = [pattern.findall((text or "").replace("Z", "z")) for text in texts]
    assert (
        decode_words(tokenize_verbatim(pa.array(["skipped", *texts], pa.string())[1:]))
        == expected
    )


def test_tokenize_normalized_ignores_case_unicode_form_and_punctuation():
    texts = pa.array(["«ÉTÉ»—ﬁn\u00a0e\u0301te\u0301", None, "a中文b", ""])
    decomposed_word = "e\u0301te\u0301"
    assert decode_words(tokenize_normalized(texts)) == [
        [decomposed_word, "fin", decomposed_word],
        [],
        [*"a中文b"],
        [],
    ]


def test_rolling_hash_depends_on_words_and_order_but_not_position():
    words = tokenize_normalized(pa.array(["a b c", "x a b c b a"]))
    original_hash, shifted_hash, reversed_hash = RollingHasher(words.hashes())(
        np.array([0, 4, 6]), 3
    )
    assert original_hash == shifted_hash != reversed_hash


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_pack_columns_round_trips(numbers):
    assert unpack_columns(
        pack_columns(np.array(numbers), np.arange(len(numbers)))
    ).tolist() == [
        numbers,
        list(range(len(numbers))),
    ]


def test_slice_text_batches_limits_size_without_splitting_texts():
    texts = ["x" * size for size in (5, 5, 500, 5, 0, 30, 30, 30)] + [None]
    batch = pa.record_batch({"text": texts})
    slices = [chunk["text"].to_pylist() for chunk in slice_text_batches([batch], 50)]
    assert sum(slices, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) <= 50 for chunk in slices)


def test_prefix_sums_span_range_partitions_and_reset_per_group(spark):
    rows = [("hot", amount) for amount in range(300)] + [("rare", 7), ("rare", 9)]
    expected = [*zip(["hot"] * 300, range(300), accumulate(range(300), initial=0))]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), passes(spark) as materialize:
        input_df = make_df(spark, rows, "kind string, amount long")
        result_df = with_exclusive_prefix_sums(
            input_df, ["amount"], {"before": "amount"}, materialize, ["kind"]
        )
        assert_rows_equal(result_df, [*expected, ("rare", 7, 0), ("rare", 9, 7)])
