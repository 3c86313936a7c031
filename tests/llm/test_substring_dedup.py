import random
import re

import pytest
from pyspark.sql.functions import expr

from landfall.llm import substring_dedup
from landfall.llm.substring_dedup import remove_repeated_substrings
from landfall.session import session_settings
from tests.helpers import assert_rows_equal, measure_shuffle
from tests.llm.corpus import make_df, sort_rows, generate_text, with_clashes


def brute_force_unit_dedup(
    rows: list[tuple], separator: str, min_words: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sort_rows(rows):
        cleaned_text = ""
        for unit in re.findall(rf"(?s).*?(?:{separator}|\Z)", text):
            words = tuple(re.findall(r"\w+", unit.lower()))
            cleaned_text += "" if len(words) >= min_words and words in seen else unit
            seen.add(words)
        results.append((doc_id, cleaned_text))
    return results


def brute_force_window_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sort_rows(rows):
        words, removed_indices = re.findall(r"\w+", text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        results.append(
            (doc_id, [word for i, word in enumerate(words) if i not in removed_indices])
        )
    return results


@pytest.mark.parametrize(
    ("unit", "separator"), [("line", r"\n"), ("paragraph", r"\n\s*\n")]
)
def test_unit_dedup_matches_brute_force_on_random_documents(spark, unit, separator):
    rng = random.Random(3)
    fragments = ["é ", "É, ", "b ", "B!  ", "\n", "\n \n"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(80)]
    cleaned = remove_repeated_substrings(
        make_df(spark, rows), unit, min_words=3, embedded=False
    )
    assert_rows_equal(
        cleaned.select("doc_id", "text"), brute_force_unit_dedup(rows, separator, 3)
    )


def test_detects_duplicate_passage_at_any_offset_and_preserves_surrounding_text(spark):
    rng = random.Random(4)
    rows = []
    passage_spans = {}
    for size in (39, 39, 39, 50, 51, 200):
        passage = generate_text(rng, size)
        for copy_index in range(15):
            prefix = (
                f"ü{len(rows)} {generate_text(rng, rng.randrange(40))} x{len(rows)} "
            )
            passage_spans[len(rows)] = (
                len(rows) - copy_index,
                len(prefix),
                len(prefix) + len(passage),
                size,
            )
            rows.append(
                (len(rows), f"{prefix}{passage} y{len(rows)} {generate_text(rng, 30)}")
            )
    rows += [(1000 + i, generate_text(rng, 300)) for i in range(30)]

    for doc_id, text, *_, removed, _ in remove_repeated_substrings(
        make_df(spark, rows)
    ).collect():
        original = dict(rows)[doc_id]
        first_doc_id, start, end, size = passage_spans.get(doc_id, (doc_id, 0, 0, 0))
        if doc_id == first_doc_id:
            assert (text, removed) == (original, [])
            continue
        [span] = removed
        assert (
            start <= span.start
            and span.end <= end
            and first_doc_id <= span.earlier_doc_id < doc_id
        )
        assert len(original[span.start : span.end].split()) >= max(20, size - 38)
        assert text == original[: span.start] + original[span.end :]


def test_removes_entire_duplicate_passage(spark):
    rng, rows, expected = random.Random(6), [], []
    for size in (19, 20, 21, 30, 38, 39, 200):
        passage = generate_text(rng, size)
        for copy_index in range(6):
            prefix = f"ü {generate_text(rng, rng.randrange(40))} x{len(rows)} "
            suffix = f" y{len(rows)} {generate_text(rng, rng.randrange(40))}"
            expected_passage = "" if copy_index and size >= 20 else passage
            expected.append((len(rows), prefix + expected_passage + suffix))
            rows.append((len(rows), prefix + passage + suffix))
    assert_rows_equal(
        remove_repeated_substrings(make_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


@pytest.mark.parametrize(("size", "vocabulary"), [(1, 3000), (5, 6), (20, 2)])
def test_window_dedup_matches_brute_force_on_random_documents(spark, size, vocabulary):
    rng = random.Random(7)
    texts = [
        "\n".join(generate_text(rng, rng.randrange(50), vocabulary) for _ in range(3))
    ]
    texts += [generate_text(rng, rng.randrange(150), vocabulary) for _ in range(100)]
    rows = list(
        enumerate(text.replace("w", "é") for text in [*texts, *texts[:5], "once"])
    )
    cleaned = remove_repeated_substrings(make_df(spark, rows), min_words=size).collect()
    actual = [(row.doc_id, re.findall(r"\w+", row.text)) for row in sort_rows(cleaned)]
    assert actual == brute_force_window_dedup(rows, size)


def test_handles_edge_case_rows(spark):
    line = generate_text(random.Random(5), 20)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E20)))
    rows = [
        (1, line),
        (1, line),
        (2, None),
        (3, ""),
        (None, f"😀\n{line.upper()}!\nend"),
    ]
    rows += [
        (4, "again " * 100_000),
        (5, cjk_text),
        (6, cjk_text),
        (7, "short"),
        (8, "short"),
    ]
    documents = with_clashes(make_df(spark, rows))
    cleaned = remove_repeated_substrings(documents)

    assert cleaned.columns == [*documents.columns, "removed", "removed_chars"]
    assert_rows_equal(
        cleaned.select("doc_id", "text", "removed"),
        [
            *[(1, line, [])] * 2,
            (2, None, []),
            (3, "", []),
            (None, "😀\nend", [(2, len(line) + 4, 1)]),
            (4, "again  ", [(6, 599_999, 4)]),
            (5, cjk_text, []),
            (6, "", [(0, 32, 5)]),
            (7, "short", []),
            (8, "short", []),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "...")]], ids=["no rows", "no words"]
)
def test_input_without_words_is_unchanged(spark, rows):
    assert_rows_equal(
        remove_repeated_substrings(make_df(spark, rows)).select("doc_id", "text"), rows
    )


def test_shuffles_each_unit_only_once(spark):
    rng = random.Random(8)
    texts = ["\n".join(generate_text(rng, 20) for _ in range(100)) for _ in range(19)]
    documents = make_df(spark, enumerate([*texts, texts[0]]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_row_count = measure_shuffle(
            lambda: remove_repeated_substrings(documents, embedded=False)
        )
    assert 2000 <= shuffled_row_count < 2200


@pytest.mark.parametrize("hot", ["false", "anchor % 2 = 0", "true"])
def test_removed_spans_do_not_depend_on_which_anchors_are_hot_keys(
    spark, monkeypatch, hot
):
    monkeypatch.setattr(substring_dedup, "is_hot", lambda *_: expr(hot))
    passage = generate_text(random.Random(9), 45)
    first_text = f"a {passage} b"
    expected_spans = [(2, 2 + len(passage), 1)]
    rows = [
        (1, first_text),
        (1, first_text),
        (2, first_text),
        (3, None),
        (4, ""),
        (None, f"c {passage} d"),
    ]
    rows += [(5, f"e {passage} f"), (5, f"e {passage} f"), (5, f"g {passage} h")]
    assert_rows_equal(
        remove_repeated_substrings(make_df(spark, rows)).select(
            "doc_id", "text", "removed"
        ),
        [
            *[(1, first_text, [])] * 2,
            (2, "", [(0, len(first_text), 1)]),
            (3, None, []),
            (4, "", []),
            (None, "c  d", expected_spans),
            *[(5, "e  f", expected_spans)] * 2,
            (5, "g  h", expected_spans),
        ],
    )
