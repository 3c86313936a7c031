import random
from os.path import commonprefix

import pytest

from landfall.llm.frames import passes
from landfall.llm.line_dedup import remove_repeated_lines
from landfall.llm.suffix_array import build_suffix_array
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df, sort_rows, with_clashes


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int, long_line: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sort_rows(rows):
        lines, removed_indices = text.splitlines(keepends=True), set()
        for start, line in enumerate(lines):
            is_standalone = (
                len(line.strip()) >= long_line
                or len(line.split()) >= 3
                or len(lines) == 1
            )
            for size in {1, min_lines}:
                window = tuple(
                    raw_line.strip() for raw_line in lines[start : start + size]
                )
                if len(window) < size:
                    continue
                if (is_standalone or size == min_lines) and window in seen:
                    removed_indices.update(range(start, start + size))
                seen.add(window)
        results.append(
            (
                doc_id,
                "".join(
                    raw_line
                    for i, raw_line in enumerate(lines)
                    if i not in removed_indices
                ),
            )
        )
    return results


@pytest.mark.parametrize("doublings", [1, 2])
def test_suffix_array_sorts_suffixes_and_computes_lcp(spark, doublings):
    rng = random.Random(1)
    sequences = [rng.choices([-5, 0, 9], k=rng.randint(1, 7)) for _ in range(12)]
    sequences += [[0] * 7 * doublings**2, [0] * 6 * doublings**2 + [9]]
    rows = [
        (seq_id, *entry)
        for seq_id, sequence in enumerate(sequences)
        for entry in enumerate(sequence)
    ]
    with passes(spark) as materialize:
        suffixes, prefixes = build_suffix_array(
            materialize(make_df(spark, rows, "sequence long, offset int, symbol long")),
            materialize,
            doublings,
        )
        suffixes, prefixes = suffixes.collect(), sorted(
            prefixes.select("rank", "lcp").collect()
        )

    ranked = sorted(
        {(row.rank, tuple(sequences[row.sequence][row.offset :])) for row in suffixes}
    )
    expected = sorted({suffix for _, suffix in ranked})
    assert len(suffixes) == len(rows) and [suffix for _, suffix in ranked] == expected
    expected_lcps = [len(commonprefix(pair)) for pair in zip([(), *expected], expected)]
    assert [lcp for _, lcp in prefixes] == expected_lcps


def test_line_dedup_matches_brute_force_on_random_documents(spark):
    rng = random.Random(2)
    repeated_lines = ["a", "b", "c", " c\r", "é", "a line that is long"]
    texts = [
        "\n".join(
            (
                rng.choice(repeated_lines)
                if rng.random() < 0.85
                else f"only {doc_id} {line_index}"
            )
            for line_index in range(rng.randint(1, 9))
        )
        for doc_id in range(60)
    ]
    rows = list(enumerate([*texts, *[texts[3]] * 40, "\n".join("x" * 8)]))
    cleaned = remove_repeated_lines(make_df(spark, rows), min_lines=3, long_line=15)
    assert_rows_equal(
        cleaned.select("doc_id", "text"), brute_force_line_dedup(rows, 3, 15)
    )


def test_keeps_only_first_occurrence_of_single_line_footer(spark):
    # The footers are synthetic test data.
    footers = ["All rights reserved.", "版权所有不得转载"]
    bodies = [
        f"Further reading\ntopic {doc_id}\n* * *\nend {doc_id}\n"
        for doc_id in range(60)
    ]
    rows = [(doc_id, body + footers[doc_id % 2]) for doc_id, body in enumerate(bodies)]
    cleaned = remove_repeated_lines(make_df(spark, rows))
    assert_rows_equal(
        cleaned.select("doc_id", "text"), [*rows[:2], *enumerate(bodies[2:], 2)]
    )


def test_removes_short_duplicate_line_if_entire_text_or_in_repeated_block(spark):
    rows = [(1, "Hello"), (2, "Hello\n"), (3, "Hello\nthere")]
    rows += [
        (4, "back to top\nHome"),
        (5, "back to top\nAway"),
        (6, "back to top\nHome\nend"),
    ]
    assert_rows_equal(
        remove_repeated_lines(make_df(spark, rows)).select("doc_id", "text"),
        [rows[0], (2, ""), rows[2], rows[3], (5, "Away"), (6, "end")],
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (1, "Menü\nHome\nfirst"),
        (1, "Menü\nHome\nfirst"),
        (2, None),
        (3, ""),
        (4, " \n\n"),
    ]
    rows += [(5, "😀\n  Menü\n\nHome\n\nkept\nHome"), (None, "Menü\nHome")]
    rows += [(6, f"{long_text}\nMenü\nHome")]
    documents = with_clashes(make_df(spark, rows)).withColumnRenamed("lang", "removed")
    cleaned = remove_repeated_lines(documents)

    assert cleaned.columns == [*documents.columns, "removed_chars"]
    assert {row["doc"] for row in cleaned.collect()} == {"extra"}
    assert_rows_equal(
        cleaned.select("doc_id", "text", "removed", "removed_chars"),
        [
            *[(1, "Menü\nHome\nfirst", [], 0)] * 2,
            (2, None, [], 0),
            (3, "", [], 0),
            (4, " \n\n", [], 0),
            (5, "😀\nkept\nHome", [(2, 16, 1)], 14),
            (6, f"{long_text}\n", [(len(long_text) + 1, len(long_text) + 10, 1)], 9),
            (None, "", [(0, 9, 1)], 9),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_df(spark, [])).isEmpty()
