"""Tests for audits, using inputs small enough to verify by hand."""

import pytest

from landfall import session
from landfall.audits import codes, records
from landfall.operators.fact import shape_fact
from landfall.session import create_literal_df
from tests.helpers import (
    APR,
    FEB,
    JAN,
    assert_rows_equal,
    make_raw_df,
    make_record,
    measure_shuffle,
    count_tasks_per_write,
)


def make_records_df(spark, rows):
    return make_raw_df(spark, "arrival_records", rows)


def test_distinguishes_exact_duplicates_from_corrections(spark):
    rows = [make_record(1, admnum=1)] * 3 + [
        make_record(2, admnum=2),
        make_record(3, admnum=3),
    ]
    rows += [
        make_record(1, FEB, JAN, stay=4, admnum=2),
        make_record(4, admnum=None),
        make_record(5, admnum=None),
    ]
    assert_rows_equal(
        records.find_duplicate_admissions(make_records_df(spark, rows)),
        [(1.0, 3, 1, JAN, JAN, False, False), (2.0, 2, 2, JAN, FEB, True, False)],
    )


def test_duplicate_detection_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2, raising=False)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    df = make_records_df(
        spark, [make_record(i, admnum=i or 1) for i in range(2 * num_tasks)]
    )
    df = session.checkpoint_to_scratch(df)
    assert list(
        count_tasks_per_write(lambda: records.find_duplicate_admissions(df)).values()
    ) == [num_tasks]
    assert_rows_equal(
        records.find_duplicate_admissions(df), [(1.0, 2, 2, JAN, JAN, False, False)]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_records_with_unique_admission_numbers_are_shuffled_once(spark):
    df = make_records_df(spark, [make_record(i, admnum=i or 1) for i in range(500)])
    df = session.checkpoint_to_scratch(df)
    assert 500 <= measure_shuffle(lambda: records.find_duplicate_admissions(df)) < 550


def test_fully_duplicated_input_needs_no_extra_shuffle(spark):
    df = session.checkpoint_to_scratch(
        make_records_df(spark, [make_record(i) for i in range(250)] * 2)
    )
    assert measure_shuffle(lambda: records.find_duplicate_admissions(df)) <= 500


@pytest.mark.parametrize("hot", [[], [0.0, 1.0, 4.0, float("nan")]])
def test_duplicate_detection_is_independent_of_hot_keys(spark, monkeypatch, hot):
    monkeypatch.setattr(records, "hottest_keys", lambda *_: hot)
    unique_rows = [make_record(i, admnum=i) for i in range(4, 50)]
    shared_rows = [make_record(1, admnum=1), make_record(2, admnum=None)]
    first_df = make_records_df(
        spark, [*shared_rows, make_record(3, admnum=0.0), *unique_rows]
    )
    second_df = make_records_df(
        spark, [*shared_rows, make_record(3, FEB, admnum=-0.0, i94addr=None)]
    )
    df = session.checkpoint_to_scratch(first_df).union(
        session.checkpoint_to_scratch(second_df)
    )
    assert_rows_equal(
        records.find_duplicate_admissions(df),
        [(1.0, 2, 1, JAN, JAN, False, False), (0.0, 2, 2, JAN, FEB, False, True)],
    )
    assert_rows_equal(records.find_duplicate_admissions(make_records_df(spark, [])), [])


def test_drift_is_measured_against_previous_delivered_file(spark):
    ports_by_month = {
        JAN: ["A", "A", "B", "C"],
        FEB: ["A", "B"],
        APR: ["A", "C", None, None],
    }
    rows = [
        make_record(1, month, i94port=port)
        for month, ports in ports_by_month.items()
        for port in ports
    ]
    assert_rows_equal(
        records.compute_file_drift(make_records_df(spark, rows), ["i94port"]),
        [
            (FEB, "i94port", JAN, 0.25, 0, "B", 0.25),
            (APR, "i94port", FEB, 0.75, 2, None, 0.5),
        ],
    )


def test_filing_delays_cover_all_records_with_both_dates(spark):
    filing_dates = [
        "20151231",
        "20160101",
        "20160101",
        "20160201",
        "20160230",
        "2016-01-02",
        "x",
        None,
    ]
    rows = [make_record(1, dtadfile=day) for day in filing_dates] + [
        make_record(2, arrdate=None)
    ]
    delays_df = records.compute_filing_delays(make_records_df(spark, rows))
    assert_rows_equal(delays_df, [("Air", 0, 3, 0.75), ("Air", 31, 1, 1.0)])


def test_unknown_codes_suggest_known_codes_that_match_after_normalization(spark):
    used_codes = [("AAA", 7), (" aaa", 8), (" aaa", 7.5), ("ZZZ", None), (None, 7)]
    fact_df = shape_fact(
        make_records_df(
            spark,
            [make_record(1, i94port=port, i94res=code) for port, code in used_codes],
        )
    )
    code_lists = {
        "city": create_literal_df(
            spark, [("AAA",), ("AAA",), (None,)], "city_code string"
        ),
        "country": create_literal_df(spark, [(7,)], "code int"),
    }
    assert_rows_equal(
        codes.find_unknown_codes(fact_df, code_lists),
        [
            ("city", " aaa", 2, "AAA"),
            ("city", "ZZZ", 1, None),
            ("country", "8", 1, None),
            ("country", "7.5", 1, None),
        ],
    )
    coverage_df = codes.summarize_code_coverage(fact_df, code_lists)
    assert_rows_equal(coverage_df, [("city", 1, 1, 3, 2), ("country", 1, 2, 2, 2)])
    assert_rows_equal(
        codes.find_duplicate_codes(fact_df, code_lists), [("city", "AAA", 2, 1, 1)]
    )
