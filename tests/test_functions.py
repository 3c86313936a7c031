from datetime import date

import pytest
from pyspark.sql import functions as F

from landfall.functions.codes import mode_label, visa_label
from landfall.functions.dates import date_from_offset, season
from landfall.functions.geo import parse_compass_degrees, parse_lat_lon, great_circle_km
from landfall.functions.stats import pearson, rank_by
from landfall.functions.text import as_date, as_int, as_number, split_part
from landfall.session import create_literal_df, session_settings
from tests.helpers import assert_rows_equal


def assert_expression_results(spark, expression, data_type: str, cases: dict) -> None:
    """Assert that the expression maps each `value` to its expected result, with ANSI mode on and off."""
    for ansi_enabled in ("true", "false"):
        with session_settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            df = create_literal_df(
                spark, [[value] for value in cases], f"value {data_type}"
            )
            assert_rows_equal(df.select("value", expression), cases.items())


def test_as_int_accepts_only_optional_sign_and_ascii_digits_within_32_bits(spark):
    valid_cases = {"7": 7, " 007 ": 7, "+5": 5, "-2147483648": -(2**31)}
    invalid_cases = dict.fromkeys(
        ["2147483648", "7.0", "1e2", "12[e]", "\t7", "7\n", "٧", "", None]
    )
    assert_expression_results(
        spark, as_int("value"), "string", valid_cases | invalid_cases
    )


def test_as_number_accepts_only_plain_decimals(spark):
    valid_cases = {" -1.25 ": -1.25, "+3": 3.0, "12345678901": 12345678901.0}
    invalid_cases = dict.fromkeys(
        ["1e3", "NaN", "Infinity", "1,5", "2d", "0x1F", "--", None]
    )
    assert_expression_results(
        spark, as_number("value"), "string", valid_cases | invalid_cases
    )


def test_as_date_accepts_only_complete_valid_dates(spark):
    valid_cases = {" 2012-02-29 ": date(2012, 2, 29), "1743-11-01": date(1743, 11, 1)}
    invalid_cases = dict.fromkeys(
        ["2013-02-29", "2015-4-1", "2015", "2015-04-01 1", "0000-01-01"]
    )
    assert_expression_results(
        spark, as_date("value"), "string", valid_cases | invalid_cases
    )


def test_split_part_returns_null_for_missing_part(spark):
    cases = {"US-CA": "CA", "US-QQ-X": "QQ", "US-": "", "US": None, None: None}
    assert_expression_results(spark, split_part("value", "-", 1), "string", cases)


def test_date_from_offset_truncates_toward_zero_and_returns_null_out_of_range(spark):
    valid_cases = {
        20454.9: date(2016, 1, 1),
        -0.5: date(1960, 1, 1),
        -1.5: date(1959, 12, 31),
        -715509.9: date.min,
        2936549.9: date.max,
    }
    invalid_cases = dict.fromkeys([-715510.0, 2936550.0, 1e300, None])
    assert_expression_results(
        spark, date_from_offset("value"), "double", valid_cases | invalid_cases
    )


def test_seasons_and_labels_fall_back_to_defaults(spark):
    seasons = {2.0: "Winter", 3.0: "Spring", 8.0: "Summer", 9.0: "Fall", 12.0: "Winter"}
    assert_expression_results(
        spark,
        season("value"),
        "double",
        seasons | dict.fromkeys([0.0, 3.5, 13.0, None], ""),
    )
    assert_expression_results(
        spark,
        visa_label("value"),
        "double",
        {1.0: "Business", 1.5: "Misc", None: "Misc"},
    )
    assert_expression_results(
        spark, mode_label("value"), "double", {2.0: "Sea", None: "Not reported"}
    )


def test_ties_share_rank_and_nulls_rank_last(spark):
    df = create_literal_df(spark, [[9], [None], [5], [9], [None]], "value int")
    expected = [(9, 1), (9, 1), (5, 3), (None, 4), (None, 4)]
    assert_rows_equal(df.select("value", rank_by("value")), expected)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1, 2), (2, 4), (3, 6), (None, 100), (9, None)], 1.0),
        ([(1, 1), (2, 3), (3, 2)], 0.5),
        ([(0.1, 1), (0.1, 2), (0.1, 3), (7, None)], None),
        ([(1, 1)], None),
        ([], None),
    ],
)
def test_correlation(spark, points, expected):
    df = create_literal_df(spark, points, "x double, y double")
    assert_rows_equal(df.select(pearson("x", "y")), [(expected,)])


def test_coordinates_are_parsed_strictly(spark):
    compass_cases = {"95.55W": -95.55, " 7E ": 7.0, "-4E": None, "4N": None, "4": None}
    assert_expression_results(
        spark, parse_compass_degrees("value", "E", "W"), "string", compass_cases
    )
    lat_lon_cases = {"40.5, -73": -73.0, "40.5": None, "1, 2, 3": None, "unknown": None}
    assert_expression_results(spark, parse_lat_lon("value")[1], "string", lat_lon_cases)


def test_great_circle_distance_handles_date_line_and_antipodes(spark):
    coordinates_df = create_literal_df(
        spark,
        [(0, 179.5, 0, -179.5), (30, 10, -30, -170)],
        "a double, b double, c double, d double",
    )
    distances_df = coordinates_df.select(
        F.round(great_circle_km("a", "b", "c", "d"), 1)
    )
    assert_rows_equal(distances_df, [(111.2,), (20015.1,)])
