import pytest

from landfall.operators import cleaning, dimensions
from landfall.plans import queries
from landfall.sources.raw import RawTables
from tests.helpers import assert_rows_equal, make_raw_df

HOME_COUNTRY_NAME = "United States"


def test_keeps_only_us_airports_with_iata_code(spark):
    def make_airport(code, country, region):
        return {"iata_code": code, "iso_country": country, "iso_region": region}

    rows = [
        make_airport("AAA", "US", "US-NO"),
        make_airport(" ", "US", "US"),
        make_airport(None, "US", "US-NO"),
        make_airport("BBB", "us", "US-NO"),
    ]
    airports_df = dimensions.airports(make_raw_df(spark, "airport_codes", rows))
    assert_rows_equal(
        airports_df.select("iata_code", "state"), [("AAA", "NO"), (" ", None)]
    )


def test_state_join_drops_abbreviated_names_without_alias(spark):
    codes_df = make_raw_df(
        spark, "state_codes", [("EA", "ÉAST"), ("NO", "N. LAND"), ("WE", "West")]
    )
    gdp_rows = [
        ("1", " Éast ", "70", "1", "5[e]"),
        ("2", "North Land", "9"),
        ("3", "West", "4"),
    ]
    gdp_df = make_raw_df(spark, "state_gdp", gdp_rows)

    assert_rows_equal(dimensions.state(codes_df, gdp_df), [("EA", "ÉAST", 70, None)])
    assert_rows_equal(
        dimensions.state(codes_df, gdp_df, {"N. LAND": "NORTH LAND"}),
        [("EA", "ÉAST", 70, None), ("NO", "N. LAND", 9, None)],
    )


def test_seasonal_means_round_half_away_from_zero(spark):
    readings = [
        ("2015-03-01", "0.5", None, "Elan", HOME_COUNTRY_NAME),
        ("2014-05-01", " 0 ", None, "Elan", HOME_COUNTRY_NAME),
        ("2015-12-01", "-0.25", None, "Elan", HOME_COUNTRY_NAME),
        ("2015-07-01", "n/a", None, "Elan", HOME_COUNTRY_NAME),
        ("2015-09-31", "20", None, "Elan", HOME_COUNTRY_NAME),
        ("2015-07-01", "30", None, "Elan", "Elsewhere"),
    ]
    seasonal_df = dimensions.compute_seasonal_temperatures(
        make_raw_df(spark, "city_temperatures", readings)
    )
    assert_rows_equal(seasonal_df, [("Elan", "USA", 0.3, None, None, -0.3)])


@pytest.mark.parametrize(("once", "population"), [(False, 200.0), (True, 100.0)])
def test_port_has_one_row_per_city_name_variant(spark, once, population):
    ports = [
        ("AAA", "ELAN", "NO"),
        ("BBB", "ELAN", "SO"),
        ("CCC", "OTHER", "NO"),
        ("X", "ELAN"),
    ]
    readings = [
        ("2015-04-01", "10", None, "Elan", HOME_COUNTRY_NAME),
        ("2015-04-01", "12", None, "elan", HOME_COUNTRY_NAME),
    ]
    demographics = [{"city": "Elan", "state_code": "no", "total_population": "100"}] * 2
    city_df = dimensions.city(
        make_raw_df(spark, "city_codes", ports),
        make_raw_df(spark, "city_temperatures", readings),
        make_raw_df(spark, "city_demographics", demographics),
        population_once=once,
    )
    assert_rows_equal(
        city_df.select("city_code", "spring_temp", "population"),
        [
            ("AAA", 10.0, population),
            ("AAA", 12.0, population),
            ("BBB", 10.0, None),
            ("BBB", 12.0, None),
            ("CCC", None, None),
        ],
    )


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_forward_fills_headings_across_blocks_of_any_size(spark, block_lines):
    lines = ["a", "/* one", "b", "c", "d", "e", "f", "/* two", "/* three", "g"]
    lines_df = make_raw_df(spark, "label_lines", reversed(list(enumerate(lines))))
    filled_rows = (
        cleaning.with_headings(lines_df, block_lines).orderBy("line_no").collect()
    )
    expected = [None, *["/* one"] * 6, "/* two", "/* three", "/* three"]
    assert [row.heading for row in filled_rows] == expected


def test_port_labels_are_split_and_cleaned(spark):
    labels = [
        "/* I94PORT",
        "   'AAA'\t=\t'ELAN, NO (BPS)   '",
        "'BBB '='D'ARC, SO' ';",
        "'CCC'='SAN JUAN, EL DORADO'",
        "'DDD'='ISLAND'",
        "'EEE'='No PORT Code (EEE)'",
        "'FFF'='NOT REPORTED/UNKNOWN'",
    ]
    assert_rows_equal(
        cleaning.parse_port_labels(
            make_raw_df(spark, "label_lines", enumerate(labels))
        ),
        [
            ("AAA", "ELAN", "NO"),
            ("BBB", "D'ARC", "SO'"),
            ("CCC", "SAN JUAN", "EL"),
            ("DDD", "ISLAND", None),
        ],
    )


def test_cleaned_code_lists_are_exported_as_dimension_sources(spark, small, tmp_path):
    output_dir = str(tmp_path)
    airlines_df = queries.clean_airlines(spark, small, output_dir)
    entries_df = queries.extract_code_lists(spark, small, output_dir).drop("line_no")
    queries.clean_port_labels(spark, small, output_dir)

    exported = RawTables(spark, output_dir)
    assert_rows_equal(exported["airline_codes"], airlines_df)
    assert_rows_equal(
        exported["city_codes"],
        cleaning.parse_port_labels(RawTables(spark, small)["label_lines"]),
    )
    for name, header in (
        ("country", "Code|Country"),
        ("state", "state_code=state_name"),
    ):
        expected_df = entries_df.filter(entries_df.list_name == name).drop("list_name")
        assert_rows_equal(exported[f"{name}_codes"], expected_df)
        part_files = (tmp_path / f"{name}_codes.csv").glob("part-*")
        assert {part_file.read_text().splitlines()[0] for part_file in part_files} == {
            header
        }
