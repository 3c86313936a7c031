import gzip
import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.functions.dates import month_range, shift_month
from landfall.schemas import ARRIVAL_FILE_SCHEMA, RAW_SCHEMAS
from landfall.session import session_settings
from landfall.sinks.exports import export_delimited, export_json_lines
from landfall.sources import lines
from landfall.sources.delimited import LAYOUTS
from landfall.sources.months import month_file_name
from landfall.sources.raw import RawTables
from tests.helpers import (
    FEB,
    JAN,
    MAR,
    assert_rows_equal,
    make_raw_df,
    make_record,
    write_table,
    write_tables,
)


def test_country_codes_keep_whitespace_only_inside_quotes(spark, tmp_path):
    (tmp_path / "country_codes.csv").write_text(
        "Code|Country\r\n582|'ARLAND, Air|Sea'\r\n 7 |'BORIA '  \r\n|'L''ISLE'\r\n"
    )
    expected = [("582", "ARLAND, Air|Sea"), (" 7 ", "BORIA "), (None, "L'ISLE")]
    assert_rows_equal(RawTables(spark, tmp_path)["country_codes"], expected)


def test_state_codes_use_equals_sign_delimiter(spark, tmp_path):
    (tmp_path / "state_codes.csv").write_text(
        "state_code=state_name\n'GU' ='GULF'\n'99'='a=b' \n"
    )
    assert_rows_equal(
        RawTables(spark, tmp_path)["state_codes"], [("GU", "GULF"), ("99", "a=b")]
    )


def test_columns_are_resolved_by_header_when_layout_differs(spark, tmp_path):
    text = "\N{BYTE ORDER MARK}State Code;Veterans;CITY;State;Total Population\n"
    text += "NO;3;Élan, Old;N; 9\n"
    (tmp_path / "towns.csv.gz").write_bytes(gzip.compress(text.encode()))
    raw = RawTables(spark, f"{tmp_path}/", paths={"city_demographics": "towns.csv.gz"})

    demographics_df = raw["city_demographics"]
    assert demographics_df.schema == RAW_SCHEMAS["city_demographics"]
    assert_rows_equal(
        demographics_df,
        [("Élan, Old", "N", None, None, None, " 9", None, "NO", None, None)],
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "state_gdp.csv").write_text("id,state,output\n1, North ,5\n")
    with pytest.raises(ValueError, match="no column 'GDP'"):
        RawTables(spark, tmp_path)["state_gdp"]


def test_rejects_path_override_for_unknown_table(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown raw tables"):
        RawTables(spark, tmp_path, paths={"airline": "x.csv"})


def test_ports_are_read_from_json_array(spark, tmp_path):
    ports = [
        {"city_code": "AAA", "city_name": "ÉLAN", "state": None, "note": 1},
        {"state": "NO"},
    ]
    (tmp_path / "city_codes.json").write_text(json.dumps(ports, indent=2))
    expected = [("AAA", "ÉLAN", None), (None, None, "NO")]
    assert_rows_equal(RawTables(spark, tmp_path)["city_codes"], expected)


@pytest.mark.parametrize("table", [*LAYOUTS, "city_codes"])
def test_export_round_trip_preserves_rows(spark, awkward, tmp_path, table):
    df = RawTables(spark, awkward)[table]
    export = export_delimited if table in LAYOUTS else export_json_lines
    export(df, str(tmp_path), table)
    assert_rows_equal(RawTables(spark, tmp_path)[table], df)


@pytest.mark.parametrize("table", ["country_codes", "state_codes", "airline_codes"])
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(" \t\n'\"\\|=,#aé", min_size=1, max_size=5), min_size=60, max_size=60
    )
)
def test_export_round_trip_preserves_arbitrary_text(
    spark, tmp_path_factory, table, texts
):
    export_dir = str(tmp_path_factory.mktemp("export"))
    df = make_raw_df(spark, table, zip(texts, [None, *texts]))
    export_delimited(df, export_dir, table)
    assert_rows_equal(RawTables(spark, export_dir)[table], df)


def test_month_arithmetic():
    assert month_file_name(date(2016, 1, 31)) == "2016/i94_jan16_sub"
    assert month_file_name(date(2005, 12, 1)) == "2005/i94_dec05_sub"
    assert shift_month(date(2016, 1, 31), -13) == date(2014, 12, 1)
    assert month_range(date(2015, 12, 31), FEB) == [date(2015, 12, 1), JAN, FEB]
    assert month_range(MAR, JAN) == []


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_reads_monthly_file_in_each_format(spark, tmp_path, file_format):
    records_df = make_raw_df(
        spark,
        "arrival_records",
        [make_record(1, FEB, stay=3), make_record(2, FEB, JAN)],
    )
    path = tmp_path / "arrival_records" / f"{month_file_name(FEB)}.{file_format}"
    records_df.select(ARRIVAL_FILE_SCHEMA.names).write.save(
        str(path), file_format, header=True
    )

    for raw in (RawTables(spark, tmp_path), RawTables(spark, tmp_path, file_format)):
        assert_rows_equal(raw.month(date(2016, 2, 29)), records_df)
        assert raw.month(JAN) is None
        assert raw.month(date(2019, 2, 1)) is None


def test_monthly_files_are_combined_into_one_table(spark, tmp_path):
    records = [make_record(1, JAN), make_record(1, date(2017, 3, 1))]
    for row in records:
        name = month_file_name(row["file_month"])
        write_table(
            tmp_path / "arrival_records" / f"{name}.parquet", "arrival_records", [row]
        )
    (tmp_path / "arrival_records" / "2016" / "notes.txt").touch()
    combined_df = RawTables(spark, tmp_path)["arrival_records"]
    assert_rows_equal(combined_df, make_raw_df(spark, "arrival_records", records))


def test_ambiguous_monthly_files_require_explicit_format(spark, tmp_path):
    stem = tmp_path / "arrival_records" / month_file_name(JAN)
    write_table(stem.with_suffix(".parquet"), "arrival_records", [make_record(1)])
    stem.with_suffix(".csv").touch()
    assert RawTables(spark, tmp_path, "parquet").month(JAN).count() == 1
    with pytest.raises(ValueError, match="Name the format"):
        RawTables(spark, tmp_path).month(JAN)


def test_snapshot_is_filtered_by_file_month_not_arrival_date(spark, tmp_path):
    records = [make_record(1, JAN), make_record(2, FEB, arrival=JAN)]
    raw = RawTables(spark, write_tables(tmp_path, arrival_records=records))
    assert_rows_equal(raw.month(FEB).select("cicid"), [(2,)])
    assert raw.month(MAR) is None


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    texts = [
        "" if line_number % 7 == 0 else f"line {line_number}"
        for line_number in range(1, 501)
    ]
    (tmp_path / "label_lines.txt").write_text("\n".join(texts))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_rows_equal(
            RawTables(spark, tmp_path)["label_lines"], enumerate(texts, start=1)
        )


def test_parses_delivered_files_and_flags_malformed_lines(spark, tmp_path):
    # The missing field, extra field and truncated JSON document are synthetic test cases.
    file_contents = {
        "states/a.csv": "state_code=state_name\n'NO' ='NORTH (ZONE=2) ' \n\n'SO'\nEA='EAST'=x\n",
        "cities/a.json": '[\n {"city_code": "AAA",\n  "city_name": "\\u00c9LAN"}\n]',
        "cities/b.json": '[\n {"city_code": "BBB"},\n {"city_',
        "cities/c.json": "[]",
    }
    for name, text in file_contents.items():
        path = tmp_path / "delivered_lines" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    lines_df = RawTables(spark, tmp_path)["delivered_lines"]

    assert_rows_equal(
        lines.parse_states(lines_df),
        [
            ("states/a.csv", 2, "NO", "NORTH (ZONE=2) ", False),
            ("states/a.csv", 4, "SO", None, True),
            ("states/a.csv", 5, "EA", "EAST", True),
        ],
    )
    assert_rows_equal(
        lines.parse_port_lists(lines_df),
        [
            ("cities/a.json", "AAA", "ÉLAN", None, False),
            ("cities/b.json", None, None, None, True),
        ],
    )


@pytest.mark.parametrize("length", [5, 30_000])
def test_field_splitting_is_independent_of_line_length(spark, length):
    # The malformed lines are synthetic test cases.
    name, quotes = "N" * length, "'" * length
    expected_by_line = {
        f"1|'{name}": (f"'{name}", False),
        f"1|'AB|{name}": ("'AB", True),
        f"1|'AB|{name}'  ": (f"AB|{name}", False),
        f"1|'{quotes}{quotes}'": (quotes, False),
        f"1|{name}{'|' * length}": (name, True),
    }
    input_rows = [("list", 2, "countries", line) for line in expected_by_line]
    parsed_df = lines.parse_countries(make_raw_df(spark, "delivered_lines", input_rows))
    assert_rows_equal(
        parsed_df.select("country", "malformed"), expected_by_line.values()
    )


def test_reads_delivery_containing_only_port_lists(spark, tmp_path):
    (tmp_path / "cities").mkdir()
    (tmp_path / "cities" / "ports + 5% é.json").write_text('[{"city_code": "AAA"}]')
    ports_df = lines.parse_port_lists(lines.read_delivery(spark, str(tmp_path)))
    assert_rows_equal(
        ports_df, [("cities/ports + 5% é.json", "AAA", None, None, False)]
    )
