import duckdb
import pytest

from landfall.cli import main
from tests.helpers import FEB, JAN, assert_rows_equal, make_record, write_table


@pytest.fixture
def source(tmp_path):
    """Create source files in their native formats, with one port, one state and two months."""
    source_dir = tmp_path / "source"
    records_dir = source_dir / "arrival_records" / "2016"
    write_table(
        records_dir / "i94_jan16_sub.parquet",
        "arrival_records",
        [make_record(1, admnum=5)],
    )
    write_table(
        records_dir / "i94_feb16_sub.parquet",
        "arrival_records",
        [make_record(1, FEB, admnum=5)],
    )
    file_contents = {
        "airline_codes.csv": "iata_code,icao_code,airline,call_sign,country_region\nXA,,Air,,\n",
        "airport_codes.csv": "type,name,iso_country,iso_region,municipality,iata_code,coordinates\n"
        'large,Elan Field,US,US-NO,Elan,AAA,"40.1, -99.2"\n',
        "country_codes.csv": "Code|Country\n101|'ARLAND'\n",
        "state_codes.csv": "state_code=state_name\n'NO'='NORTH'\n'SO'='S. LAND'\n",
        "state_gdp.csv": "state,GDP,gdp_per_capita,Region\n"
        " North ,70,5,Coast\nSouth Land,9,3,Coast\n",
        "city_codes.json": '[\n{"city_code": "AAA", "city_name": "ELAN", "state": "NO"}\n]',
        "city_temperatures.csv": "dt,AverageTemperature,City,Country,Latitude,Longitude\n"
        "2015-04-01,10.5,Elan,United States,40N,99W\n",
        "city_demographics.csv": "City;State;Total Population;State Code\nElan;North;100;NO\n",
    }
    for name, text in file_contents.items():
        (source_dir / name).write_text(text)
    return source_dir


@pytest.fixture
def landfall(spark, capsys):
    """Provide a CLI runner that asserts the command succeeds and returns its stdout."""

    def run(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run


def test_end_to_end_from_source_files_to_query_results(
    spark, landfall, source, warehouse, tmp_path
):
    assert "airports" in landfall("run", source, warehouse.folder, JAN)
    assert "skipped" in landfall(
        "backfill", source, warehouse.folder, JAN, "2016-03-01"
    )
    assert "fact/arrival_year=2016" in landfall("check", warehouse.folder)
    assert "10.5" in landfall("sql", warehouse.folder, "SELECT spring_temp FROM city")
    landfall("publish", warehouse.folder)
    assert "Winter" in landfall(
        "sql", warehouse.folder, "SELECT label FROM dashboard_seasons"
    )

    landfall("query", "top_ports", warehouse.folder, "--output", tmp_path / "ports")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "ports")), [("AAA", "ELAN", 2)])
    assert "ELAN" in landfall("query", "top_ports", source)


def test_rebuilds_dimension_with_alias(landfall, source, warehouse):
    state_only_args = ("dimensions", source, warehouse.folder, "--only", "state")
    landfall(*state_only_args)
    assert landfall("unused", warehouse.folder) == ""
    landfall(*state_only_args, "--rebuild", "--state-alias", "S. LAND=SOUTH LAND")
    assert warehouse["state"].count() == 2
    assert landfall("unused", warehouse.folder).startswith(
        f"{warehouse.folder}/state/_retired/"
    )


def test_incremental_commands(landfall, source, warehouse):
    for day in (JAN, FEB, FEB):
        landfall("merge", source, warehouse.folder, "--through", day)
        landfall("refresh", source, warehouse.folder)
    assert "daily_totals" in landfall("nightly", source, warehouse.folder)
    assert_rows_equal(
        warehouse["admissions"].select("immigration_id", "arrival_date"), [(5.0, FEB)]
    )
    assert_rows_equal(
        warehouse["daily_totals"].select("arrival_date", "visitors"),
        [(JAN, 1), (FEB, 1)],
    )


def test_detects_and_repairs_duplicate_month_load(landfall, source, warehouse, capsys):
    for day in (JAN, FEB, FEB):
        landfall("load", source, warehouse.folder, day)
    assert f"{FEB}|true" in landfall("compact", warehouse.folder, "--month", FEB)
    assert main(["reconcile", str(source), warehouse.folder]) == 1
    assert f"{FEB} is repeated" in capsys.readouterr().err

    landfall("load", source, warehouse.folder, FEB, "--validate")
    assert "equal" in landfall("reconcile", source, warehouse.folder)
    fact = duckdb.read_parquet(
        f"{warehouse.folder}/fact/*/*/*.parquet", hive_partitioning=True
    )
    assert_rows_equal(
        fact.select("file_month", "arrival_year").fetchall(), [(JAN, 2016), (FEB, 2016)]
    )


def test_runs_stream_and_queries_its_output(landfall, warehouse, tmp_path):
    write_table(
        tmp_path / "landing" / "a.parquet",
        "arrival_records",
        [make_record(1, FEB, JAN)],
    )
    landfall("stream", "late-records", tmp_path / "landing", warehouse.folder)
    assert "2016-01-01" in landfall("query", "live_late_records", warehouse.folder)


def test_queries_are_listed_and_accept_parameters(landfall, source):
    assert "Which seasons bring most travellers?" in landfall("list")
    forecast = landfall(
        "query", "port_arrivals_forecast", source, "--set", "month=2016-03-01"
    )
    assert "2016-03-31" in forecast
    assert "Pleasure" not in landfall(
        "query", "long_stay_rates", source, "--set", "limit_days=999"
    )
    with pytest.raises(SystemExit, match="takes only"):
        landfall("query", "top_ports", source, "--set", "colour=red")


def test_failed_quality_check_returns_exit_code_1(spark, tmp_path, capsys):
    (tmp_path / "fact").mkdir()
    assert main(["check", str(tmp_path)]) == 1
    assert "Data quality check failed. No rows in: fact" in capsys.readouterr().err
