import shutil
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from landfall.session import create_literal_df
from landfall.streaming import jobs
from landfall.streaming.runner import MicroBatch, LiveTable, read_landing_stream
from tests.helpers import (
    FEB,
    JAN,
    MAR,
    assert_rows_equal,
    write_month_file,
    get_physical_plan,
    make_raw_df,
    make_record,
    write_table,
)


@pytest.fixture
def land(spark, warehouse, tmp_path):
    """Return a helper that writes records to landing files and runs a stream until they are processed."""
    landing_dir = tmp_path / "landing"

    def run(start_stream, *record_batches: list[dict], **reader_options) -> None:
        for records in record_batches:
            file_index = len(list(landing_dir.glob("*")))
            write_table(
                landing_dir / f"{file_index}.parquet", "arrival_records", records
            )
        query = start_stream(
            read_landing_stream(spark, str(landing_dir), **reader_options), warehouse
        )
        assert query.awaitTermination(300)

    return run


def interrupt(*args):
    raise InterruptedError


def test_lost_checkpoint_does_not_duplicate_fact_rows(spark, warehouse, tmp_path):
    def ingest_and_delete_checkpoint(landing_dir: str) -> None:
        try:
            stream_df = read_landing_stream(spark, str(tmp_path / landing_dir))
            assert jobs.start_fact_ingest(stream_df, warehouse).awaitTermination(300)
        finally:
            shutil.rmtree(tmp_path / "warehouse" / "_streams")

    write_month_file(tmp_path / "old", JAN, [make_record(1), make_record(2)])
    write_month_file(tmp_path / "new", FEB, [make_record(1, FEB)])
    ingest_and_delete_checkpoint("old")
    with pytest.raises(StreamingQueryException, match="progress is lost.*2016-01-01"):
        ingest_and_delete_checkpoint("old")
    ingest_and_delete_checkpoint("new")
    assert_rows_equal(warehouse["fact"].select("file_month"), [(JAN,), (JAN,), (FEB,)])


def test_each_landed_file_is_ingested_exactly_once(land, warehouse):
    land(
        jobs.start_fact_ingest,
        [make_record(1), make_record(1)],
        [make_record(1, FEB)],
        max_bytes_per_batch=1,
    )
    land(jobs.start_fact_ingest)
    land(jobs.start_fact_ingest, [make_record(1, MAR, i94yr=None)])
    assert_rows_equal(
        warehouse["fact"].select("file_month", "arrival_year"),
        [(JAN, 2016), (JAN, 2016), (FEB, 2016), (MAR, None)],
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_file_month_is_parsed_from_file_name(
    spark, land, warehouse, tmp_path, file_format
):
    def write_and_ingest(file_name: str) -> None:
        records_df = make_raw_df(spark, "arrival_records", [make_record(1)]).drop(
            "file_month"
        )
        records_df.write.save(
            str(tmp_path / "landing" / file_name), file_format, header=True
        )
        land(jobs.start_fact_ingest, file_format=file_format)

    write_and_ingest(f"2016/i94_mar16_sub.{file_format}")
    with pytest.raises(
        StreamingQueryException, match="Cannot tell the month of .*/stray/"
    ):
        write_and_ingest("2016/stray")
    assert_rows_equal(
        warehouse["fact"].select("file_month", "arrival_date"), [(MAR, JAN)]
    )


def test_daily_counts_deduplicate_across_restarts_and_include_late_records(
    land, warehouse
):
    old_arrival_date = date(1960, 1, 1)
    land(
        jobs.start_port_daily_counts,
        [
            make_record(1),
            make_record(1),
            make_record(2, i94mode=2),
            make_record(1, MAR),
        ],
    )
    correction = make_record(1, FEB, JAN, admnum=make_record(1)["admnum"])
    late_records = [
        make_record(1),
        correction,
        make_record(2, FEB, old_arrival_date),
        make_record(3, FEB, i94port=None),
    ]
    land(jobs.start_port_daily_counts, late_records)
    land(jobs.start_port_daily_counts, [make_record(1, MAR), make_record(2, i94mode=2)])

    assert_rows_equal(
        jobs.port_daily_counts(warehouse),
        [("AAA", JAN, 3, 2), ("AAA", MAR, 1, 1), ("AAA", old_arrival_date, 1, 1)],
    )


def test_each_record_id_maps_to_unique_bitmap_position(land, warehouse):
    record_ids = [*range(-70, 200), 2**63 - 1, -(2**63)]
    records = [make_record(record_id, admnum=1) for record_id in record_ids]
    land(jobs.start_port_daily_counts, records[::2], records, max_bytes_per_batch=1)

    assert_rows_equal(
        jobs.port_daily_counts(warehouse),
        [("AAA", JAN, len(record_ids), len(record_ids))],
    )
    bitmap_count_exprs = "count(DISTINCT word)", "sum(bit_count(records))"
    assert_rows_equal(
        warehouse["counted_records"].selectExpr(*bitmap_count_exprs),
        [(8, len(record_ids))],
    )


def test_single_record_batch_rewrites_only_its_month_partition(land, warehouse):
    def list_data_files() -> set[str]:
        counts_df = warehouse["live_port_days"]
        bitmaps_df = warehouse["counted_records"]
        return {*counts_df.inputFiles(), *bitmaps_df.inputFiles()}

    land(
        jobs.start_port_daily_counts,
        [make_record(1, month) for month in (JAN, FEB, MAR)],
    )
    files_before = list_data_files()
    land(jobs.start_port_daily_counts, [make_record(2, FEB)])
    assert [
        "/arrival_month=201602/" in path for path in files_before - list_data_files()
    ] == [True]


def test_record_falls_in_seven_sliding_windows_across_dst_change(
    spark, land, warehouse
):
    sunday = date(2016, 10, 16)
    land(
        jobs.start_airport_load,
        [make_record(1, arrival=sunday), make_record(2, i94port="ZZZ")],
    )
    student = make_record(3, arrival=sunday + timedelta(days=6), i94visa=3)
    land(jobs.start_airport_load, [student, make_record(4, i94mode=2)])

    def make_window_row(offset: int, visitors: int, students: int) -> tuple:
        start = sunday + timedelta(days=offset)
        return "AAA", start, start + timedelta(days=7), visitors, students

    airports_df = create_literal_df(spark, [("AAA",), ("AAA",)], "iata_code string")
    assert_rows_equal(
        jobs.airport_weekly_load(warehouse, airports_df),
        [
            make_window_row(offset, 1 + (offset == 0), int(offset >= 0))
            for offset in range(-6, 7)
        ],
    )


def test_open_stays_apply_corrections_and_ignore_stale_records(land, warehouse):
    land(
        jobs.start_open_stays,
        [make_record(record_id, FEB, admnum=record_id) for record_id in (1, 2, 3)],
    )
    land(
        jobs.start_open_stays,
        [
            make_record(1, MAR, FEB, stay=3, admnum=1),
            make_record(2, MAR, JAN, admnum=2, i94addr=None),
        ],
        [
            make_record(9, JAN, stay=1, admnum=3, i94addr="SO"),
            make_record(8, admnum=None),
        ],
        max_bytes_per_batch=1,
    )
    assert_rows_equal(
        jobs.open_stays(warehouse), [("NO", 2, 1, FEB), (None, 1, 1, JAN)]
    )
    assert "immigration_id" not in get_physical_plan(jobs.open_stays(warehouse))


def test_lateness_is_measured_against_file_month(land, warehouse):
    land(
        jobs.start_late_records,
        [make_record(1, MAR, date(2016, 2, 28)), make_record(2, MAR)],
    )
    second_batch = [
        make_record(3, MAR, FEB),
        make_record(1, FEB, JAN),
        make_record(2, arrdate=None),
    ]
    land(jobs.start_late_records, second_batch)
    assert_rows_equal(
        jobs.late_records(warehouse), [(MAR, FEB, 2, 29, 15.5), (FEB, JAN, 1, 31, 31.0)]
    )


def test_stream_with_trigger_interval_keeps_running(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = jobs.start_fact_ingest(
        read_landing_stream(spark, str(landing_dir)), warehouse, "1 second"
    )
    try:
        for file_number in (1, 2):
            write_table(
                tmp_path / "upload", "arrival_records", [make_record(file_number)]
            )
            (tmp_path / "upload").rename(landing_dir / f"{file_number}.parquet")
            query.processAllAvailable()
            assert warehouse["fact"].count() == file_number
    finally:
        query.stop()


def make_port_counts_batch(spark, batch_id: int, *rows: tuple) -> MicroBatch:
    return MicroBatch(
        create_literal_df(spark, rows, "port string, visitors int"), "counts", batch_id
    )


def test_live_table_keeps_latest_rows_and_ignores_replayed_batch(spark, warehouse):
    live_table = LiveTable(warehouse.table("live"), ["port"])
    batches = [
        (0, [("A", 5), (None, 1)]),
        (1, [("A", 2)]),
        (1, [("A", 2)]),
        (2, [(None, 0)]),
    ]
    for batch_id, rows in batches:
        live_table.update(make_port_counts_batch(spark, batch_id, *rows))
    assert_rows_equal(live_table.read(), [("A", 2), (None, 0)])


def test_restart_from_batch_zero_overwrites_live_table(spark, warehouse):
    live_table = LiveTable(warehouse.table("live"), ["port"])
    live_table.update(make_port_counts_batch(spark, 7, ("A", 5), ("B", 1)))
    live_table.update(make_port_counts_batch(spark, 0, ("A", 6)))
    assert_rows_equal(live_table.read(), [("A", 6)])
