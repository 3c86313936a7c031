"""Tests for the sas7bdat reader, using small generated files in the 32-bit layout."""

import math
import struct
from pathlib import Path

import pandas as pd
import pytest
from pandas.io.sas.sas_constants import magic
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from landfall.cli import main
from landfall.plans.queries import read_binary_month_files
from landfall.plans.rewrites import convert_binary_months
from landfall.schemas import ARRIVAL_FILE_SCHEMA
from landfall.session import create_literal_df
from landfall.sources.months import month_file_name
from landfall.sources.raw import RawTables
from landfall.sources.sas import decode_files, read_sas
from landfall.streaming.jobs import start_fact_ingest
from tests.helpers import FEB, JAN, MAR, assert_rows_equal, make_raw_df, make_record

HEADER_SIZE = 1024
PAGE_SIZE = 4096
ROWS_PER_PAGE = 7
LATIN_1 = 29
META_PAGE = 0x000
DATA_PAGE = 0x100
MIXED_PAGE = 0x200

# Every column is eight bytes wide. The file reverses the schema's column order and adds an extra column.
COLUMNS = ["spare", *reversed(ARRIVAL_FILE_SCHEMA.names)]
STRING_COLUMNS = {
    field.name for field in ARRIVAL_FILE_SCHEMA if field.dataType.typeName() == "string"
}


def encode_row(row: dict, byte_order: str) -> bytes:
    return b"".join(
        (
            (row.get(name) or "").encode("latin-1").ljust(8)
            if name in STRING_COLUMNS
            else struct.pack(
                f"{byte_order}d", math.nan if row.get(name) is None else row[name]
            )
        )
        for name in COLUMNS
    )


def pack_row(row: bytes) -> tuple[bytes, int, int]:
    """Return a row as a subheader, RLE-compressing its first run of 17 spaces, if any."""

    def encode_literal(data: bytes) -> bytes:
        chunks = (data[start : start + 16] for start in range(0, len(data), 16))
        return b"".join(bytes([0x7F + len(chunk)]) + chunk for chunk in chunks)

    before, spaces, after = row.partition(b" " * 17)
    return (
        (encode_literal(before) + b"\xef" + encode_literal(after), 4, 1)
        if spaces
        else (row, 0, 1)
    )


def build_subheaders(
    byte_order: str, num_rows: int, compressed: bool
) -> list[tuple[bytes, int, int]]:
    """Build the subheaders for row and column sizes and for column text, names, attributes and formats."""
    num_columns = len(COLUMNS)
    text = bytes(10) + (b"SASYZCRL" if compressed else bytes(8)) + bytes(16)
    names = attributes = b""
    for index, name in enumerate(COLUMNS):
        names += struct.pack(f"{byte_order}HHH2x", 0, len(text) + 2, len(name))
        attributes += struct.pack(
            f"{byte_order}II2xBx", 8 * index, 8, 1 + (name in STRING_COLUMNS)
        )
        text += name.upper().encode()
    sizes = (8 * num_columns, num_rows, num_columns, ROWS_PER_PAGE)
    contents = [
        struct.pack(f"{byte_order}4s16xII8xI20xI416x", b"\xf7" * 4, *sizes),
        struct.pack(f"{byte_order}4sI4x", b"\xf6" * 4, num_columns),
        struct.pack(f"{byte_order}iH", -3, len(text) + 2) + text,
        struct.pack(f"{byte_order}i8x", -1) + names + bytes(8),
        struct.pack(f"{byte_order}i8x", -4) + attributes + bytes(8),
        *[struct.pack(f"{byte_order}i48x", -1026)] * num_columns,
    ]
    return [(content, 0, 0) for content in contents]


def encode_page(
    byte_order: str, page_type: int, subheaders: list[tuple], rows: list[bytes]
) -> bytes:
    subheader_data = b"".join(content for content, _, _ in subheaders)
    header = struct.pack(
        f"{byte_order}16xHHH2x", page_type, len(subheaders) + len(rows), len(subheaders)
    )
    offset = PAGE_SIZE - len(subheader_data)
    for content, compression, subheader_type in subheaders:
        header += struct.pack(
            f"{byte_order}IIBB2x", offset, len(content), compression, subheader_type
        )
        offset += len(content)
    header += bytes(len(header) % 8)
    return (header + b"".join(rows)).ljust(
        PAGE_SIZE - len(subheader_data), b"\0"
    ) + subheader_data


def write_sas_file(
    path: Path, records: list[dict], compressed: bool = False, byte_order: str = "<"
) -> str:
    rows = [encode_row(row, byte_order) for row in records]
    page_starts = range(0, max(len(rows), 1), ROWS_PER_PAGE)
    first_chunk, *remaining_chunks = (
        rows[start : start + ROWS_PER_PAGE] for start in page_starts
    )
    subheaders = build_subheaders(byte_order, len(rows), compressed)
    if compressed:
        pages = [
            encode_page(
                byte_order, META_PAGE, [*subheaders, *map(pack_row, first_chunk)], []
            )
        ]
        pages += [
            encode_page(byte_order, META_PAGE, list(map(pack_row, chunk)), [])
            for chunk in remaining_chunks
        ]
    else:
        pages = [encode_page(byte_order, MIXED_PAGE, subheaders, first_chunk)]
        pages += [
            encode_page(byte_order, DATA_PAGE, [], chunk) for chunk in remaining_chunks
        ]
    header = bytearray(magic.ljust(HEADER_SIZE, b"\0"))
    header[37], header[70] = byte_order == "<", LATIN_1
    struct.pack_into(
        f"{byte_order}III", header, 196, HEADER_SIZE, PAGE_SIZE, len(pages)
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(header + b"".join(pages))
    return str(path)


def make_sample_records(count: int, month=JAN) -> list[dict]:
    optional_fields = {
        "occup": "ÉLÈVE",
        "fltno": " 042",
        "airline": "XA",
        "gender": "F",
        "visapost": "POS",
    }
    return [
        (
            make_record(i, month, stay=i / 2, **optional_fields)
            if i % 3
            else make_record(i, month)
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("order", "<>", ids=["little-endian", "big-endian"])
@pytest.mark.parametrize("packed", [False, True], ids=["plain", "compressed"])
@pytest.mark.parametrize("slice_bytes", [3000, 3 * PAGE_SIZE, 1 << 20])
def test_reads_each_row_once_for_any_split_size(
    spark, tmp_path, order, packed, slice_bytes
):
    records = make_sample_records(45)
    path = write_sas_file(tmp_path / "a month.sas7bdat", records, packed, order)
    assert len(pd.read_sas(path)) == len(records)

    actual_df = read_sas(spark, {JAN: path}, slice_bytes=slice_bytes)
    assert_rows_equal(actual_df, make_raw_df(spark, "arrival_records", records))
    has_multiple_partitions = (
        actual_df.select(spark_partition_id()).distinct().count() > 1
    )
    assert has_multiple_partitions == (slice_bytes < Path(path).stat().st_size)


def test_monthly_sas_files_load_individually_and_convert_in_bulk(spark, tmp_path):
    source_dir = tmp_path / "arrival_records"
    row_counts = {JAN: 20, FEB: 3, MAR: 0}
    for month, count in row_counts.items():
        write_sas_file(
            source_dir / f"{month_file_name(month)}.sas7bdat",
            make_sample_records(count, month),
        )

    february_df = make_raw_df(spark, "arrival_records", make_sample_records(3, FEB))
    assert_rows_equal(RawTables(spark, tmp_path).month(FEB), february_df)
    converted_df = convert_binary_months(
        spark, str(source_dir), str(tmp_path / "converted")
    )
    assert_rows_equal(
        converted_df,
        february_df.union(
            make_raw_df(spark, "arrival_records", make_sample_records(20))
        ),
    )


def test_converted_table_takes_precedence_over_monthly_files(spark, tmp_path):
    source_dir = tmp_path / "arrival_records"
    table_path = tmp_path / "arrival_records.parquet"
    write_sas_file(
        source_dir / f"{month_file_name(FEB)}.sas7bdat", make_sample_records(3, FEB)
    )
    assert main(["convert", str(source_dir), str(table_path)]) == 0

    raw = RawTables(spark, tmp_path)
    assert raw.path_of("arrival_records") == str(table_path)
    assert_rows_equal(
        raw.month(FEB),
        make_raw_df(spark, "arrival_records", make_sample_records(3, FEB)),
    )


def test_whole_file_and_split_reads_match_for_files_from_another_encoder(
    spark, sample_data, tmp_path
):
    data_dir = sample_data / "sf0.01"
    files_pdf = pd.read_parquet(data_dir / "month_files.parquet")
    for name, content in zip(files_pdf.file_name, files_pdf.content):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    whole_file_df = read_binary_month_files(spark, str(data_dir))

    row_counts = [
        (name, len(pd.read_sas(tmp_path / name))) for name in files_pdf.file_name
    ]
    assert_rows_equal(
        whole_file_df.groupBy("file_name").count(),
        [entry for entry in row_counts if entry[1]],
    )
    month_files = whole_file_df.select("file_month", "file_name").distinct().collect()
    split_df = read_sas(
        spark,
        {month: str(tmp_path / name) for month, name in month_files},
        None,
        20_000,
    )
    assert_rows_equal(split_df, whole_file_df.drop("file_name"))


def test_file_that_grew_after_listing_is_read_in_full(spark, tmp_path):
    path = write_sas_file(tmp_path / "month.sas7bdat", make_sample_records(45))
    listing_df = create_literal_df(
        spark, [(JAN, path, 7000)], "file_month date, path string, size long"
    )
    assert decode_files(listing_df, slice_bytes=3000).count() == 45


def test_truncated_file_raises_instead_of_dropping_rows(spark, tmp_path):
    # The corruption is synthetic.
    path = Path(write_sas_file(tmp_path / "month.sas7bdat", make_sample_records(45)))
    path.write_bytes(path.read_bytes()[:-PAGE_SIZE])
    with pytest.raises(PythonException, match="is cut off"):
        read_sas(spark, {JAN: str(path)}).collect()
