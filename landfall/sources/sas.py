"""Read monthly arrival files in parallel from their original binary format, sas7bdat.

A file consists of a header followed by fixed-size pages. The leading pages hold column metadata,
and no row spans a page boundary, so the leading pages plus any contiguous range of later pages form
a readable file. Each task assembles one such slice and decodes it with pandas.

Tasks open the files through PyArrow, which supports local, HDFS, S3, GCS and Azure paths.
"""

import io
import re
import struct
import sys
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from datetime import date
from functools import partial

import pandas as pd
import pyarrow as pa
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall import files
from landfall.schemas import ARRIVAL_FILE_SCHEMA, ARRIVAL_RECORDS_SCHEMA
from landfall.session import create_literal_df

SLICE_BYTES = 32 << 20
BATCH_ROWS = 1 << 15

# Page types: pages of uncompressed rows, and pages whose subheaders may hold compressed rows.
PAGE_TYPE_MASK = 0xFF00
PLAIN_ROW_PAGES = (0x0100, 0x0200)
SUBHEADER_PAGES = (0x0000, 0x4000)

# Subheader pointer flags: the type code for rows, then the uncompressed and compressed codes.
ROW_KIND, UNPACKED, PACKED = 1, 0, 4

# Serialize this module's functions with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_sas(
    spark: SparkSession,
    paths_by_month: Mapping[date, str],
    encoding: str | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Read the given monthly files, splitting them across tasks in slices of `slice_bytes`.

    A month's path may also be a directory of files. Strings are decoded with the encoding declared
    in the file header unless `encoding` is given. Blank strings and missing numbers become null.
    """
    file_entries = [
        (file_month, path, size)
        for file_month, month_path in paths_by_month.items()
        for path, size in files.list_file_sizes(spark, month_path)
    ]
    files_df = create_literal_df(
        spark, file_entries, "file_month date, path string, size long"
    )
    num_full_slices = sum(size for _, _, size in file_entries) // slice_bytes
    return decode_files(files_df, num_full_slices, encoding, slice_bytes)


def decode_files(
    files_df: DataFrame,
    min_partitions: int = 1,
    encoding: str | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Decode the files listed in a batch or streaming DataFrame of (file_month, path, size).

    Slices are distributed over `min_partitions` partitions or one per core, whichever is greater.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    offsets_expr = f"sequence(0, greatest(size - 1, 0), {slice_bytes})"
    # The last slice is unbounded, so no data is lost if a file was still growing when listed.
    end_expr = f"start + {slice_bytes}"
    return (
        files_df.selectExpr("*", f"explode({offsets_expr}) AS start")
        .selectExpr(
            "file_month",
            "path",
            "start",
            f"IF({end_expr} < size, {end_expr}, {sys.maxsize}) AS end",
        )
        .repartition(max(min_partitions, parallelism))
        .mapInArrow(partial(_decode_slices, encoding), ARRIVAL_RECORDS_SCHEMA)
    )


def decode_contents(stored: DataFrame) -> DataFrame:
    """Decode (file_name, file_month, content) rows into records tagged with their `file_name`.

    Intended for files small enough to store whole in a table; each is decoded by a single task.
    """
    parallelism = stored.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    schema = StructType([stored.schema["file_name"], *ARRIVAL_RECORDS_SCHEMA])
    return stored.repartition(num_partitions, "file_name").mapInArrow(
        _decode_contents, schema
    )


def _decode_contents(stored: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_row in (row for batch in stored for row in batch.to_pylist()):
        reader = pd.read_sas(
            io.BytesIO(file_row["content"]), format="sas7bdat", chunksize=BATCH_ROWS
        )
        for records in _iter_record_batches(reader, file_row["file_month"], None):
            yield records.add_column(
                0, "file_name", pa.repeat(file_row["file_name"], len(records))
            )


def _decode_slices(
    encoding: str | None, slices: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_slice in (row for batch in slices for row in batch.to_pylist()):
        reader = _open_slice(file_slice["path"], file_slice["start"], file_slice["end"])
        yield from _iter_record_batches(reader, file_slice["file_month"], encoding)


def _iter_record_batches(
    reader: SAS7BDATReader, file_month: date, encoding: str | None
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(ARRIVAL_FILE_SCHEMA)
    file_encoding = reader.inferred_encoding
    charset = encoding or ("latin-1" if "unknown" in file_encoding else file_encoding)
    for chunk in reader:
        chunk = chunk.rename(columns=str.lower)
        columns = [
            _to_arrow_array(chunk[field.name], field.type, charset) for field in schema
        ]
        month_column = pa.repeat(pa.scalar(file_month, pa.date32()), len(chunk))
        yield pa.record_batch([month_column, *columns], ARRIVAL_RECORDS_SCHEMA.names)


def _to_arrow_array(
    values: pd.Series, data_type: pa.DataType, encoding: str
) -> pa.Array:
    """Convert a Series to a typed Arrow array. Codes repeat, so decode distinct strings once."""
    if data_type != pa.string():
        return pa.array(values, data_type, from_pandas=True)
    dict_array = pa.array(values, pa.binary(), from_pandas=True).dictionary_encode()
    decoded_values = [
        value.decode(encoding) for value in dict_array.dictionary.to_pylist()
    ]
    return pa.array(decoded_values, data_type).take(dict_array.indices)


def _open_file(path: str) -> pa.NativeFile:
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file(path.removeprefix("file:"))
    file_system, fs_path = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", path))
    return file_system.open_input_file(fs_path)


def _open_slice(path: str, start: int, end: int) -> SAS7BDATReader:
    """Open a reader for the pages that start within a byte range, leaving strings undecoded."""
    with _open_file(path) as source:
        # Creating the reader consumes the header and all pages through the first one with rows.
        metadata = SAS7BDATReader(source, compression=None)
        prefix = source.read_at(source.tell(), 0)
        page_size, page_count = _read_page_size_and_count(prefix, metadata)
        expected_size = metadata.header_length + page_size * page_count
        if source.size() < expected_size:
            raise ValueError(f"{path} is cut off: it should have {page_count} pages")
        offsets = range(len(prefix), expected_size, page_size)
        offsets = offsets[bisect_left(offsets, start) : bisect_left(offsets, end)]
        pages = source.read_at(len(offsets) * page_size, offsets[0]) if offsets else b""

    reader = SAS7BDATReader(
        io.BytesIO(prefix + pages),
        convert_dates=False,
        convert_text=False,
        chunksize=BATCH_ROWS,
    )
    prefix_row_count = _count_rows(
        prefix[metadata.header_length :], page_size, metadata
    )
    reader.row_count = prefix_row_count + _count_rows(pages, page_size, metadata)
    if start and prefix_row_count:
        # Skip the rows in the leading pages; they belong to the file's first slice.
        reader.read(prefix_row_count)
    return reader


def _read_page_size_and_count(
    header: bytes, metadata: SAS7BDATReader
) -> tuple[int, int]:
    # Header byte 35 flags four bytes of padding before the page size and page count.
    offset = 204 if header[35:36] == b"3" else 200
    return struct.unpack_from(
        metadata.byte_order + ("IQ" if metadata.U64 else "II"), header, offset
    )


def _count_rows(pages: bytes, page_size: int, metadata: SAS7BDATReader) -> int:
    """Count the rows in consecutive pages using only the page headers."""
    page_header = struct.Struct(
        metadata.byte_order + ("32xHHH2x" if metadata.U64 else "16xHHH2x")
    )
    pointer = struct.Struct(
        metadata.byte_order + ("8xQBB6x" if metadata.U64 else "4xIBB2x")
    )

    def is_row_pointer(length: int, compression: int, subheader_type: int) -> bool:
        is_uncompressed_row = compression == UNPACKED and length == metadata.row_length
        return (
            length > 0
            and subheader_type == ROW_KIND
            and (compression == PACKED or is_uncompressed_row)
        )

    row_count = 0
    for offset in range(0, len(pages), page_size):
        page_type, block_count, subheader_count = page_header.unpack_from(pages, offset)
        if page_type & PAGE_TYPE_MASK in PLAIN_ROW_PAGES:
            row_count += block_count - subheader_count
        elif page_type & PAGE_TYPE_MASK in SUBHEADER_PAGES and metadata.compression:
            pointer_bytes = pages[
                offset
                + page_header.size : offset
                + page_header.size
                + subheader_count * pointer.size
            ]
            row_count += sum(
                is_row_pointer(*fields) for fields in pointer.iter_unpack(pointer_bytes)
            )
    return row_count
