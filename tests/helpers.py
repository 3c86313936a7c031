"""Test helpers for building small raw tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.functions.dates import EPOCH
from landfall.schemas import RAW_SCHEMAS
from landfall.session import create_literal_df
from landfall.sources.months import month_file_name

JAN, FEB, MAR, APR = (date(2016, month, 1) for month in (1, 2, 3, 4))


def make_record(
    cicid: int,
    file_month: date = JAN,
    arrival: date | None = None,
    stay=None,
    **overrides,
):
    """Build a valid arrival record. `arrival` defaults to the first day of the file month."""
    arrival = arrival or file_month
    epoch_days = (arrival - EPOCH).days
    return {
        "file_month": file_month,
        "cicid": cicid,
        "admnum": file_month.toordinal() * 10_000 + cicid,
        "arrdate": epoch_days,
        "depdate": None if stay is None else epoch_days + stay,
        "i94yr": arrival.year,
        "i94mon": arrival.month,
        "dtadfile": f"{file_month:%Y%m%d}",
        "i94res": 101,
        "i94port": "AAA",
        "i94addr": "NO",
        "i94mode": 1,
        "i94visa": 2,
        **overrides,
    }


def _to_arrow_table(name: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    schema = to_arrow_schema(RAW_SCHEMAS[name])
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_raw_df(
    spark: SparkSession, name: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a raw table DataFrame from dicts or tuples, filling missing columns with null."""
    padded_rows = [row.values() for row in _to_arrow_table(name, rows).to_pylist()]
    return create_literal_df(spark, padded_rows, RAW_SCHEMAS[name])


def write_table(path: Path, name: str, rows: Iterable[dict | Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def write_month_file(folder: Path, month: date, records: list[dict]) -> Path:
    """Write a monthly file to a source folder, overwriting it if it exists."""
    path = folder / "arrival_records" / f"{month_file_name(month)}.parquet"
    write_table(path, "arrival_records", records)
    return path


def make_unreadable(path: Path) -> None:
    """Corrupt a file but preserve its size and mtime, so only a job that opens it is affected."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def write_tables(folder: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write a Parquet snapshot of all raw tables. Omitted tables are written empty."""
    for name in RAW_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a snapshot and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(value):
        return value is None, (
            float(f"{value:.12g}") if isinstance(value, float) else value
        )

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _is_close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float) and not other.is_integer():
        return math.isclose(value, other, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(value, float) and other is not None:
        return abs(value - other) <= 1e-9
    return value == other


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), (actual[:20], expected[:20])
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), (row, expected_row)


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    columns, rows = run_sql(folder, sql)
    assert result_df.columns == columns
    assert_rows_equal(result_df, rows)


def get_physical_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def count_tasks_per_write(job: Callable[[], object]) -> dict[tuple[str, ...], int]:
    """Run a job and return the task count of each table write, keyed by the table's columns."""
    task_counts = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(self, path):
        task_counts[tuple(self._df.columns)] = self._df.rdd.getNumPartitions()
        original_write(self, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        job()
    return task_counts


def _sum_subtree_shuffle_metric(node, metric: str) -> int:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _sum_subtree_shuffle_metric(node.executedPlan(), metric)
    if node_type.endswith("QueryStageExec"):
        return _sum_subtree_shuffle_metric(node.plan(), metric)
    node_value = (
        node.metrics().apply(metric).value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    children = map(node.children().apply, range(node.children().size()))
    return node_value + sum(
        _sum_subtree_shuffle_metric(child, metric) for child in children
    )


def measure_shuffle(
    job: Callable[[], DataFrame], metric: str = "shuffleRecordsWritten"
) -> int:
    """Run a job and sum a shuffle metric across the plans of its table writes and its result."""
    metric_values = []
    original_write = DataFrameWriter.parquet

    def record_metric(df: DataFrame) -> None:
        df.collect()
        metric_values.append(
            _sum_subtree_shuffle_metric(df._jdf.queryExecution().executedPlan(), metric)
        )

    def record_and_write(self, path):
        record_metric(self._df)
        original_write(self, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        record_metric(job())
    return sum(metric_values)
