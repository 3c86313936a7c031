"""Read a directory of raw inputs, in their native formats or as a Parquet snapshot."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from landfall import files
from landfall.schemas import ARRIVAL_RECORDS_SCHEMA, RAW_SCHEMAS
from landfall.session import create_literal_df
from landfall.sources.delimited import LAYOUTS, read_delimited
from landfall.sources.lines import read_delivery, read_numbered_lines
from landfall.sources.months import (
    list_delivered_months,
    find_month_file,
    filter_by_file_month,
    read_month,
)

# File extensions to try for each table when it is not stored as Parquet, in order of preference.
_NATIVE_EXTENSIONS = {
    **{table: (".csv",) for table in LAYOUTS},
    "city_codes": (".jsonl", ".json"),
    "label_lines": (".txt",),
    "arrival_records": ("",),
    "delivered_lines": ("",),
    "month_files": (),
}


class RawTables:
    """Access a directory's raw tables by name, e.g. `raw["airline_codes"]`.

    A table is read from `<name>.parquet` if that exists, and otherwise in its native format:

    * `<name>.csv` for the delimited sources, each in its own layout;
    * `city_codes.json`, one JSON array, or `city_codes.jsonl`, one object per line;
    * `label_lines.txt`, the agency's label file;
    * `arrival_records/<YYYY>/i94_<mon><yy>_sub.<extension>`, read as `month_format`;
    * `delivered_lines/<feed>/`, additional deliveries that are still unparsed.

    `month_files`, which stores one whole sas7bdat file per row, has no native format.

    Monthly files alongside `arrival_records.parquet` are still read: a file takes precedence if
    its month is missing from the snapshot, or if it was delivered after the snapshot was written.

    `paths` overrides individual table locations, with absolute paths or paths relative to `folder`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        month_format: str | None = None,
        paths: Mapping[str, str] | None = None,
    ):
        unknown = set(paths or {}) - set(RAW_SCHEMAS)
        if unknown:
            raise ValueError(
                f"Unknown raw tables {sorted(unknown)}; choose from {[*RAW_SCHEMAS]}"
            )
        self.spark = spark
        self.folder = str(folder)
        self.month_format = month_format
        self.paths = dict(paths or {})

    def __getitem__(self, table: str) -> DataFrame:
        schema = RAW_SCHEMAS[table]
        path = self.path_of(table)
        if table == "arrival_records":
            return self._all_records()
        if path.endswith(".parquet") or table == "month_files":
            return self._parquet(table)
        if table in LAYOUTS:
            return read_delimited(self.spark, path, LAYOUTS[table])
        if table == "city_codes":
            is_array = not path.endswith(".jsonl")
            return self.spark.read.schema(schema).json(
                path, multiLine=is_array, mode="FAILFAST"
            )
        if table == "label_lines":
            return read_numbered_lines(self.spark, path).select(schema.names)
        return read_delivery(self.spark, path)

    def month(self, run_date: date) -> DataFrame | None:
        """Read the records for the run date's file month, or return None if it is unavailable."""
        snapshot_path, source_dir = self._record_sources()
        if snapshot_path and not self._is_newer(run_date, source_dir, snapshot_path):
            month_df = filter_by_file_month(self._parquet("arrival_records"), run_date)
            if not month_df.isEmpty():
                return month_df
        return read_month(self.spark, source_dir, run_date, self.month_format)

    def months(self, months: Iterable[date]) -> DataFrame:
        """Union the records for the given months, all of which must have been delivered."""
        dfs = list(map(self.month, months)) or [
            create_literal_df(self.spark, [], ARRIVAL_RECORDS_SCHEMA)
        ]
        return reduce(DataFrame.union, dfs)

    def delivered(self) -> list[date]:
        """List the delivered months in chronological order."""
        snapshot_path, source_dir = self._record_sources()
        return sorted(
            {
                *list_delivered_months(self.spark, source_dir),
                *self._snapshot_months(snapshot_path),
            }
        )

    def fingerprints(self) -> dict[str, str]:
        """Return the `fingerprint` of each month that has its own file or snapshot partition."""
        snapshot_path, source_dir = self._record_sources()
        months = {
            *list_delivered_months(self.spark, source_dir),
            *self._partition_months(snapshot_path),
        }
        return {str(month): self.fingerprint(month) for month in months}

    def fingerprint(self, month: date) -> str | None:
        """Return a string that changes when the month is redelivered, without reading records."""
        snapshot_path, source_dir = self._record_sources()
        path = find_month_file(self.spark, source_dir, month, self.month_format)
        if snapshot_path and not path:
            partition_path = files.join(
                snapshot_path, f"file_month={month.replace(day=1)}"
            )
            path = (
                partition_path
                if files.exists(self.spark, partition_path)
                else snapshot_path
            )
        return path and files.fingerprint(self.spark, path)

    def path_of(self, table: str) -> str:
        """Resolve a table's input path."""
        if table in self.paths:
            path = str(self.paths[table]).rstrip("/")
            return (
                path
                if path.startswith("/") or ":/" in path
                else files.join(self.folder, path)
            )
        extensions = (".parquet", *_NATIVE_EXTENSIONS[table])
        candidates = [
            files.join(self.folder, table + extension) for extension in extensions
        ]
        return next(
            (path for path in candidates if files.exists(self.spark, path)),
            candidates[-1],
        )

    def _parquet(self, table: str) -> DataFrame:
        schema = RAW_SCHEMAS[table]
        # Restore the column order: Spark puts partition columns last regardless of the schema.
        return (
            self.spark.read.schema(schema)
            .parquet(self.path_of(table))
            .selectExpr(*schema.names)
        )

    def _record_sources(self) -> tuple[str | None, str]:
        """Return the records' Parquet snapshot path (or None) and the monthly file directory."""
        path = self.path_of("arrival_records")
        return path if path.endswith(".parquet") else None, path.removesuffix(
            ".parquet"
        )

    def _all_records(self) -> DataFrame:
        snapshot_path, source_dir = self._record_sources()
        file_months = list_delivered_months(self.spark, source_dir)
        if not snapshot_path:
            if not file_months:
                raise FileNotFoundError(
                    f"There are no monthly arrival files in {source_dir}"
                )
            return self.months(file_months)
        snapshot_months = self._snapshot_months(snapshot_path) if file_months else []
        changed_months = [
            month
            for month in file_months
            if month not in snapshot_months
            or self._is_newer(month, source_dir, snapshot_path)
        ]
        snapshot_df = self._parquet("arrival_records")
        if not changed_months:
            return snapshot_df
        return snapshot_df.filter(~snapshot_df.file_month.isin(changed_months)).union(
            self.months(changed_months)
        )

    def _partition_months(self, snapshot_path: str | None) -> list[date]:
        partitions = (
            files.list_subfolders(self.spark, snapshot_path, "file_month=*")
            if snapshot_path
            else []
        )
        return [date.fromisoformat(name.partition("=")[2]) for name in partitions]

    def _snapshot_months(self, snapshot_path: str | None) -> list[date]:
        if (
            partition_months := self._partition_months(snapshot_path)
        ) or not snapshot_path:
            return partition_months
        months_df = self._parquet("arrival_records").select("file_month").distinct()
        return [row.file_month for row in months_df.collect()]

    def _is_newer(self, month: date, source_dir: str, snapshot_path: str) -> bool:
        """Return whether the month has a source file that is newer than the snapshot."""
        path = find_month_file(self.spark, source_dir, month, self.month_format)
        changed_at = partial(files.changed_at, self.spark)
        return path is not None and changed_at(path) > changed_at(snapshot_path)
