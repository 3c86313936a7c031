"""Upserts into `admissions`, the fact table deduplicated to the latest row per admission number."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from landfall.operators.fact import RECORD_KEY, get_current_admissions, shape_fact
from landfall.session import interim_tables, run_concurrently
from landfall.sinks.tables import Notes, StoredTable
from landfall.sources.raw import RawTables
from landfall.star import Warehouse


def merge_deliveries(
    raw: RawTables, warehouse: Warehouse, end_date: date = date.max
) -> list[date]:
    """Merge new monthly files up to `end_date` into `admissions` and return the months read.

    If a previously merged file has been redelivered, the table is rebuilt from all files, because
    a correction that was removed from the file must be reverted to the record it replaced.
    """
    merged_fingerprints = warehouse.table("admissions").version().notes
    months = [
        month
        for month in raw.delivered()
        if month <= end_date or str(month) in merged_fingerprints
    ]
    fingerprints = {month: raw.fingerprint(month) for month in months}
    changed = {
        month: value
        for month, value in fingerprints.items()
        if merged_fingerprints.get(str(month)) != value
    }
    full_refresh = any(merged_fingerprints.get(str(month)) for month in changed)
    pending = fingerprints if full_refresh else changed
    if pending:
        merge_corrections(warehouse, raw.months(pending), pending, full_refresh)
    return list(pending)


def merge_corrections(
    warehouse: Warehouse,
    records: DataFrame,
    fingerprints: Mapping[date, str] | None = None,
    full_refresh: bool = False,
) -> None:
    """Upsert arrival records into `admissions`, keeping the latest filing per admission number.

    Records without a number go to `unnumbered_records`. Stored rows retain their record key, so the
    merge is idempotent and independent of file order for both tables. Merged months are recorded
    in the table metadata, with their `fingerprints` if known. `full_refresh` overwrites both tables.
    """

    def get_month_fingerprints() -> Mapping[date, str | None]:
        distinct_months = records.select("file_month").distinct()
        return fingerprints or {
            row.file_month: None for row in distinct_months.collect()
        }

    table = warehouse.table("admissions")
    unnumbered = records.filter("admnum IS NULL")
    with interim_tables(warehouse.spark) as materialize:
        incoming, month_fingerprints, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                get_current_admissions(shape_fact(records, keep=RECORD_KEY))
            ),
            get_month_fingerprints,
            lambda: _append_unnumbered_records(
                warehouse.table("unnumbered_records"), unnumbered, full_refresh
            ),
        )
        metadata = {
            str(month): fingerprint for month, fingerprint in month_fingerprints.items()
        }
        if full_refresh or not table.exists():
            table.replace(incoming.hint("rebalance", *table.partition_by), metadata)
        else:
            _upsert(
                table,
                incoming,
                materialize(_find_key_conflicts(table, incoming)),
                metadata,
            )


def _find_key_conflicts(table: StoredTable, incoming: DataFrame) -> DataFrame:
    """Return the keys found on both sides, with their stored partition and a `corrected` flag."""
    filing_order = struct(*RECORD_KEY)
    is_corrected = (col("incoming") > filing_order).alias("corrected")
    return (
        table.read()
        .join(
            incoming.select("immigration_id", filing_order.alias("incoming")),
            "immigration_id",
        )
        .select("immigration_id", *table.partition_by, is_corrected)
    )


def _upsert(
    table: StoredTable, incoming: DataFrame, conflicts: DataFrame, metadata: Notes
) -> None:
    """Insert new admissions and replace corrected ones.

    Conflict detection compares only keys. Full rows are read only from partitions that contain a
    superseded row.
    """
    partition_columns = list(table.partition_by)
    corrected_keys = conflicts.filter("corrected")
    stale_keys = conflicts.filter("NOT corrected")
    # Collects at most one row per partition.
    affected_files = table.content().in_partitions(
        partition_columns, corrected_keys.select(partition_columns).distinct().collect()
    )
    unchanged_rows = table.read(affected_files).join(
        corrected_keys, "immigration_id", "left_anti"
    )
    upsert_rows = incoming.join(stale_keys, "immigration_id", "left_anti")
    table.rewrite(
        affected_files,
        unchanged_rows.unionByName(upsert_rows).hint("rebalance", *partition_columns),
        metadata,
    )


def _append_unnumbered_records(
    table: StoredTable, records: DataFrame, full_refresh: bool
) -> None:
    """Deduplicate the records and append the new ones, or overwrite the table on a full refresh."""
    records = records.distinct()
    if full_refresh or not table.exists():
        table.replace(records)
    else:
        table.append(
            records.join(table.read(), RECORD_KEY, "left_anti").select(records.columns)
        )
