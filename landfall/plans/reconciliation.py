"""Reconciliation of the fact table against its source files.

The data quality check only verifies that a table is not empty. It does not detect a month that is
missing, was appended twice, or was redelivered with changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from landfall.operators.fact import FACT_COLUMNS, shape_fact
from landfall.plans.quality import DataQualityError
from landfall.session import checkpoint_to_scratch
from landfall.star import Warehouse


def _compute_file_checksums(fact: DataFrame, prefix: str) -> DataFrame:
    """Compute each source file's row count and order-independent checksum (sum of row hashes)."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*FACT_COLUMNS, *map(isnull, FACT_COLUMNS))
    return fact.groupBy("file_month").agg(
        count("*").alias(f"{prefix}_rows"),
        F.sum(row_hash.cast("decimal(20, 0)")).alias(f"{prefix}_sum"),
    )


def reconcile(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Return `source_rows`, `stored_rows` and a reconciliation `verdict` for each monthly file.

    The verdict is 'equal', 'missing' (source only), 'undelivered' (warehouse only), 'repeated' (the
    whole file was loaded more than once) or 'different'. Quarantined records count as stored. Each
    side is scanned once, and only one row per file and task is shuffled.
    """
    stored_fact = warehouse.fact_so_far()
    if warehouse.table("quarantine").exists():
        stored_fact = stored_fact.unionByName(
            shape_fact(warehouse["quarantine"], keep=["file_month"])
        )
    verdict_sql = """
        CASE WHEN stored_rows = 0 THEN 'missing'
             WHEN source_rows = 0 THEN 'undelivered'
             WHEN stored_rows % source_rows <> 0 THEN 'different'
             WHEN stored_sum <> source_sum * (stored_rows DIV source_rows) THEN 'different'
             WHEN stored_rows > source_rows THEN 'repeated'
             ELSE 'equal'
        END AS verdict
    """
    return (
        _compute_file_checksums(shape_fact(records, keep=["file_month"]), "source")
        .join(_compute_file_checksums(stored_fact, "stored"), "file_month", "full")
        .fillna(0, ["source_rows", "stored_rows"])
        .selectExpr("file_month", "source_rows", "stored_rows", verdict_sql)
    )


def require_reconciled(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Return the `reconcile` results, or raise `DataQualityError` listing every mismatched file."""
    results = checkpoint_to_scratch(reconcile(warehouse, records)).orderBy("file_month")
    mismatches = results.filter("verdict <> 'equal'").collect()
    if mismatches:
        details = ", ".join(f"{row.file_month} is {row.verdict}" for row in mismatches)
        raise DataQualityError(f"Data quality check failed. Monthly files: {details}")
    return results
