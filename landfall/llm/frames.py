"""Shared Spark helpers for corpus operators: document keys, checkpoints and prefix sums."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from landfall.functions.text import as_column
from landfall.session import CheckpointFn, interim_tables, session_settings

DOCUMENT_KEY = "struct<unnumbered: boolean, doc_id: long, text_hash: long>"

_PASS_SETTINGS = {
    # Each pass is materialized to a table, so its shuffle files can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row may hold a whole document or a block of ids, so limit buffers by bytes, not row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def passes(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Apply the pass settings and yield a checkpoint function whose tables last until exit."""
    with session_settings(spark, _PASS_SETTINGS), interim_tables(spark) as checkpoint:
        yield checkpoint


def text_column() -> Column:
    """Return the `text` column cast to string, which also handles NullType columns."""
    return col("text").cast("string").alias("text")


def document_key() -> Column:
    """Build the `doc` key column used to identify and sort documents.

    Documents sort by doc_id, nulls last, then by text hash. Rows with the same doc_id and text
    are treated as duplicates of one document.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        xxhash64(text_column()).alias("text_hash"),
    ).alias("doc")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only `doc` and `text` to prune other columns and avoid name collisions."""
    return documents.select(document_key(), text_column())


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select `doc` and nest all input columns in a `row` struct to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_columns: Mapping[str, Column | str],
    keep: CheckpointFn,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each of `sum_columns` with its sum over the preceding rows in the group.

    A plain window would process a whole group in one task. Instead, rows are range partitioned and
    each partition is summed independently, so only the partition totals go through a single task.
    """
    value_columns = {name: as_column(column) for name, column in sum_columns.items()}
    partitioned_df = df.repartitionByRange(*within, *order_by)
    partitioned_df = keep(
        partitioned_df.withColumns({"range": spark_partition_id(), **value_columns})
    )
    range_keys = [*within, "range"]

    def sum_preceding(
        name: str, partition_by: Sequence[str], sort_keys: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*sort_keys)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(name).over(window), lit(0))

    totals_df = partitioned_df.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    offsets = struct(
        *(sum_preceding(name, within, ["range"]).alias(name) for name in sum_columns)
    )
    prefix_sums = {
        name: col("carried")[name] + sum_preceding(name, range_keys, order_by)
        for name in sum_columns
    }
    joined_df = partitioned_df.join(
        totals_df.select(*range_keys, offsets.alias("carried")), range_keys
    )
    return joined_df.withColumns(prefix_sums).drop("range", "carried")
