"""Audits of the raw arrival records."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    regexp_replace,
    spark_partition_id,
    when,
    xxhash64,
)

from landfall.functions.codes import mode_label
from landfall.functions.dates import date_from_offset
from landfall.functions.stats import has_multiple_values
from landfall.functions.text import as_date
from landfall.operators.fact import FACT_SOURCES, RECORD_KEY
from landfall.operators.hot_keys import hottest_keys
from landfall.operators.lookups import count_by, join_lookup
from landfall.session import (
    checkpoint_to_scratch,
    checkpoint_with_small_tasks,
    create_literal_df,
)

PROFILE_KEYS = ["file_month", "column_name"]

# At or above this ratio of distinct admission numbers to rows, at least half the rows have a unique
# number. Filtering them out in one shuffle is then cheaper than aggregating them in two.
HIGH_CARDINALITY_RATIO = 0.75

# Categorical columns whose value distributions are expected to change slowly.
CODED_COLUMNS = (
    "i94res",
    "i94port",
    "i94addr",
    "i94mode",
    "i94visa",
    "visatype",
    "gender",
    "airline",
)


def find_duplicate_admissions(records: DataFrame) -> DataFrame:
    """Return admission numbers found on multiple rows; one version means the rows are all copies.

    Pre-aggregating by version spreads a hot key across all tasks. Departures and destinations are
    compared by their 64-bit hashes, which treats null as a regular value and avoids a sort-based
    aggregate. Nearly every record forms its own group, so unique records are filtered out before
    aggregation, and larger inputs use more tasks rather than larger ones.
    """
    admissions = records.filter("admnum IS NOT NULL").select(
        "admnum", *RECORD_KEY, "depdate", xxhash64("i94addr").alias("destination")
    )
    row_count, distinct_count = records.select(
        count("*"), approx_count_distinct("admnum")
    ).first()
    versions = count_by(
        (
            _filter_duplicate_candidates(admissions)
            if distinct_count >= HIGH_CARDINALITY_RATIO * row_count
            else admissions
        ),
        col("admnum").alias("immigration_id"),
        *RECORD_KEY,
        xxhash64("depdate").alias("departure"),
        "destination",
        name="rows",
    )
    duplicates = (
        versions.groupBy("immigration_id")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("versions"),
            F.min("file_month").alias("first_file"),
            F.max("file_month").alias("last_file"),
            has_multiple_values("departure").alias("departure_changed"),
            has_multiple_values("destination").alias("destination_changed"),
        )
        .filter("row_count > 1")
    )
    return checkpoint_with_small_tasks(duplicates, row_count)


def _filter_duplicate_candidates(records: DataFrame) -> DataFrame:
    """Drop records with a unique admission number, using a single shuffle.

    Hot keys are salted to avoid skew, and all of their rows are kept.
    """
    hot_key_rows = [(key, True) for key in hottest_keys(records, "admnum")]
    hot_keys = create_literal_df(
        records.sparkSession, hot_key_rows, "admnum double, hot boolean"
    )
    return (
        join_lookup(records, hot_keys, ["admnum"])
        .select(*records.columns, when(col("hot"), spark_partition_id()).alias("salt"))
        .withColumn("together", count("*").over(Window.partitionBy("admnum", "salt")))
        .filter("together > 1 OR salt IS NOT NULL")
        .drop("salt", "together")
    )


def _value_counts(
    records: DataFrame, column_names: Iterable[str], value_expr: Column
) -> DataFrame:
    """Count `rows` per file_month, column_name and value; `value_expr` maps values to one type.

    Columns of the same type are unpivoted together, so each is read once and counted before casting.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, data_type in records.select(*column_names).dtypes:
        columns_by_type.setdefault(data_type, []).append(name)

    def count_values(same_type_columns: list[str]) -> DataFrame:
        unpivoted = records.unpivot(
            "file_month", same_type_columns, "column_name", "value"
        )
        return count_by(unpivoted, *PROFILE_KEYS, "value", name="rows").withColumn(
            "value", value_expr
        )

    return reduce(DataFrame.union, map(count_values, columns_by_type.values()))


def profile_file_columns(records: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per file for each fact table source column."""
    null_count = expr("sum(IF(value, 0, rows))")
    return (
        _value_counts(records, FACT_SOURCES.values(), isnotnull("value"))
        .groupBy(PROFILE_KEYS)
        .agg(
            F.sum("rows").alias("row_count"),
            null_count.alias("null_count"),
            (null_count / F.sum("rows")).alias("null_share"),
            count_if("value").alias("distinct_values"),
        )
    )


def compute_file_drift(
    records: DataFrame, columns: Iterable[str] = CODED_COLUMNS
) -> DataFrame:
    """Measure each coded column's distribution drift from the previously delivered file.

    `shift` is the total variation distance: the share of records that would have to change value
    to restore the previous distribution, counting null as a value. It detects a port that stops
    reporting or a recoded list even when row and null counts look normal. `new_values` counts
    values absent from the previous file. `rising_value` is the value whose share increased most,
    and `its_gain` is that increase.
    """
    counts = checkpoint_to_scratch(
        _value_counts(records, columns, col("value").cast("string"))
    )
    column_window = Window.partitionBy("column_name").orderBy("file_month")
    value_window = Window.partitionBy("column_name", "value").orderBy("file_month")
    file_totals = (
        counts.groupBy(PROFILE_KEYS)
        .agg(F.sum("rows").alias("file_rows"))
        .withColumn("previous_file", lag("file_month").over(column_window))
    )
    in_previous_file = lag("file_month").over(value_window) == col("previous_file")
    return (
        counts.join(file_totals, PROFILE_KEYS)
        .withColumn("share", col("rows") / col("file_rows"))
        .withColumn(
            "share_before", when(in_previous_file, lag("share").over(value_window))
        )
        .filter("previous_file IS NOT NULL")
        .withColumn("gain", expr("share - nvl(share_before, 0)"))
        .groupBy(*PROFILE_KEYS, "previous_file")
        .agg(
            expr("sum(greatest(gain, 0)) AS shift"),
            expr("count_if(share_before IS NULL) AS new_values"),
            expr("min_by(value, struct(-gain, value)) AS rising_value"),
            F.max("gain").alias("its_gain"),
        )
    )


def compute_filing_delays(records: DataFrame) -> DataFrame:
    """Count records per travel mode and filing delay in days, with the cumulative share filed.

    The share indicates how complete a dashboard's most recent days are. Negative delays are
    clamped to zero, and records missing either date are excluded.
    """
    filing_date = as_date(regexp_replace("dtadfile", r"\A(.{4})(.{2})(.*)", "$1-$2-$3"))
    mode_window = Window.partitionBy("travel_mode")
    cumulative_count = F.sum("records").over(mode_window.orderBy("days_to_file"))
    return (
        count_by(records, "i94mode", "arrdate", "dtadfile", name="records")
        .withColumn("delay", datediff(filing_date, date_from_offset("arrdate")))
        .filter("delay IS NOT NULL")
        .groupBy(
            mode_label("i94mode").alias("travel_mode"),
            greatest("delay", lit(0)).alias("days_to_file"),
        )
        .agg(F.sum("records").alias("records"))
        .withColumn(
            "share_filed", cumulative_count / F.sum("records").over(mode_window)
        )
    )
