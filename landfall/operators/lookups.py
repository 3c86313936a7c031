"""Aggregation and lookup join helpers.

Reports aggregate the fact table by code before joining. Each join key then appears once, so a port
with a third of all arrivals causes no skew. `join_lookup` is for the few jobs that need a
row-level join.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
)

from landfall.schemas import build_string_schema
from landfall.session import create_literal_df

NUM_SALT_BUCKETS = 64


def count_by(df: DataFrame, *keys: Column | str, name: str = "visitors") -> DataFrame:
    """Count rows per key, using `name` as the name of the count column."""
    return df.groupBy(*keys).count().withColumnRenamed("count", name)


def sum_totals(totals: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Combine partial totals into one row per key by summing every non-key column."""
    sums = [
        F.sum(name).alias(name) for name in totals.columns if name not in key_columns
    ]
    return totals.groupBy(*key_columns).agg(*sums)


def deduplicate_codes(
    lookup_df: DataFrame, code_column: str, name_column: str
) -> DataFrame:
    """Keep the minimum name for each non-null code, so that joins on the code cannot fan out."""
    return (
        lookup_df.filter(isnotnull(code_column))
        .groupBy(code_column)
        .agg(F.min(name_column).alias(name_column))
    )


def add_label_placeholders(
    df: DataFrame, name: str, labels: Iterable[str]
) -> DataFrame:
    """Append an otherwise null row per label, so that every label appears after grouping."""
    labels_df = create_literal_df(
        df.sparkSession, [[label] for label in labels], build_string_schema(name)
    )
    return df.unionByName(labels_df, allowMissingColumns=True)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    num_salt_buckets: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Join a large DataFrame with potentially skewed keys to a much smaller lookup table.

    The lookup is broadcast if it fits the threshold, which avoids shuffling `df`. Otherwise it is
    replicated across `num_salt_buckets` salt values to spread each hot key over that many tasks.
    `how` must be 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    # Salt by input partition ID. Unlike a random salt, it is stable across task retries. Unlike a
    # row hash, it also spreads exact duplicates.
    salted_df = df.withColumn("salt", spark_partition_id() % num_salt_buckets)
    salted_lookup_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salt_buckets - 1)))
    )
    return salted_df.join(salted_lookup_df, [*on, "salt"], how).drop("salt")
