"""Detect hot (skewed) keys that have too many rows to process safely in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnotnull

from landfall.operators.lookups import count_by

HOT_KEY_MIN_ROWS = 1_000
MAX_HOT_KEYS = 10_000
SAMPLE_FRACTION = 0.01


def hottest_keys(rows: DataFrame, key: str) -> list:
    """Return the non-null values of `key` that occur in about `HOT_KEY_MIN_ROWS` rows or more.

    Counts are estimated from a sample, so they may guide row routing but must never affect results.
    Only the `MAX_HOT_KEYS` most frequent keys are returned, regardless of input size; a key beyond
    that limit accounts for at most about 1 / `MAX_HOT_KEYS` of the rows.
    """
    sample_df = rows.select(key).filter(isnotnull(key)).sample(SAMPLE_FRACTION, seed=0)
    top_key_counts = (
        count_by(sample_df, key, name="sampled")
        .filter(col("sampled") >= HOT_KEY_MIN_ROWS * SAMPLE_FRACTION)
        .orderBy(desc("sampled"), key)
        .take(MAX_HOT_KEYS)
    )
    return [row[key] for row in top_key_counts]


def is_hot(rows: DataFrame, key: str) -> Column:
    """Return a condition, never null, that is true when a row's key is in `hottest_keys`."""
    return isnotnull(key) & col(key).isin(hottest_keys(rows, key))
