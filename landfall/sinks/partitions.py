"""Write partitioned output without buffering a task's rows in memory.

By default, Spark sorts all of a task's rows by partition before writing any, during which they use
over ten times their on-disk size. With one open writer per partition, it encodes rows as they
arrive and buffers at most one compressed row group per file.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from landfall.session import session_settings

# Each writer has its own buffers. Beyond this many partitions, a task sorts its remaining rows.
MAX_CONCURRENT_WRITERS = 32

_CONCURRENT_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_lock = Lock()
_active_write_counts: Counter[SparkSession] = Counter()
_conf_overrides: dict[SparkSession, ExitStack] = {}


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a DataFrame as Parquet to a new directory, partitioned by the given columns."""
    with _allow_concurrent_writers(df.sparkSession):
        df.write.partitionBy(*partition_by).parquet(path)


@contextmanager
def _allow_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Set the writer limit to `MAX_CONCURRENT_WRITERS` unless the session already configures one.

    Concurrent writes share a session, so the override is reference-counted: the first write
    applies it and the last one reverts it.
    """
    with _lock:
        if not _active_write_counts[spark]:
            limit = spark.conf.get(
                _CONCURRENT_WRITERS_CONF_KEY, str(MAX_CONCURRENT_WRITERS)
            )
            stack = ExitStack()
            stack.enter_context(
                session_settings(spark, {_CONCURRENT_WRITERS_CONF_KEY: limit})
            )
            _conf_overrides[spark] = stack
        _active_write_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_write_counts[spark] -= 1
            if not _active_write_counts[spark]:
                del _active_write_counts[spark]
                _conf_overrides.pop(spark).close()
