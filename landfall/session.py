"""Helpers for Spark session setup, checkpointing to shared scratch storage and concurrent jobs."""

import json
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from landfall import files

Item = TypeVar("Item")
Result = TypeVar("Result")
CheckpointFn = Callable[[DataFrame], DataFrame]

# This many groups, each with a few numeric values, use about 64 MB in a hash aggregation.
ROWS_PER_TASK = 500_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a Spark session for the CLI. Master, memory and similar options come from spark-submit.

    The Spark UI is disabled unless `settings` enables it.
    """
    settings = {"spark.ui.enabled": "false", **(settings or {})}
    return SparkSession.builder.appName("landfall").config(map=settings).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
        root = sc.getCheckpointDir()
    return files.join(root, "landfall")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory (`spark.checkpoint.dir`).

    The directory must be configured except in local mode, which falls back to a temporary one.
    """
    return files.join(_get_scratch_root(spark), f"{purpose}-{uuid4().hex}")


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame by writing it to shared scratch storage and reading it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so downstream joins broadcast the result only if it is actually small.
    """
    return _write_and_reload(rows, make_scratch_path(rows.sparkSession, "checkpoint"))


def checkpoint_with_small_tasks(df: DataFrame, input_row_count: int) -> DataFrame:
    """Run `checkpoint_to_scratch` with one scan or shuffle task per `ROWS_PER_TASK` input rows.

    Intended for high-cardinality aggregations with about as many groups as rows. Spark sizes tasks
    by compressed bytes, but the hash tables of such an aggregation need ten times as much memory.
    """
    spark = df.sparkSession
    num_tasks = str(
        max(-(-input_row_count // ROWS_PER_TASK), spark.sparkContext.defaultParallelism)
    )
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        return checkpoint_to_scratch(df)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like `checkpoint_to_scratch` whose checkpoints are deleted on exit.

    Intended for a job's intermediate results. The job's final result must not depend on them.
    """
    with files.temporary_folder(spark, _get_scratch_root(spark)) as temp_dir:
        yield lambda rows: _write_and_reload(rows, files.join(temp_dir, uuid4().hex))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    Unlike `createDataFrame`, this does not start Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    parsed = from_json(lit(rows_json), ArrayType(schema.toNullable()))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int,
) -> Iterator[Result]:
    """Run one Spark job per item, up to `at_once` at a time, and yield results in input order.

    Small jobs underutilize a cluster when run sequentially. A job's exception is raised when
    iteration reaches its result.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        yield from (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    return list(map_concurrently(spark, lambda job: job(), jobs, at_once=len(jobs)))
