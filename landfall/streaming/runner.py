"""Shared streaming utilities: the landing folder source, checkpointing and output tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error
from pyspark.sql.streaming import StreamingQuery

from landfall import files
from landfall.operators.fact import get_latest_per_key
from landfall.schemas import ARRIVAL_FILE_SCHEMA, ARRIVAL_RECORDS_SCHEMA
from landfall.session import session_settings
from landfall.sinks.tables import StoredTable
from landfall.sources.months import FORMAT_OPTIONS, extract_month_from_path
from landfall.sources.sas import decode_files
from landfall.star import Warehouse

# Every state partition writes a file per batch, so small state (at most one entry per port and
# day) is capped at this many partitions, regardless of the session's shuffle partition count.
SMALL_STATE_PARTITIONS = 32

# The fixed schema of Spark's binaryFile source. `content` is only read if it is used.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Prefix of a stream's key in a table's commit metadata.
_STREAM_METADATA_PREFIX = "stream "


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream arrival records from all files in a landing folder and its subfolders.

    `file_format` is 'sas7bdat' or a Spark file format. Files that don't follow the monthly naming
    convention must have a `file_month` column, which is unsupported for CSV and sas7bdat. The added
    `in_month_file` column indicates whether a record's file follows the convention.
    """
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    unknown_month_error = raise_error(concat(lit("Cannot tell the month of "), "path"))

    if file_format == "sas7bdat":
        files_df = reader.load(folder, "binaryFile", BINARY_FILE_SCHEMA)
        file_month = coalesce(
            extract_month_from_path("path"), unknown_month_error
        ).alias("file_month")
        records = decode_files(
            files_df.select(file_month, "path", files_df.length.alias("size"))
        )
        return records.withColumn("in_month_file", lit(True))

    schema = ARRIVAL_FILE_SCHEMA if file_format == "csv" else ARRIVAL_RECORDS_SCHEMA
    records = reader.load(
        folder, file_format, schema, **FORMAT_OPTIONS.get(file_format, {})
    )
    explicit_month = col("file_month") if "file_month" in schema.names else lit(None)
    return records.withColumn("path", col("_metadata.file_path")).select(
        coalesce(
            explicit_month, extract_month_from_path("path"), unknown_month_error
        ).alias("file_month"),
        *ARRIVAL_FILE_SCHEMA.names,
        extract_month_from_path("path").isNotNull().alias("in_month_file"),
    )


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. Spark replays it if the stream stopped before it completed.

    Committing its `note` metadata with a table's rows makes replays detectable.
    """

    rows: DataFrame
    stream: str
    number: int

    @property
    def note(self) -> dict[str, int]:
        return {self.stream: self.number}

    def is_in(self, table: StoredTable) -> bool:
        """Return whether this batch has already been committed to the table."""
        return table.version().notes.get(self.stream, -1) >= self.number

    def takes_over(self, table: StoredTable) -> bool:
        """Return whether the table has commits from other checkpoints but none from this one."""
        metadata = table.version().notes
        return self.stream not in metadata and any(
            key.startswith(_STREAM_METADATA_PREFIX) for key in metadata
        )


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[MicroBatch], None],
    trigger_interval: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch's new or updated rows to `write_batch`.

    The checkpoint is stored in the warehouse folder under `name`, and restarts resume from it.
    With a `trigger_interval` such as '10 minutes', the stream keeps running; without one, it
    processes the available data and stops. `conf` applies to this stream only.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID and the batch IDs are both scoped to the checkpoint.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(MicroBatch(batch_df, _STREAM_METADATA_PREFIX + query_id, batch_id))

    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", files.join(warehouse.folder, "_streams", name))
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with session_settings(spark, conf or {}):
        return writer.start()


def get_small_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config for a stream whose state does not grow with the record count."""
    num_partitions = min(SMALL_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


class LiveTable:
    """A small stored table that holds the latest row per key of a streaming aggregate."""

    def __init__(self, table: StoredTable, key: Sequence[str]):
        self.table = table
        self.key = list(key)

    def update(self, batch: MicroBatch) -> None:
        """Upsert the batch's rows. Idempotent when a batch is replayed."""
        df = batch.rows.withColumn("batch_id", lit(batch.number).cast("bigint"))
        # A stream without a checkpoint rereads all files, so batch 0 discards any existing rows.
        if batch.number and self.table.exists():
            df = get_latest_per_key(df.union(self.table.read()), self.key, ["batch_id"])
        self.table.replace(df)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.table.read().drop("batch_id")
