"""Streaming jobs. Each `start_` function is paired with a reader for the table it maintains.

Records can be filed years late and must still be counted, so no stream sets a watermark. Results
do not depend on batch size, batch order, restarts, or the session time zone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    month,
    sequence,
    struct,
    trunc,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.codes import AIR, STUDENT
from landfall.operators.fact import RECORD_KEY, shape_fact
from landfall.operators.lookups import sum_totals
from landfall.plans.loads import loaded_files
from landfall.session import interim_tables
from landfall.sinks.tables import ConflictError, StoredTable
from landfall.star import Warehouse
from landfall.streaming.runner import (
    MicroBatch,
    LiveTable,
    get_small_state_conf,
    start_stream,
)

PORT_DAY_KEY = ["arrival_port", "arrival_date"]
PORT_DAY_NOT_NULL = "arrival_port IS NOT NULL AND arrival_date IS NOT NULL"

# Each bitmap word is a 64-bit mask covering 64 consecutive record IDs from one file.
BITMAP_WORD_KEY = ["file_month", "word"]

STAY_GROUP_KEY = ["destination_state", "is_open", "open_since"]

# Key columns of each streaming aggregate table.
LIVE_TABLE_KEYS = {
    "live_air_days": PORT_DAY_KEY,
    "live_late_records": ["file_month", "reopened_month"],
}


def _get_live_table(warehouse: Warehouse, name: str) -> LiveTable:
    return LiveTable(warehouse.table(name), LIVE_TABLE_KEYS[name])


def _start_live_table_stream(
    df: DataFrame, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    conf = get_small_state_conf(warehouse.spark)
    return start_stream(
        df, warehouse, name, _get_live_table(warehouse, name).update, every, conf
    )


def _read_or_empty(table: StoredTable, template_df: DataFrame) -> DataFrame:
    """Read the table, or return an empty DataFrame with `template_df`'s schema if it is missing."""
    return table.read() if table.exists() else template_df.limit(0)


def start_fact_ingest(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append every record from `read_landing_stream` to the fact table exactly once.

    The batch ID is committed atomically with the rows, so a batch that Spark replays after a
    restart is detected and skipped. Monthly files already loaded by a batch job are skipped too.

    If the checkpoint is lost, the stream rereads all files. It fails with a `ConflictError` and
    commits nothing if its first records belong to a month already in the fact table.
    """
    fact_table = warehouse.table("fact")

    def append_batch(batch: MicroBatch) -> None:
        if batch.is_in(fact_table):
            return
        is_loaded = (
            col("file_month").cast("string").isin(loaded_files(fact_table.version()))
        )
        new_df = batch.rows.filter(~(col("in_month_file") & is_loaded))
        staged = fact_table.stage(new_df.drop("in_month_file"))
        if batch.takes_over(fact_table):
            if conflicting_months := sorted(
                staged.values("file_month") & fact_table.content().values("file_month")
            ):
                raise ConflictError(
                    f"The saved progress is lost, and the fact holds {conflicting_months}"
                )
        # Don't record an empty batch: it is safe to replay, and the next batch must still run the
        # conflict check.
        fact_table.append(staged, batch.note if staged.paths else None)

    fact_df = shape_fact(records, keep=["file_month", "in_month_file"])
    return start_stream(fact_df, warehouse, "fact", append_batch, every)


def start_port_daily_counts(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain deduplicated arrival counts per port and day.

    Duplicates can arrive at any time, so deduplication state never expires. `counted_records`
    stores it as a bitmap with one bit per record. `dropDuplicates` would need a state entry per
    record, and would shuffle all duplicates of a record to one task.
    """
    counts_table = warehouse.table("live_port_days")
    bitmap_table = warehouse.table("counted_records")

    def update_counts(batch: MicroBatch) -> None:
        masks_df = batch.rows.groupBy(*BITMAP_WORD_KEY, *PORT_DAY_KEY).agg(
            bit_or("bit").alias("records"),
            expr(f"bit_or(IF(arrival_mode = {AIR}, bit, 0)) AS air_records"),
        )
        with interim_tables(warehouse.spark) as materialize:
            _add_counts(
                materialize(
                    _exclude_counted_records(materialize(masks_df), bitmap_table)
                ),
                batch,
                counts_table,
                bitmap_table,
            )

    record_bits_df = (
        shape_fact(records, keep=RECORD_KEY)
        .filter(PORT_DAY_NOT_NULL)
        .selectExpr(
            "*", "shiftright(cicid, 6) AS word", "shiftleft(1L, int(cicid & 63)) AS bit"
        )
        .select(*BITMAP_WORD_KEY, "bit", *PORT_DAY_KEY, "arrival_mode")
    )
    return start_stream(
        record_bits_df, warehouse, "live_port_days", update_counts, every
    )


def _collect_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column."""
    return [row[column] for row in df.select(column).distinct().collect()]


def _exclude_counted_records(
    masks_df: DataFrame, bitmap_table: StoredTable
) -> DataFrame:
    """Clear the bits of records already counted, reading only the file months in `masks_df`."""
    counted_df = (
        _read_or_empty(bitmap_table, masks_df.select(*BITMAP_WORD_KEY, "records"))
        .filter(
            col("file_month").isin(_collect_partition_values(masks_df, "file_month"))
        )
        .groupBy(BITMAP_WORD_KEY)
        .agg(bit_or("records").alias("counted"))
    )
    uncounted_masks = {
        name: expr(f"{name} & ~nvl(counted, 0)") for name in ("records", "air_records")
    }
    return (
        masks_df.join(counted_df, BITMAP_WORD_KEY, "left")
        .withColumns(uncounted_masks)
        .filter("records <> 0")
    )


def _add_counts(
    uncounted_df: DataFrame,
    batch: MicroBatch,
    counts_table: StoredTable,
    bitmap_table: StoredTable,
) -> None:
    """Update the counts in the affected month partitions, then append the records' bitmasks.

    If the stream stops between the two steps, the committed batch ID prevents double counting.
    """
    if not batch.is_in(counts_table):
        deltas_df = uncounted_df.select(
            *PORT_DAY_KEY,
            bit_count("records").alias("visitors"),
            bit_count("air_records").alias("by_air"),
            (year("arrival_date") * 100 + month("arrival_date")).alias("arrival_month"),
        )
        months = _collect_partition_values(deltas_df, "arrival_month")
        existing_df = _read_or_empty(counts_table, deltas_df).filter(
            col("arrival_month").isin(months)
        )
        totals_df = sum_totals(
            deltas_df.unionByName(existing_df), [*PORT_DAY_KEY, "arrival_month"]
        )
        totals_df = totals_df.hint("rebalance", "arrival_month")
        counts_table.replace_partitions("arrival_month", months, totals_df, batch.note)
    bitmap_table.append(
        uncounted_df.groupBy(BITMAP_WORD_KEY).agg(bit_or("records").alias("records"))
    )


def port_daily_counts(warehouse: Warehouse) -> DataFrame:
    """Return total and air visitor counts per port and arrival date."""
    return warehouse["live_port_days"].drop("arrival_month")


def start_airport_load(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain air arrival counts per port and day, as panes of the weekly sliding windows.

    Each record then updates one count instead of seven overlapping windows.
    """
    daily_counts_df = (
        shape_fact(records)
        .filter(col("arrival_mode") == AIR)
        .filter(PORT_DAY_NOT_NULL)
        .groupBy(PORT_DAY_KEY)
        .agg(
            count("*").alias("visitors"),
            count_if(col("visa_type") == STUDENT).alias("students"),
        )
    )
    return _start_live_table_stream(daily_counts_df, warehouse, "live_air_days", every)


def airport_weekly_load(
    warehouse: Warehouse, airports_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Return air arrivals per airport in end-exclusive, daily sliding windows of `window_days`."""
    return (
        _get_live_table(warehouse, "live_air_days")
        .read()
        .withColumnRenamed("arrival_port", "iata_code")
        .join(airports_df, "iata_code", "left_semi")
        .withColumn("days_back", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(
            "iata_code", date_sub("arrival_date", "days_back").alias("window_start")
        )
        .agg(F.sum("visitors").alias("visitors"), F.sum("students").alias("students"))
        .withColumn("window_end", date_add("window_start", window_days))
        .select("iata_code", "window_start", "window_end", "visitors", "students")
    )


def start_open_stays(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain admission and open stay counts, using the latest record of each admission.

    A record is appended to `admission_history` when it becomes its admission's latest; stale
    records that arrive later are ignored. The superseded record is retracted from the counts. Each
    batch thus writes only its own admissions, and the report reads one row per destination and day.
    """
    history_table = warehouse.table("admission_history")
    totals_table = warehouse.table("live_stays")

    def update_stays(batch: MicroBatch) -> None:
        latest_df = batch.rows.groupBy("immigration_id").agg(
            F.max("stay").alias("stay")
        )
        with interim_tables(warehouse.spark) as materialize:
            changes_df = materialize(
                _find_changed_stays(materialize(latest_df), history_table)
            )
            if not batch.is_in(totals_table):
                deltas_df = _compute_stay_deltas(changes_df)
                totals_df = sum_totals(
                    deltas_df.union(_read_or_empty(totals_table, deltas_df)),
                    STAY_GROUP_KEY,
                )
                totals_table.replace(totals_df.filter("admissions <> 0"), batch.note)
            history_table.append(
                changes_df.drop("earlier").sortWithinPartitions("immigration_id")
            )

    is_open = isnull("departure_date")
    stay = struct(
        *RECORD_KEY,
        "destination_state",
        is_open.alias("is_open"),
        when(is_open, col("arrival_date")).alias("open_since"),
    )
    stays_df = shape_fact(records, keep=RECORD_KEY).select(
        "immigration_id", stay.alias("stay")
    )
    return start_stream(stays_df.dropna(), warehouse, "live_stays", update_stays, every)


def _find_changed_stays(
    incoming_df: DataFrame, history_table: StoredTable
) -> DataFrame:
    """Return incoming stays that are their admission's latest, with the prior one in `earlier`."""
    # History files are sorted by admission ID, so a range filter skips most of the data.
    min_id, max_id = incoming_df.select(
        F.min("immigration_id"), F.max("immigration_id")
    ).first()
    previous_df = (
        _read_or_empty(history_table, incoming_df)
        .filter(col("immigration_id").between(min_id, max_id))
        .join(incoming_df, "immigration_id", "left_semi")
        .groupBy("immigration_id")
        .agg(F.max("stay").alias("earlier"))
    )
    joined_df = incoming_df.join(previous_df, "immigration_id", "left")
    return joined_df.filter("earlier IS NULL OR stay > earlier")


def _compute_stay_deltas(changes_df: DataFrame) -> DataFrame:
    """Return admission deltas: +1 for each new stay's group, -1 for the superseded stay's group."""
    deltas_df = changes_df.selectExpr(
        "stack(2, stay, 1L, earlier, -1L) AS (stay, admissions)"
    )
    return deltas_df.dropna().select(
        *(f"stay.{name}" for name in STAY_GROUP_KEY), "admissions"
    )


def open_stays(warehouse: Warehouse) -> DataFrame:
    """Return admissions, open stays (no departure) and the oldest open arrival per destination."""
    return (
        warehouse["live_stays"]
        .groupBy("destination_state")
        .agg(
            F.sum("admissions").alias("admissions"),
            expr("sum(IF(is_open, admissions, 0)) AS open_stays"),
            F.min("open_since").alias("oldest_open"),
        )
    )


def start_late_records(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of late records, whose arrival date precedes their file month."""
    days_late = datediff("file_month", "arrival_date")
    late_stats_df = (
        shape_fact(records, keep=["file_month"])
        .filter(days_late > 0)
        .groupBy("file_month", trunc("arrival_date", "month").alias("reopened_month"))
        .agg(
            count("*").alias("late_records"),
            F.max(days_late).alias("max_days_late"),
            avg(days_late).alias("mean_days_late"),
        )
    )
    return _start_live_table_stream(
        late_stats_df, warehouse, "live_late_records", every
    )


def late_records(warehouse: Warehouse) -> DataFrame:
    """Return late record counts and lateness statistics per file month and reopened month."""
    return _get_live_table(warehouse, "live_late_records").read()
