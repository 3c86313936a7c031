"""Jobs that compact, repartition, enrich or convert arrivals, with row count validation."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    struct,
)

from landfall.functions.codes import mode_label, visa_label
from landfall.functions.dates import stay_days
from landfall.operators.fact import FACT_COLUMNS, RECORD_KEY
from landfall.operators.lookups import join_lookup, deduplicate_codes
from landfall.plans.quality import require_equal_counts
from landfall.session import checkpoint_to_scratch, checkpoint_with_small_tasks
from landfall.sinks.partitions import write_partitioned
from landfall.sources.months import (
    list_delivered_months,
    find_month_file,
    extract_month_from_path,
)
from landfall.sources.sas import decode_contents, read_sas
from landfall.star import DerivedStar, Warehouse

MONTH_PARTITION_COLUMNS = ["arrival_year", "arrival_month"]

# Produces fact table files of about 128 MB.
ROWS_PER_FILE = 6_000_000

COMPACTION_REPORT_COLUMNS = [
    "file_month",
    "compacted",
    "rows_before",
    "rows_after",
    "admissions",
    "files_before",
    "files_after",
]


def compact_fact(
    warehouse: Warehouse, months: Collection[date], rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the small files left by appends to the given source months, in place.

    Only partitions with more files than their row count requires are rewritten, so a rerun is a
    no-op. A stream can keep appending concurrently, even to the same months.
    """
    table = warehouse.table("fact")
    partition_columns = list(table.partition_by)
    candidate_files = table.content().within("file_month", months)
    if not candidate_files.paths:
        return
    target_file_count = ceil(col("rows") / rows_per_file).alias("needed")
    fragmented = _get_partition_stats(
        table.read(candidate_files), partition_columns
    ).filter(col("files") > target_file_count)
    fragmented = checkpoint_to_scratch(
        fragmented.select(*partition_columns, target_file_count)
    )
    # Collects at most one row per partition.
    old_files = candidate_files.in_partitions(
        partition_columns, fragmented.select(partition_columns).collect()
    )
    if old_files.paths:
        df = table.read(old_files)
        target_counts = fragmented.select(
            struct(*partition_columns).alias("place"), "needed"
        )
        joined_df = join_lookup(
            df.withColumn("place", struct(*partition_columns)), target_counts, ["place"]
        )
        salted_df = joined_df.withColumn("piece", spark_partition_id() % col("needed"))
        staged_load = table.stage(
            salted_df.repartition(*partition_columns, "piece").select(df.columns)
        )
        require_equal_counts(
            "the old files", df, "the new files", table.read(staged_load)
        )
        table.rewrite(old_files, staged_load)


def compact_months(
    spark: SparkSession, warehouse_dir: str, months: Collection[date] | None = None
) -> DataFrame:
    """Compact the given fact table months, by default all but the latest, which is still loading.

    Returns each month's row and file counts before and after, and its distinct admission count, as
    seen by any Parquet reader of the fact table's directory.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if months is None:
        stored_months = sorted(warehouse.table("fact").content().values("file_month"))
        months = [date.fromisoformat(month) for month in stored_months[:-1]]

    def get_month_stats(suffix: str) -> DataFrame:
        stats = _get_partition_stats(warehouse["fact"], ["file_month"])
        return stats.toDF("file_month", f"rows_{suffix}", f"files_{suffix}")

    stats_before = checkpoint_to_scratch(get_month_stats("before"))
    compact_fact(warehouse, months)
    admission_count = count_distinct("immigration_id").alias("admissions")
    total_rows = stats_before.select(F.sum("rows_before")).first()[0] or 0
    admissions = checkpoint_with_small_tasks(
        warehouse["fact"].groupBy("file_month").agg(admission_count), total_rows
    )
    return (
        stats_before.join(get_month_stats("after"), "file_month", "full")
        .join(admissions, "file_month", "left")
        .withColumn("compacted", col("file_month").isin(list(months)))
        .select(COMPACTION_REPORT_COLUMNS)
    )


def _get_partition_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count `rows` and data `files`, grouped by the given partition keys."""
    per_file = (
        df.select(*keys, "_metadata.file_path").groupBy(*keys, "file_path").count()
    )
    return per_file.groupBy(keys).agg(
        F.sum("count").alias("rows"), count("*").alias("files")
    )


def repartition_by_month(warehouse: Warehouse) -> None:
    """Rewrite the fact table as `fact_by_month`, partitioned by arrival year and month.

    Rebalancing compacts the small files left by monthly loads, and splits large months across as
    many tasks and files as their size requires.
    """
    fact = warehouse["fact"]
    table = warehouse.table("fact_by_month")
    df = fact.select(FACT_COLUMNS).withColumn(
        "arrival_month", fact.arrival_month.try_cast("int")
    )
    staged_load = table.stage(df.hint("rebalance", *MONTH_PARTITION_COLUMNS))
    require_equal_counts("fact", fact, "fact_by_month", table.read(staged_load))
    table.replace(staged_load)


def describe_month_partitions(warehouse: Warehouse) -> DataFrame:
    """Return row, admission and file counts and arrival date range per `fact_by_month` partition."""
    df = warehouse["fact_by_month"]
    per_file = (
        df.select(*MONTH_PARTITION_COLUMNS, "arrival_date", "_metadata.file_name")
        .groupBy(*MONTH_PARTITION_COLUMNS, "file_name")
        .agg(
            count("*").alias("rows"),
            F.min("arrival_date").alias("first"),
            F.max("arrival_date").alias("last"),
        )
    )
    admissions = df.select(*MONTH_PARTITION_COLUMNS, "immigration_id").distinct()
    return (
        per_file.unionByName(admissions, allowMissingColumns=True)
        .groupBy(MONTH_PARTITION_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            count("immigration_id").alias("admissions"),
            F.min("first").alias("first_arrival"),
            F.max("last").alias("last_arrival"),
            count("file_name").alias("file_count"),
        )
    )


def enrich_arrivals(star: DerivedStar) -> DataFrame:
    """Add labels and names from all five lookup tables, keeping exactly one row per arrival."""

    def build_lookup(
        df: DataFrame, code_column: str, name_column: str, *output_columns: str
    ) -> DataFrame:
        return deduplicate_codes(df, code_column, name_column).toDF(*output_columns)

    cities = build_lookup(star.ports, "city_code", "city", "arrival_port", "port_city")
    airports = build_lookup(
        star["airports"], "iata_code", "airport_name", "arrival_port", "airport_name"
    )
    states = star.raw["state_codes"]
    arrivals = star["fact"]
    for lookup_df in (
        build_lookup(
            star["country"], "code", "country", "immigrant_country", "country_name"
        ),
        checkpoint_to_scratch(cities.join(airports, "arrival_port", "full")),
        build_lookup(
            states, "state_code", "state_name", "destination_state", "state_name"
        ),
        build_lookup(
            star["airlines"], "iata_code", "airline", "airline", "airline_name"
        ),
    ):
        arrivals = join_lookup(arrivals, lookup_df, lookup_df.columns[:1])
    return arrivals.select(
        *RECORD_KEY,
        "arrival_date",
        stay_days().alias("stay_days"),
        visa_label().alias("visa"),
        mode_label().alias("travel_mode"),
        *("country_name", "port_city", "state_name", "airline_name", "airport_name"),
    )


def write_enriched(star: DerivedStar, warehouse: Warehouse) -> None:
    """Write `arrivals_enriched`, a denormalized table for reporting tools that cannot join."""
    table = warehouse.table("arrivals_enriched")
    staged_load = table.stage(enrich_arrivals(star))
    require_equal_counts(
        "the input", star["fact"], "arrivals_enriched", table.read(staged_load)
    )
    table.replace(staged_load)


def convert_binary_months(
    spark: SparkSession, months_dir: str, target: str
) -> DataFrame:
    """Convert all sas7bdat files in a directory to one new Parquet table and return its rows.

    The table is partitioned by `file_month`. If written as `arrival_records.parquet` in a source
    directory, all jobs read it instead of the converted files. Later monthly files are still read.
    """
    month_files = {
        month: find_month_file(spark, months_dir, month, "sas7bdat")
        for month in list_delivered_months(spark, months_dir)
    }
    return _write_by_month_and_reload(read_sas(spark, month_files), target)


def convert_stored_months(month_files: DataFrame, target: str) -> DataFrame:
    """Convert a table of binary files (file_name, content) to Parquet, like `convert_binary_months`.

    Each record keeps its `file_name`, since several deliveries may have a file for the same month.
    """
    files_df = month_files.withColumn("path", concat(lit("/"), "file_name"))
    files_df = files_df.select(
        "file_name", extract_month_from_path("path").alias("file_month"), "content"
    )
    return _write_by_month_and_reload(decode_contents(files_df), target)


def _write_by_month_and_reload(records: DataFrame, target: str) -> DataFrame:
    write_partitioned(records, target, ["file_month"])
    return (
        records.sparkSession.read.schema(records.schema)
        .parquet(target)
        .select(records.columns)
    )
