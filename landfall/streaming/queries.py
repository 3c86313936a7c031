"""Queries over the current streaming results. Each takes a session and a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from landfall.star import Warehouse
from landfall.streaming import jobs


def live_port_daily_counts(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Return arrival counts per port and day."""
    return jobs.port_daily_counts(Warehouse(spark, warehouse_folder))


def live_airport_weekly_load(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Return air arrival counts per airport over seven-day sliding windows."""
    warehouse = Warehouse(spark, warehouse_folder)
    return jobs.airport_weekly_load(warehouse, warehouse["airports"])


def live_open_stays(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Return the number of stays with no recorded departure per destination."""
    return jobs.open_stays(Warehouse(spark, warehouse_folder))


def live_late_records(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Return the published months reopened by late records in subsequent files."""
    return jobs.late_records(Warehouse(spark, warehouse_folder))
