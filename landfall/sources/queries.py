"""Entry points that parse additional deliveries, given a session and a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from landfall.sources import lines
from landfall.sources.raw import RawTables


def read_temperature_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the delivered temperature files into typed rows, flagging malformed lines."""
    return lines.parse_temperatures(RawTables(spark, source)["delivered_lines"])


def read_demographics_files(spark: SparkSession, source: str) -> DataFrame:
    """Read city populations from the delivered demographics files, flagging malformed lines."""
    return lines.parse_demographics(RawTables(spark, source)["delivered_lines"])


def read_country_files(spark: SparkSession, source: str) -> DataFrame:
    """Read codes and names from the delivered country lists, flagging malformed lines."""
    return lines.parse_countries(RawTables(spark, source)["delivered_lines"])


def read_state_files(spark: SparkSession, source: str) -> DataFrame:
    """Read codes and names from the delivered state lists, flagging malformed lines."""
    return lines.parse_states(RawTables(spark, source)["delivered_lines"])


def read_city_json_files(spark: SparkSession, source: str) -> DataFrame:
    """Read ports from the delivered JSON lists, with one flagged row per malformed document."""
    return lines.parse_port_lists(RawTables(spark, source)["delivered_lines"])
