"""Audit entry points that take a Spark session and a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from landfall.audits import codes, records
from landfall.sources.raw import RawTables
from landfall.star import DerivedStar, derive_star


def _get_code_lists(star: DerivedStar, states: DataFrame) -> dict[str, DataFrame]:
    code_lists = {name: star[name] for name in ("country", "airlines", "airports")}
    return {**code_lists, "city": star.ports, "state": states}


def orphan_codes(spark: SparkSession, source: str) -> DataFrame:
    """Count the records each dimension join would drop because of null or unknown codes."""
    star = derive_star(spark, source)
    return codes.summarize_code_coverage(
        star["fact"], _get_code_lists(star, star["state"])
    )


def unknown_codes(spark: SparkSession, source: str) -> DataFrame:
    """Find fact table codes missing from their dimension and suggest likely matches."""
    star = derive_star(spark, source)
    return codes.find_unknown_codes(star["fact"], _get_code_lists(star, star["state"]))


def dimension_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate dimension keys and count the extra rows a join would produce."""
    star = derive_star(spark, source)
    return codes.find_duplicate_codes(
        star["fact"], _get_code_lists(star, star.raw["state_codes"])
    )


def state_name_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Find states with no match in the GDP table and suggest the closest GDP name."""
    star = derive_star(spark, source)
    return codes.find_unmatched_states(
        star["fact"], star.raw["state_codes"], star.raw["state_gdp"]
    )


def port_airport_match(spark: SparkSession, source: str) -> DataFrame:
    """Match each port to its airport, even when their codes differ."""
    star = derive_star(spark, source)
    return codes.match_ports_to_airports(star["fact"], star.ports, star["airports"])


def repeated_admissions(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate admission numbers and show whether they are copies or corrections."""
    return records.find_duplicate_admissions(
        RawTables(spark, source)["arrival_records"]
    )


def file_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the completeness and cardinality of each column in each monthly file."""
    return records.profile_file_columns(RawTables(spark, source)["arrival_records"])


def file_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure distribution drift in each coded column between consecutive monthly files."""
    return records.compute_file_drift(RawTables(spark, source)["arrival_records"])


def filing_delays(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cumulative share of records filed by number of days since arrival."""
    return records.compute_filing_delays(RawTables(spark, source)["arrival_records"])
