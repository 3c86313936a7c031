"""Build the five dimension tables from their raw sources.

The dimensions keep the source entries, including duplicate codes, because historical records may
reference any of them. The audits measure the join fan-out that these duplicates cause.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    month,
    substring_index,
    trim,
)

from landfall.functions.codes import HOME_COUNTRY, HOME_ISO_CODE, HOME_LABEL
from landfall.functions.dates import SEASONS
from landfall.functions.text import (
    as_date,
    as_int,
    as_number,
    normalize_name,
    split_part,
)

# The city dimension's temperature column for each season.
SEASON_COLUMNS = {season: f"{season.lower()}_temp" for season in SEASONS}


def airlines(airline_codes: DataFrame) -> DataFrame:
    """Build the airline dimension from the source list, without cleaning."""
    return airline_codes.select(
        "iata_code", "icao_code", "airline", "call_sign", "country_region"
    )


def airports(airport_codes: DataFrame) -> DataFrame:
    """Return domestic airports that have an IATA code, parsing the state from the region code."""
    is_domestic = col("iso_country") == HOME_ISO_CODE
    return airport_codes.filter(is_domestic & isnotnull("iata_code")).select(
        "iata_code",
        col("name").alias("airport_name"),
        col("iso_country").alias("country"),
        split_part("iso_region", "-", 1).alias("state"),
        col("municipality").alias("city"),
        "coordinates",
        col("type").alias("airport_type"),
    )


def country(country_codes: DataFrame) -> DataFrame:
    """Return countries with integer codes. Placeholders are kept; unparseable codes become null."""
    return country_codes.select(as_int("code").alias("code"), "country")


def build_state_with_region(
    state_codes: DataFrame,
    state_gdp: DataFrame,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the `state` dimension with an extra `region_name`, stripped of its footnote marker."""
    gdp_df = state_gdp.select(
        normalize_name("state").alias("gdp_name"),
        as_int("gdp").alias("gdp"),
        as_int("gdp_per_capita").alias("gdp_per_capita"),
        trim(substring_index("region_name", "[", 1)).alias("region_name"),
    )
    codes_df = state_codes.selectExpr(
        "state_code", "state_name", "state_name AS gdp_name"
    )
    if aliases:
        codes_df = codes_df.replace(dict(aliases), subset=["gdp_name"])
    return codes_df.join(gdp_df, "gdp_name").drop("gdp_name")


def state(
    state_codes: DataFrame,
    state_gdp: DataFrame,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join states to their GDP figures by name, dropping unmatched states.

    The code list abbreviates and misspells some names. `aliases` maps these to the upper-case
    names in the GDP table so that those states still match.
    """
    return build_state_with_region(state_codes, state_gdp, aliases).drop("region_name")


def ports(city_codes: DataFrame) -> DataFrame:
    """The ports of entry that have a state: the key columns of the city dimension."""
    ports_with_state = city_codes.filter("state IS NOT NULL")
    return ports_with_state.selectExpr("city_code", "city_name AS city", "state")


def compute_seasonal_temperatures(city_temperatures: DataFrame) -> DataFrame:
    """Compute mean seasonal temperatures, to one decimal, for each spelling of a domestic city."""
    readings = city_temperatures.filter(col("country") == HOME_COUNTRY).select(
        "city",
        month(as_date("dt")).alias("month"),
        as_number("average_temperature", "float").alias("temperature"),
    )
    seasonal_means = [
        expr(
            f"round(avg(temperature) FILTER (WHERE month IN {SEASONS[season]}), 1) AS {name}"
        )
        for season, name in SEASON_COLUMNS.items()
    ]
    return readings.groupBy("city", lit(HOME_LABEL).alias("country")).agg(
        *seasonal_means
    )


def compute_city_populations(city_demographics: DataFrame) -> DataFrame:
    """Compute the population for each spelling of a city and state.

    The source repeats a city's total for each demographic group. `population` sums all rows, as
    the city dimension does by default, while `population_once` counts the total only once.
    """
    totals = city_demographics.select(
        "city",
        col("state_code").alias("state"),
        as_number("total_population").alias("total"),
    )
    return totals.groupBy("city", "state").agg(
        F.sum("total").alias("population"),
        F.max("total").alias("population_once"),
        count("*").alias("source_rows"),
    )


def city(
    city_codes: DataFrame,
    city_temperatures: DataFrame,
    city_demographics: DataFrame,
    population_once: bool = False,
) -> DataFrame:
    """Build the city dimension: ports of entry with four seasonal temperatures and a population.

    Names are matched case-insensitively. The temperature history has no state, so cities with the
    same name share readings. A port appears once for every spelling of its city in the two sources.
    """
    temperatures = compute_seasonal_temperatures(city_temperatures).selectExpr(
        "upper(city) AS city_key", *SEASON_COLUMNS.values()
    )
    populations = compute_city_populations(city_demographics).selectExpr(
        "upper(city) AS city_key",
        "upper(state) AS state_key",
        "population_once AS population" if population_once else "population",
    )
    keyed_ports = ports(city_codes).selectExpr(
        "*", "upper(city) AS city_key", "upper(state) AS state_key"
    )
    # If the port list can be broadcast, Spark pushes these semi-joins down to the scans, so
    # rows for other cities are neither parsed nor shuffled.
    temperatures = temperatures.join(keyed_ports, "city_key", "left_semi")
    populations = populations.join(keyed_ports, "city_key", "left_semi")
    return (
        keyed_ports.join(temperatures, "city_key", "left")
        .join(populations, ["city_key", "state_key"], "left")
        .select("city_code", "city", "state", *SEASON_COLUMNS.values(), "population")
    )
