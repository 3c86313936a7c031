"""Audit fact-to-code-list joins for unmatched and duplicate keys, and suggest fixes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    grouping,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from landfall.functions.codes import AIR
from landfall.functions.text import is_not_blank, normalize_name
from landfall.operators.lookups import count_by, add_label_placeholders
from landfall.operators.nearby import match_by_edit_distance

# Join keys per dimension: (foreign key in the fact table, key in the dimension).
STAR_KEYS = {
    "country": ("immigrant_country", "code"),
    "city": ("arrival_port", "city_code"),
    "state": ("destination_state", "state_code"),
    "airlines": ("airline", "iata_code"),
    "airports": ("arrival_port", "iata_code"),
}


def _format_code(fact: DataFrame, column_name: str) -> Column:
    """Cast a fact column to its code list's string format, with no decimal point for integers."""
    value = col(column_name)
    if dict(fact.dtypes)[column_name] == "string":
        return value
    int_value = value.try_cast("int")
    return when(int_value == value, int_value.cast("string")).otherwise(
        value.cast("string")
    )


def count_code_usage(fact: DataFrame, code_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Count code list `entries` and referencing `fact_rows` per dimension and code (as a string).

    The fact table is scanned once for all dimensions.
    """
    columns = sorted({STAR_KEYS[dimension][0] for dimension in code_lists})
    counts = fact.groupingSets([[name] for name in columns], *columns).agg(
        count("*").alias("fact_rows"),
        *((grouping(name) == 0).alias(f"by_{name}") for name in columns),
    )
    usage_structs, entry_dfs = [], []
    for dimension, code_list in code_lists.items():
        fact_column, dim_column = STAR_KEYS[dimension]
        label = lit(dimension).alias("dimension")
        code = _format_code(fact, fact_column).alias("code")
        usage_structs.append(
            struct(label, code, col(f"by_{fact_column}").alias("applies"))
        )
        entry_dfs.append(
            code_list.select(label, col(dim_column).cast("string"), lit(1), lit(0))
        )
    fact_usage = (
        counts.select(inline(array(*usage_structs)), "fact_rows")
        .filter("applies")
        .selectExpr("dimension", "code", "0 AS entries", "fact_rows")
    )
    return (
        reduce(DataFrame.union, entry_dfs, fact_usage)
        .groupBy("dimension", "code")
        .agg(F.sum("entries").alias("entries"), F.sum("fact_rows").alias("fact_rows"))
    )


def summarize_code_coverage(
    fact: DataFrame, code_lists: Mapping[str, DataFrame]
) -> DataFrame:
    """Count records with null, matched and orphan codes for each dimension."""
    is_orphan = "code IS NOT NULL AND entries = 0"
    return (
        add_label_placeholders(
            count_code_usage(fact, code_lists), "dimension", code_lists
        )
        .fillna(0, ["fact_rows"])
        .groupBy("dimension")
        .agg(
            expr("sum(IF(code IS NULL, fact_rows, 0)) AS null_records"),
            expr(
                "sum(IF(code IS NOT NULL AND entries > 0, fact_rows, 0)) AS matched_records"
            ),
            expr(f"sum(IF({is_orphan}, fact_rows, 0)) AS orphan_records"),
            expr(f"count_if({is_orphan}) AS orphan_values"),
        )
    )


def find_unknown_codes(
    fact: DataFrame, code_lists: Mapping[str, DataFrame]
) -> DataFrame:
    """Return fact table codes that fail to join because they are missing from their dimension.

    `likely_code` is the smallest dimension code that differs only in case and padding, if any.
    """
    normalized_code_window = Window.partitionBy("dimension", normalize_name("code"))
    likely_code = F.min(when(col("entries") > 0, col("code"))).over(
        normalized_code_window
    )
    return (
        count_code_usage(fact, code_lists)
        .withColumn("likely_code", likely_code)
        .filter("code IS NOT NULL AND entries = 0")
        .drop("entries")
    )


def find_duplicate_codes(
    fact: DataFrame, code_lists: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each code list's duplicate codes and the number of rows join fan-out would add."""
    return (
        count_code_usage(fact, code_lists)
        .filter("code IS NOT NULL AND entries > 1")
        .selectExpr("*", "fact_rows * (entries - 1) AS surplus_rows")
    )


def find_unmatched_states(
    fact: DataFrame, state_codes: DataFrame, state_gdp: DataFrame
) -> DataFrame:
    """Return states with no GDP match, with the closest unmatched GDP name and a visitor count.

    After manual review, the suggested names can be passed to the state dimension as aliases.
    """
    gdp_names = (
        state_gdp.select(normalize_name("state").alias("state_name"))
        .dropna()
        .distinct()
    )
    unmatched_states = (
        state_codes.filter("state_name IS NOT NULL")
        .join(gdp_names, "state_name", "left_anti")
        .select("state_code", "state_name", normalize_name("state_name").alias("name"))
        .distinct()
    )
    candidates = gdp_names.join(state_codes, "state_name", "left_anti").toDF(
        "candidate"
    )
    return (
        unmatched_states.join(
            match_by_edit_distance(unmatched_states, candidates), "name", "left"
        )
        .join(
            count_by(fact, col("destination_state").alias("state_code")),
            "state_code",
            "left",
        )
        .selectExpr(
            "state_code",
            "state_name",
            "candidate AS suggested_name",
            "distance",
            "nvl(visitors, 0) AS visitors",
        )
    )


def match_ports_to_airports(
    fact: DataFrame, ports: DataFrame, airports: DataFrame
) -> DataFrame:
    """Match each port with air arrivals to an airport by code, falling back to city and state."""
    location_keys = [
        normalize_name("city").alias("city"),
        normalize_name("state").alias("state"),
    ]
    airports = airports.filter(is_not_blank("iata_code"))
    by_code = airports.selectExpr(
        "iata_code AS arrival_port", "iata_code AS by_code"
    ).distinct()
    by_city = (
        airports.groupBy(location_keys)
        .agg(F.min("iata_code").alias("iata_code"))
        .join(ports.select("city_code", *location_keys), ["city", "state"])
        .groupBy(col("city_code").alias("arrival_port"))
        .agg(F.min("iata_code").alias("by_city"))
    )
    matched_by = when(isnotnull("by_code"), "code").when(isnotnull("by_city"), "city")
    air_arrivals = fact.filter((col("arrival_mode") == AIR) & isnotnull("arrival_port"))
    return (
        count_by(air_arrivals, "arrival_port")
        .join(by_code, "arrival_port", "left")
        .join(by_city, "arrival_port", "left")
        .select(
            "arrival_port",
            coalesce("by_code", "by_city").alias("iata_code"),
            matched_by.otherwise("none").alias("matched_by"),
            "visitors",
        )
    )
