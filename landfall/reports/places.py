"""Reports comparing visitor counts with destination GDP, temperature and population."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    row_number,
    struct,
    upper,
    when,
    zeroifnull,
)

from landfall.functions.codes import VISA_LABELS
from landfall.functions.dates import SEASONS, season
from landfall.functions.stats import pearson, share_of
from landfall.functions.text import as_number
from landfall.operators.dimensions import SEASON_COLUMNS
from landfall.operators.lookups import count_by, add_label_placeholders


def state_visitors_by_purpose(fact: DataFrame, state: DataFrame) -> DataFrame:
    """Return state rows with `visitors` per `visitor_group` (a travel purpose or 'All').

    State and group combinations with no visitors are omitted.
    """
    purpose_counts = [
        count_if(col("visa_type") == code).alias(label)
        for code, label in VISA_LABELS.items()
    ]
    return (
        fact.groupBy(col("destination_state").alias("state_code"))
        .agg(count("*").alias("All"), *purpose_counts)
        .unpivot("state_code", None, "visitor_group", "visitors")
        .filter("visitors > 0")
        .join(state, "state_code")
    )


def wealth_visits_correlation(fact: DataFrame, state: DataFrame) -> DataFrame:
    """Correlate state visitor counts with GDP and GDP per capita, overall and by travel purpose."""
    observations = state_visitors_by_purpose(fact, state)
    return (
        add_label_placeholders(
            observations, "visitor_group", ["All", *VISA_LABELS.values()]
        )
        .groupBy("visitor_group")
        .agg(
            count("visitors").alias("states"),
            pearson("visitors", "gdp").alias("gdp_correlation"),
            pearson("visitors", "gdp_per_capita").alias("per_capita_correlation"),
        )
    )


def weather_visits_correlation(
    fact: DataFrame, ports: DataFrame, seasonal_temperatures: DataFrame
) -> DataFrame:
    """Correlate seasonal port arrivals with port city temperatures, by season and overall."""
    season_cols = [
        col(name).alias(season_name) for season_name, name in SEASON_COLUMNS.items()
    ]
    port_cities = ports.filter("city_code IS NOT NULL").selectExpr(
        "city_code AS arrival_port", "upper(city) AS city"
    )
    visits = count_by(fact, "arrival_port", season().alias("season"))
    observations = (
        seasonal_temperatures.select(upper("city").alias("city"), *season_cols)
        .join(port_cities.distinct(), "city")
        .unpivot("arrival_port", list(SEASONS), "season", "temperature")
        .filter("temperature IS NOT NULL")
        .join(visits, ["arrival_port", "season"], "left")
        .selectExpr(
            "explode(array(season, 'All')) AS season",
            "temperature",
            "nvl(visitors, 0) AS visitors",
        )
    )
    return (
        add_label_placeholders(observations, "season", [*SEASONS, "All"])
        .groupBy("season")
        .agg(
            count("temperature").alias("points"),
            pearson("temperature", "visitors").alias("correlation"),
        )
    )


def port_weather_profile(
    fact: DataFrame, ports: DataFrame, city: DataFrame
) -> DataFrame:
    """Correlate arrivals with temperature across the four seasons for each port code.

    `listings` counts the code's rows in `ports`, and `seasons` counts seasons with a temperature.
    If a city has several spellings, the maximum temperature is used. The correlation requires at
    least three seasons.
    """
    code = col("arrival_port").alias("city_code")
    visits = fact.groupBy(code).agg(
        *(count_if(season() == name).alias(name) for name in SEASONS)
    )
    max_temperatures = (
        F.max(column).alias(column) for column in SEASON_COLUMNS.values()
    )
    season_structs = (
        struct(col(column).alias("temperature"), zeroifnull(name).alias("visits"))
        for name, column in SEASON_COLUMNS.items()
    )
    season_count = count("temperature")
    return (
        count_by(ports.filter("city_code IS NOT NULL"), "city_code", name="listings")
        .join(city.groupBy("city_code").agg(*max_temperatures), "city_code", "left")
        .join(visits, "city_code", "left")
        .select("city_code", "listings", inline(array(*season_structs)))
        .groupBy("city_code", "listings")
        .agg(
            F.sum("visits").alias("visitors"),
            season_count.cast("int").alias("seasons"),
            when(season_count >= 3, F.round(pearson("temperature", "visits"), 6)).alias(
                "correlation"
            ),
        )
    )


def region_wealth_and_visits(
    fact: DataFrame, state_with_region: DataFrame
) -> DataFrame:
    """Compute each region's share of GDP and share of visitors.

    States are deduplicated by code, keeping the row with the highest GDP.
    """
    dedup_window = Window.partitionBy("state_code").orderBy(
        desc_nulls_last("gdp"), asc_nulls_last("region_name")
    )
    return (
        state_with_region.filter("state_code IS NOT NULL")
        .withColumn("choice", row_number().over(dedup_window))
        .filter("choice = 1")
        .join(
            count_by(fact, col("destination_state").alias("state_code")),
            "state_code",
            "left",
        )
        .fillna(0, ["visitors"])
        .groupBy("region_name")
        .agg(
            count("*").alias("states"),
            F.sum("gdp").alias("gdp"),
            F.sum("visitors").alias("visitors"),
        )
        .withColumns(
            {"gdp_share": share_of("gdp"), "visitor_share": share_of("visitors")}
        )
    )


def city_visitors_per_resident(
    fact: DataFrame, ports: DataFrame, city_demographics: DataFrame
) -> DataFrame:
    """Compute arrivals per 1,000 residents, grouped by uppercased port city and state."""
    port_cities = ports.filter("city IS NOT NULL").selectExpr(
        "upper(city) AS city", "upper(state) AS state", "city_code AS arrival_port"
    )
    populations = (
        city_demographics.withColumns(
            {"city": upper("city"), "state": upper("state_code")}
        )
        .groupBy("city", "state")
        .agg(F.max(as_number("total_population")).alias("population"))
        .join(port_cities, ["city", "state"], "left_semi")
    )
    visitors_per_1000 = 1000 * col("visitors") / col("population")
    return (
        port_cities.distinct()
        .join(count_by(fact, "arrival_port"), "arrival_port", "left")
        .fillna(0, ["visitors"])
        .groupBy("city", "state")
        .agg(count("arrival_port").alias("ports"), F.sum("visitors").alias("visitors"))
        .join(populations, ["city", "state"], "left")
        .withColumn("visitors_per_1000", when(col("population") > 0, visitors_per_1000))
    )
