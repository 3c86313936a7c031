"""Port, airport and flight traffic reports for staff planning."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, sort_array, unix_date

from landfall.functions.codes import AIR
from landfall.functions.dates import season
from landfall.functions.stats import share_of
from landfall.operators.lookups import count_by, deduplicate_codes


def count_daily_port_visitors(fact: DataFrame) -> DataFrame:
    """Count visitors per port and arrival date, excluding rows where either is null."""
    valid_arrivals = fact.filter(
        "arrival_port IS NOT NULL AND arrival_date IS NOT NULL"
    )
    return count_by(valid_arrivals, "arrival_port", "arrival_date")


def _rolling_visitor_sum(start_offset: int, end_offset: int):
    """Sum visitors per port over an inclusive range of day offsets; null if the frame is empty."""
    window = (
        Window.partitionBy("arrival_port")
        .orderBy("day")
        .rangeBetween(start_offset, end_offset)
    )
    return F.sum("visitors").over(window)


def airport_season_visitors(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Count visitors per airport and season, with each season's share of the airport total."""
    return (
        count_by(fact, "arrival_port", season().alias("season"))
        .join(airports.withColumnRenamed("iata_code", "arrival_port"), "arrival_port")
        .groupBy("arrival_port", "airport_name", "season")
        .agg(F.sum("visitors").alias("visitors"))
        .withColumn("share", share_of("visitors", "arrival_port", "airport_name"))
    )


def airline_destinations(fact: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute the count and share of each airline's passengers per destination state."""
    names = deduplicate_codes(airlines, "iata_code", "airline").toDF(
        "airline", "airline_name"
    )
    airline_arrivals = fact.filter("airline IS NOT NULL")
    return (
        count_by(airline_arrivals, "airline", "destination_state", name="passengers")
        .withColumn("share", share_of("passengers", "airline"))
        .join(names, "airline", "left")
        .select("airline", "airline_name", "destination_state", "passengers", "share")
    )


def port_peak_week(fact: DataFrame) -> DataFrame:
    """Find each port's peak day and peak rolling seven-day window. Ties go to the earliest date."""
    return (
        count_daily_port_visitors(fact)
        .withColumn("day", unix_date("arrival_date"))
        .withColumn("week", _rolling_visitor_sum(-6, 0))
        .groupBy("arrival_port")
        .agg(
            F.sum("visitors").alias("visitors"),
            expr("max_by(arrival_date, struct(visitors, -day)) AS peak_day"),
            F.max("visitors").alias("peak_day_visitors"),
            expr("max_by(arrival_date, struct(week, -day)) AS peak_week_end"),
            F.max("week").alias("peak_week_visitors"),
        )
    )


def port_day_surges(
    fact: DataFrame, since: date, factor: float = 2, margin: int = 3
) -> DataFrame:
    """Find days on or after `since` when a port's arrivals reach `baseline * factor + margin`.

    The baseline is the median for the same weekday over the previous four weeks. Days without
    arrivals count as 0, so `since` should be at least four weeks after the start of the data.
    """
    weekly_lags = {
        f"week_{lag}": _rolling_visitor_sum(-7 * lag, -7 * lag) for lag in range(1, 5)
    }
    sorted_counts = sort_array(array(*weekly_lags))
    return (
        count_daily_port_visitors(fact)
        .withColumn("day", unix_date("arrival_date"))
        .withColumns(weekly_lags)
        .fillna(0, list(weekly_lags))
        .withColumn("usual", (sorted_counts[1] + sorted_counts[2]) / 2)
        .filter(col("arrival_date") >= since)
        .filter(col("visitors") >= col("usual") * factor + margin)
        .select("arrival_port", "arrival_date", "visitors", "usual")
    )


def flight_loads(fact: DataFrame) -> DataFrame:
    """Compute total, mean daily and peak daily passengers per flight and port.

    Flight numbers are normalized by trimming, uppercasing and stripping leading zeros.
    """
    flight = expr(
        "nvl(nullif(trim(LEADING '0' FROM upper(trim(flightnum))), ''), '0') AS flight"
    )
    required_cols = ("airline", "flightnum", "arrival_port", "arrival_date")
    air_arrivals = fact.filter(col("arrival_mode") == AIR).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    )
    return (
        count_by(air_arrivals, "airline", flight, "arrival_port", "arrival_date")
        .groupBy("airline", "flight", "arrival_port")
        .agg(
            F.sum("visitors").alias("passengers"),
            count("*").alias("flight_days"),
            avg("visitors").alias("average_load"),
            F.max("visitors").alias("peak_load"),
        )
    )
