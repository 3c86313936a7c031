"""Model entry points that take a Spark session and an input directory.

Predictive models are trained on earlier records and applied to later ones. Predictions are returned
alongside the actual values for evaluation. A `folder` parameter may point to a materialized
warehouse or raw tables; `source` must point to raw tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from landfall.functions.dates import stay_days
from landfall.models import destinations, forecast, markets, stays
from landfall.operators.fact import RECORD_KEY
from landfall.reports.staffing import count_daily_port_visitors
from landfall.session import checkpoint_to_scratch
from landfall.star import derive_star, open_star

TRAIN_BEFORE = date(2017, 7, 1)


def stay_length_model(
    spark: SparkSession, source: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Return the predicted and actual length of stay for arrivals on or after `train_before`."""
    fact = derive_star(spark, source)["fact"].withColumn("stay_days", stay_days())
    columns = [*RECORD_KEY, *stays.FEATURES, "stay_days"]
    train_df = fact.filter(fact.arrival_date < train_before).select(columns).distinct()
    test_df = fact.filter(fact.arrival_date >= train_before).select(columns).distinct()
    return stays.predict_stays(stays.fit_stay_model(train_df), test_df).drop(
        *stays.FEATURES
    )


def destination_state_model(
    spark: SparkSession, source: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Return the predicted and known destination state of each record outside the training set."""
    star = derive_star(spark, source)
    labelled_df = destinations.with_known_state(star["fact"], star.raw["state_codes"])
    is_training = isnotnull("known_state") & (col("arrival_date") < train_before)
    columns = [*RECORD_KEY, *destinations.PREDICTOR_COLUMNS, "known_state"]
    train_df = labelled_df.filter(is_training).select(columns).distinct()
    scoring_df = (
        labelled_df.filter(~is_training.eqNullSafe(True)).select(columns).distinct()
    )
    model = destinations.fit_destination_model(train_df)
    return destinations.predict_destinations(model, scoring_df).drop(
        *destinations.PREDICTOR_COLUMNS
    )


def origin_destination_balance(spark: SparkSession, source: str) -> DataFrame:
    """Estimate visitors per country and state, including those without a valid destination."""
    star = derive_star(spark, source)
    return destinations.balance_origins_and_destinations(
        star["fact"], star.raw["state_codes"]
    )


def port_arrivals_forecast(
    spark: SparkSession,
    folder: str,
    month: date = date(2017, 12, 1),
    history_start: date = date(2016, 1, 1),
    clip_factor: float | None = None,
) -> DataFrame:
    """Return forecast and actual arrival counts for each port and day of the month."""
    daily_counts = checkpoint_to_scratch(
        count_daily_port_visitors(open_star(spark, folder)["fact"])
    )
    actual_counts = daily_counts.filter(
        daily_counts.arrival_date >= month.replace(day=1)
    )
    return (
        forecast.forecast_month(daily_counts, history_start, month, clip_factor)
        .join(actual_counts, ["arrival_port", "arrival_date"], "left")
        .selectExpr(
            "arrival_port", "arrival_date", "nvl(visitors, 0) AS actual", "forecast"
        )
    )


def origin_country_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster countries of residence into up to five market segments."""
    return markets.segment_origin_countries(open_star(spark, folder)["fact"])


def state_demand_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the elasticity of visitor counts with respect to state GDP and GDP per capita."""
    star = open_star(spark, folder)
    return markets.fit_state_demand_regression(star["fact"], star["state"])


def travel_pattern_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules that predict a destination from origin, airline, port and visa class."""
    return markets.mine_travel_pattern_rules(open_star(spark, folder)["fact"])
