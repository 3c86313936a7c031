"""Reports on length of stay and daily visitor presence."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    first,
    lead,
    least,
    lit,
    product,
    sequence,
    when,
)

from landfall.functions.codes import visa_label
from landfall.functions.dates import month_index, stay_days
from landfall.operators.fact import get_current_admissions
from landfall.operators.lookups import count_by
from landfall.session import checkpoint_to_scratch

STAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def stay_quantiles(
    fact: DataFrame, quantiles: Mapping[str, float] = STAY_QUANTILES
) -> DataFrame:
    """Compute quantiles of non-negative stay lengths per travel purpose and country.

    Stay lengths are whole days, so their histogram is small, mergeable and exact. Each quantile
    is an observed value, with no interpolation.
    """
    group_cols = ["visa", "immigrant_country"]
    stays = fact.withColumns({"visa": visa_label(), "stay": stay_days()}).filter(
        "stay >= 0"
    )
    window = Window.partitionBy(group_cols)
    cumulative_share = F.sum("stays").over(window.orderBy("stay")) / F.sum(
        "stays"
    ).over(window)
    return (
        count_by(stays, *group_cols, "stay", name="stays")
        .withColumn("reached", cumulative_share)
        .groupBy(group_cols)
        .agg(
            F.sum("stays").alias("stays"),
            *(
                F.min(when(col("reached") >= probability, col("stay"))).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )


def _filter_valid_stays(admissions: DataFrame) -> DataFrame:
    """Drop admissions with a null arrival date or a departure before the arrival."""
    return admissions.filter("nvl(departure_date, arrival_date) >= arrival_date")


def stay_survival_curve(admissions: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of stay length in days, per travel purpose.

    Stays still open on `as_of` are right-censored at that date, whereas the average stay report
    excludes open stays.
    """
    cutoff = lit(as_of)
    duration_counts = (
        _filter_valid_stays(admissions)
        .filter(col("arrival_date") <= cutoff)
        .groupBy(
            visa_label().alias("visa"),
            datediff(least("departure_date", cutoff), "arrival_date").alias(
                "stay_days"
            ),
        )
        .agg(
            count("*").alias("stays"),
            count_if(col("departure_date") <= cutoff).alias("departed"),
        )
    )
    window = Window.partitionBy("visa")
    survival_prob = product(expr("1 - departed / at_risk")).over(
        window.orderBy("stay_days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("stays").over(window.orderBy(desc("stay_days")))
        )
        .filter("departed > 0")
        .select(
            "visa",
            "stay_days",
            "at_risk",
            "departed",
            survival_prob.alias("still_present"),
        )
    )


def long_stay_rates(
    admissions: DataFrame, as_of: date, limit_days: int = 90
) -> DataFrame:
    """Compute the share of visits longer than `limit_days`, per travel purpose and country.

    Only visits that began more than `limit_days` before `as_of` are included, so recent arrivals do
    not lower the rate. A long stay counts as either `left_late` or `still_open` on `as_of`; the
    latter may also mean that the departure was never recorded.
    """
    cutoff = lit(as_of)
    has_departed = coalesce(col("departure_date") <= cutoff, lit(False))
    return (
        _filter_valid_stays(admissions)
        .filter(datediff(cutoff, "arrival_date") > limit_days)
        .groupBy(visa_label().alias("visa"), "immigrant_country")
        .agg(
            count("*").alias("visits"),
            count_if(has_departed & (stay_days() > limit_days)).alias("left_late"),
            count_if(~has_departed).alias("still_open"),
        )
        .selectExpr("*", "(left_late + still_open) / visits AS long_stay_rate")
    )


def visitors_present_daily(fact: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Count daily arrivals, departures and visitors present for each state in `state_codes`.

    The calendar covers every date with arrivals, and admissions are deduplicated to their latest
    correction. To avoid exploding stays into daily rows, a running sum of each state's daily deltas
    yields intervals with a constant visitor count, which are range-joined to the calendar using
    the month as the join key.
    """
    calendar = checkpoint_to_scratch(
        fact.selectExpr("arrival_date AS calendar_date").dropna().distinct()
    )
    min_date, max_date = calendar.select(
        F.min("calendar_date"), F.max("calendar_date")
    ).first()
    min_date = lit(min_date).cast("date")
    max_date = lit(max_date).cast("date")

    deltas = _filter_valid_stays(get_current_admissions(fact)).selectExpr(
        "destination_state AS state_code",
        "stack(2, arrival_date, 1, departure_date, -1) AS (since, change)",
    )
    # Seed each state in `state_codes` with a zero delta to start its first interval and set `listed`.
    seeds = state_codes.filter("state_code IS NOT NULL").select(
        "state_code", min_date, lit(0)
    )
    state_window = Window.partitionBy("state_code")
    date_window = state_window.orderBy("since")
    intervals = (
        deltas.union(seeds)
        .filter(col("since") <= max_date)
        .groupBy("state_code", "since")
        .agg(
            expr("count_if(change = 1) AS arrivals"),
            expr("count_if(change = -1) AS departures"),
            expr("any(change = 0) AS listed"),
        )
        .withColumns(
            {
                "present": F.sum(expr("arrivals - departures")).over(date_window),
                "through": coalesce(
                    date_sub(lead("since").over(date_window), 1), max_date
                ),
                "listed": first("listed").over(date_window),
            }
        )
        .filter("listed")
        .withColumn(
            "month", explode(sequence(month_index("since"), month_index("through")))
        )
    )
    return (
        intervals.join(
            calendar.withColumn("month", month_index("calendar_date")), "month"
        )
        .filter("calendar_date BETWEEN since AND through")
        .selectExpr(
            "state_code",
            "calendar_date",
            "IF(calendar_date = since, arrivals, 0) AS arrivals",
            "IF(calendar_date = since, departures, 0) AS departures",
            "present",
        )
    )
