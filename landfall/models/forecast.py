"""Forecast each port's daily arrivals for a month."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    last_day,
    least,
    lit,
    percentile,
    sequence,
    when,
    zeroifnull,
)

from landfall.functions.dates import shift_month

# Expected arrivals at which the port-level and national seasonal ratios get equal weight.
SEASONAL_SHRINKAGE = 20.0

# Year-over-year growth compares dates 52 weeks apart so that weekdays align.
YEAR_DAYS = 364


@dataclass(frozen=True)
class NationalPattern:
    """Multiplicative factors on mean daily arrivals, shared by all ports.

    `seasonal_ratio` is None if the seasonal reference period had no arrivals.
    """

    seasonal_ratio: float | None
    growth: float
    weekday_factors: list[float]


def forecast_month(
    daily_counts: DataFrame,
    history_start: date,
    month: date,
    clip_factor: float | None = None,
) -> DataFrame:
    """Forecast mean (`expected`) and median (`forecast`) daily arrivals for each port with history.

    `daily_counts` has visitors per arrival_port and arrival_date; only dates from `history_start`
    up to the month are used. The model multiplies a port's daily mean by its seasonal ratio, the
    national weekday factor and national year-over-year growth. The seasonal ratio comes from the
    same month a year earlier or, with less history, from the last four weeks.

    Outliers are not clipped by default. If the history has known anomalies, such as a repeatedly
    delivered batch, `clip_factor` caps daily counts at that multiple of the port's 90th percentile.
    """
    month = month.replace(day=1)
    history_dates = _date_range(history_start, month)
    if not history_dates:
        raise ValueError("history_start must lie before the month to forecast")
    season_dates = _date_range(shift_month(month, -12), shift_month(month, -11))
    if season_dates[0] < history_start:
        season_dates = history_dates[-28:]

    history_df = daily_counts.filter(
        col("arrival_date").between(history_dates[0], history_dates[-1])
    )
    if clip_factor is not None:
        port_p90 = percentile("visitors", 0.9).over(Window.partitionBy("arrival_port"))
        history_df = history_df.withColumn(
            "visitors", least("visitors", clip_factor * port_p90)
        )
    national = _fit_national_pattern(history_df, history_dates, season_dates)
    daily_mean = F.sum("visitors") / len(history_dates)
    level = daily_mean * national.growth
    if national.seasonal_ratio is not None:
        smoothed_total = (
            _sum_visitors_on(season_dates)
            + SEASONAL_SHRINKAGE * national.seasonal_ratio
        )
        level *= smoothed_total / (daily_mean * len(season_dates) + SEASONAL_SHRINKAGE)

    weekday_factor = lit(national.weekday_factors)[F.weekday("arrival_date")]
    return (
        history_df.groupBy("arrival_port")
        .agg(level.alias("level"))
        .withColumn("arrival_date", explode(sequence(lit(month), last_day(lit(month)))))
        .withColumn("expected", col("level") * weekday_factor)
        .select(
            "arrival_port",
            "arrival_date",
            "expected",
            _poisson_median().alias("forecast"),
        )
    )


def _fit_national_pattern(
    history_df: DataFrame, history_dates: Sequence[date], season_dates: Sequence[date]
) -> NationalPattern:
    """Estimate the national factors from a single aggregation over all ports."""
    recent_dates = history_dates[YEAR_DAYS:][-YEAR_DAYS:]
    prior_year_dates = [day - timedelta(days=YEAR_DAYS) for day in recent_dates]
    total, season_total, recent_total, prior_year_total, *weekday_totals = (
        history_df.select(
            *map(
                _sum_visitors_on,
                (history_dates, season_dates, recent_dates, prior_year_dates),
            ),
            *(
                _sum_visitors_where(F.weekday("arrival_date") == weekday)
                for weekday in range(7)
            ),
        ).first()
    )

    def ratio_to_daily_mean(visitors: float, days: int) -> float:
        return visitors / days / (total / len(history_dates)) if total and days else 1.0

    weekdays = [day.weekday() for day in history_dates]
    return NationalPattern(
        seasonal_ratio=(
            ratio_to_daily_mean(season_total, len(season_dates))
            if season_total
            else None
        ),
        growth=(
            recent_total / prior_year_total
            if recent_total and prior_year_total
            else 1.0
        ),
        weekday_factors=[
            ratio_to_daily_mean(visitors, weekdays.count(weekday))
            for weekday, visitors in enumerate(weekday_totals)
        ],
    )


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=offset) for offset in range((end - start).days)]


def _sum_visitors_where(condition: Column) -> Column:
    """Sum visitors over the rows matching `condition`, defaulting to 0."""
    return zeroifnull(F.sum(when(condition, col("visitors"))))


def _sum_visitors_on(days: Sequence[date]) -> Column:
    """Sum visitors over a contiguous date range, defaulting to 0."""
    in_range = col("arrival_date").between(days[0], days[-1]) if days else lit(False)
    return _sum_visitors_where(in_range)


def _poisson_median() -> Column:
    """Approximate the Poisson median for mean `expected`; the median minimizes absolute error."""
    return expr(
        "double(greatest(floor(expected + 1 / 3 - try_divide(0.02, expected)), 0))"
    )
