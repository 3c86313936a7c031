"""Report entry points that take a Spark session and an input path.

A `folder` parameter accepts either a materialized warehouse or raw tables. A `source` parameter
must point to raw tables, because the report needs data that the warehouse does not store.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import cleaning, dimensions
from landfall.reports import networks, places, questions, staffing, stays, visitors
from landfall.sources.raw import RawTables
from landfall.star import derive_star, open_star

# Default censoring date for open stays in the survival curve.
AS_OF = date(2017, 12, 31)


def city_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Count visitors per arrival city, in descending order."""
    star = open_star(spark, folder)
    return questions.city_visitors(star["fact"], star.ports)


def top_ports(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top `count` ports of entry by visitor count."""
    star = open_star(spark, folder)
    return questions.top_ports(star["fact"], star.ports, count)


def season_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Which seasons bring most travellers?"""
    return questions.season_visitors(open_star(spark, folder)["fact"])


def state_wealth_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank states by GDP."""
    return questions.state_wealth_rank(open_star(spark, folder)["state"])


def business_states(spark: SparkSession, folder: str) -> DataFrame:
    """Rank destination states by business traveller count."""
    star = open_star(spark, folder)
    return questions.business_states(star["fact"], star["state"])


def wealth_vs_business_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each state's GDP rank with its rank by business traveller count."""
    star = open_star(spark, folder)
    return questions.wealth_vs_business_visits(star["fact"], star["state"])


def student_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Count students per country of residence, in descending order."""
    star = open_star(spark, folder)
    return questions.student_countries(star["fact"], star["country"])


def average_stay_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean stay in days per travel purpose."""
    return questions.average_stay_by_visa(open_star(spark, folder)["fact"])


def airline_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Count passengers per airline, in descending order."""
    star = open_star(spark, folder)
    return questions.airline_passengers(star["fact"], star["airlines"])


def student_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gender distribution of students."""
    return questions.student_genders(open_star(spark, folder)["fact"])


def student_states(spark: SparkSession, folder: str) -> DataFrame:
    """Rank destination states by student count."""
    star = open_star(spark, folder)
    return questions.student_states(star["fact"], star["state"])


def airport_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Count visitors per airport, in descending order."""
    star = open_star(spark, folder)
    return questions.airport_visitors(star["fact"], star["airports"])


def airport_season_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Count visitors per airport and season."""
    star = open_star(spark, folder)
    return staffing.airport_season_visitors(star["fact"], star["airports"])


def airline_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Count passengers per airline and destination state."""
    star = open_star(spark, folder)
    return staffing.airline_destinations(star["fact"], star["airlines"])


def port_peak_week(spark: SparkSession, folder: str) -> DataFrame:
    """Find each port's peak day and peak rolling seven-day window."""
    return staffing.port_peak_week(open_star(spark, folder)["fact"])


def port_day_surges(
    spark: SparkSession, folder: str, since: date = date(2016, 1, 29)
) -> DataFrame:
    """Find days when a port's arrivals spiked above its baseline for that weekday."""
    return staffing.port_day_surges(open_star(spark, folder)["fact"], since)


def flight_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total, mean daily and peak daily passengers per flight and port."""
    return staffing.flight_loads(open_star(spark, folder)["fact"])


def wealth_visits_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate state visitor counts with GDP and GDP per capita."""
    star = open_star(spark, folder)
    return places.wealth_visits_correlation(star["fact"], star["state"])


def weather_visits_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate seasonal port arrivals with port city temperatures."""
    star = derive_star(spark, source)
    temperatures = dimensions.compute_seasonal_temperatures(
        star.raw["city_temperatures"]
    )
    return places.weather_visits_correlation(star["fact"], star.ports, temperatures)


def port_weather_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate arrivals with temperature across seasons for each port."""
    star = open_star(spark, folder)
    return places.port_weather_profile(star["fact"], star.ports, star["city"])


def region_wealth_and_visits(spark: SparkSession, source: str) -> DataFrame:
    """Compute each region's share of GDP and share of visitors."""
    star = derive_star(spark, source)
    states = dimensions.build_state_with_region(
        star.raw["state_codes"], star.raw["state_gdp"]
    )
    return places.region_wealth_and_visits(star["fact"], states)


def city_visitors_per_resident(spark: SparkSession, source: str) -> DataFrame:
    """Compute arrivals per 1,000 residents for each port city."""
    star = derive_star(spark, source)
    demographics = star.raw["city_demographics"]
    return places.city_visitors_per_resident(star["fact"], star.ports, demographics)


def city_seasonal_temperatures(spark: SparkSession, source: str) -> DataFrame:
    """Compute seasonal temperatures for each domestic city."""
    return dimensions.compute_seasonal_temperatures(
        RawTables(spark, source)["city_temperatures"]
    )


def city_population(spark: SparkSession, source: str) -> DataFrame:
    """Compute each city's population as a sum over resident groups and as a deduplicated total."""
    return dimensions.compute_city_populations(
        RawTables(spark, source)["city_demographics"]
    )


def arrivals_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of visitor counts and mean stay by year, season, travel mode and purpose."""
    return visitors.arrivals_cube(open_star(spark, folder)["fact"])


def country_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in arrivals per country."""
    return visitors.country_monthly_growth(open_star(spark, folder)["fact"])


def top_origins_per_state(spark: SparkSession, source: str) -> DataFrame:
    """Return the top three countries of residence per state and travel purpose."""
    star = derive_star(spark, source)
    return visitors.top_origins_per_state(star["fact"], star.raw["state_codes"])


def visitor_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute age statistics and female share per visa class and country."""
    return visitors.visitor_age_profile(open_star(spark, folder)["fact"])


def approx_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find (origin, port, destination) routes taken by at least 0.1% of visitors."""
    return visitors.frequent_routes(open_star(spark, folder)["fact"])


def approx_stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stay length quantiles per travel purpose and country."""
    return stays.stay_quantiles(open_star(spark, folder)["fact"])


def stay_survival_curve(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the probability that a visitor is still in the country, by days since arrival."""
    return stays.stay_survival_curve(open_star(spark, folder).admissions, as_of)


def long_stay_rates(
    spark: SparkSession, folder: str, as_of: date | None = None, limit_days: int = 90
) -> DataFrame:
    """Compute the share of visits longer than `limit_days`, per travel purpose and country.

    Visits are evaluated on `as_of`, which defaults to the last day of the latest file month.
    """
    star = open_star(spark, folder)
    as_of = as_of or star["fact"].selectExpr("last_day(max(file_month))").first()[0]
    return stays.long_stay_rates(star.admissions, as_of, limit_days)


def visitors_present_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count visitors present per state and day."""
    star = derive_star(spark, source)
    return stays.visitors_present_daily(star["fact"], star.raw["state_codes"])


def airport_nearest_station(spark: SparkSession, source: str) -> DataFrame:
    """Find each airport's nearest weather station and its temperature."""
    star = derive_star(spark, source)
    return networks.airport_nearest_station(
        star["airports"], star.raw["city_temperatures"]
    )


def airport_staffing_areas(
    spark: SparkSession, folder: str, radius_km: float = 50
) -> DataFrame:
    """Cluster nearby airports into shared staffing areas and report each area's traffic."""
    star = open_star(spark, folder)
    return networks.airport_staffing_areas(star["fact"], star["airports"], radius_km)


def resolve_merged_ports(spark: SparkSession, source: str) -> DataFrame:
    """Attribute arrivals at merged ports to their current successor ports."""
    star = derive_star(spark, source)
    mergers = cleaning.parse_port_mergers(star.raw["label_lines"])
    return networks.resolve_merged_ports(star["fact"], mergers)


def state_flow_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank states by the flow of travellers who enter the country through other states."""
    star = derive_star(spark, source)
    return networks.state_flow_rank(star["fact"], star.ports, star.raw["state_codes"])
