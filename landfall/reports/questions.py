"""Reports for the ten standard questions that the warehouse is built to answer.

Duplicate dimension keys fan out the matching fact records and inflate their counts, exactly as a
join of the stored tables would.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from landfall.functions.codes import BUSINESS, STUDENT, visa_label
from landfall.functions.dates import season, stay_days
from landfall.functions.stats import rank_by, share_of
from landfall.operators.lookups import count_by, deduplicate_codes


def _count_port_visitors(fact: DataFrame, ports: DataFrame) -> DataFrame:
    return count_by(fact, col("arrival_port").alias("city_code")).join(
        ports, "city_code"
    )


def _count_state_visitors(
    fact: DataFrame, visa_type: int, count_col: str = "visitors"
) -> DataFrame:
    travellers = fact.filter(col("visa_type") == visa_type)
    return count_by(
        travellers, col("destination_state").alias("state_code"), name=count_col
    )


def city_visitors(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Count visitors per arrival city across all of its ports, in descending order."""
    return (
        _count_port_visitors(fact, ports)
        .groupBy("city", "state")
        .agg(F.sum("visitors").alias("visitors"))
        .orderBy(desc("visitors"), "city", "state")
    )


def top_ports(fact: DataFrame, ports: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` ports by visitor count, breaking ties by ascending code, then name."""
    return (
        _count_port_visitors(fact, ports)
        .groupBy("city_code", "city")
        .agg(F.sum("visitors").alias("visitors"))
        .orderBy(desc("visitors"), "city_code", "city")
        .limit(count)
    )


def season_visitors(fact: DataFrame) -> DataFrame:
    """Count visitors per season of the reported month. Null and invalid months map to ''."""
    return count_by(fact, season().alias("season"))


def state_wealth_rank(state: DataFrame) -> DataFrame:
    """Rank states by GDP."""
    return state.select(
        "state_code", "state_name", "gdp", rank_by("gdp").alias("wealth_rank")
    )


def business_states(fact: DataFrame, state: DataFrame) -> DataFrame:
    """Rank destination states by business traveller count."""
    return (
        _count_state_visitors(fact, BUSINESS)
        .join(state, "state_code")
        .select("state_name", "visitors", rank_by("visitors").alias("visitor_rank"))
    )


def wealth_vs_business_visits(fact: DataFrame, state: DataFrame) -> DataFrame:
    """Compare each state's GDP rank with its rank by business traveller count."""
    return (
        state.join(_count_state_visitors(fact, BUSINESS), "state_code", "left")
        .fillna(0, ["visitors"])
        .select(
            "state_code",
            "state_name",
            "gdp",
            rank_by("gdp").alias("wealth_rank"),
            "visitors",
            rank_by("visitors").alias("visitor_rank"),
        )
    )


def student_countries(fact: DataFrame, country: DataFrame) -> DataFrame:
    """Count students per country of residence, in descending order.

    Null and unmatched codes get a null country name.
    """
    names = deduplicate_codes(country, "code", "country").toDF(
        "immigrant_country", "country"
    )
    return (
        count_by(
            fact.filter(col("visa_type") == STUDENT),
            "immigrant_country",
            name="students",
        )
        .join(names, "immigrant_country", "left")
        .select("immigrant_country", "country", "students")
        .orderBy(desc("students"), "immigrant_country")
    )


def average_stay_by_visa(fact: DataFrame) -> DataFrame:
    """Compute the mean stay in days per travel purpose, for records with a departure date."""
    return (
        fact.filter("departure_date IS NOT NULL")
        .groupBy(visa_label().alias("visa"))
        .agg(avg(stay_days()).alias("average_stay"))
    )


def airline_passengers(fact: DataFrame, airlines: DataFrame) -> DataFrame:
    """Count passengers per airline, in descending order.

    Airlines that share an IATA code each get that code's full count.
    """
    names = airlines.selectExpr("iata_code AS airline", "airline AS airline_name")
    return (
        count_by(fact, "airline")
        .join(names, "airline")
        .groupBy("airline", "airline_name")
        .agg(F.sum("visitors").alias("passengers"))
        .orderBy(desc("passengers"), "airline", "airline_name")
    )


def student_genders(fact: DataFrame) -> DataFrame:
    """Compute the count and share of students per recorded gender, including null."""
    students = count_by(
        fact.filter(col("visa_type") == STUDENT), "gender", name="students"
    )
    return students.withColumn("share", share_of("students"))


def student_states(fact: DataFrame, state: DataFrame) -> DataFrame:
    """Rank destination states by student count and sort by rank."""
    return (
        _count_state_visitors(fact, STUDENT, "students")
        .join(state, "state_code")
        .select("state_name", "students", rank_by("students").alias("visitor_rank"))
        .orderBy("visitor_rank", "state_name")
    )


def airport_visitors(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Count visitors per airport whose IATA code matches a port code, in descending order."""
    return (
        count_by(fact, "arrival_port")
        .join(airports.withColumnRenamed("iata_code", "arrival_port"), "arrival_port")
        .groupBy("arrival_port", "airport_name")
        .agg(F.sum("visitors").alias("visitors"))
        .orderBy(desc("visitors"), "arrival_port", "airport_name")
    )
