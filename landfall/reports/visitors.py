"""Reports on visitor demographics, origins and destinations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    trunc,
    try_divide,
    xxhash64,
    year,
)

from landfall.functions.codes import mode_label, visa_label
from landfall.functions.dates import month_index, season, stay_days
from landfall.functions.stats import rank_by, share_of
from landfall.operators.lookups import count_by

ROUTE_KEY = ["immigrant_country", "arrival_port", "destination_state"]


def arrivals_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of visitor counts and mean stay by year, season, travel mode and purpose.

    Subtotals are labelled 'All'. Records are pre-aggregated at the finest grain before being
    expanded into the cube's 16 grouping sets.
    """
    dimensions = {
        "arrival_year": coalesce(col("arrival_year").cast("string"), lit("Unknown")),
        "season": season(),
        "travel_mode": mode_label(),
        "visa": visa_label(),
    }
    pre_aggregated = fact.groupBy(
        "arrival_year", "arrival_month", "arrival_mode", "visa_type"
    ).agg(
        count("*").alias("visitors"),
        count(stay_days()).alias("stays"),
        F.sum(stay_days()).alias("days"),
    )
    return (
        pre_aggregated.withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            F.sum("visitors").alias("visitors"),
            try_divide(F.sum("days"), F.sum("stays")).alias("average_stay"),
        )
        .fillna("All", list(dimensions))
    )


def country_monthly_growth(fact: DataFrame) -> DataFrame:
    """Count monthly arrivals per country, with month-over-month and year-over-year growth."""
    valid_arrivals = fact.filter(
        "immigrant_country IS NOT NULL AND arrival_date IS NOT NULL"
    )
    month_window = Window.partitionBy("immigrant_country").orderBy("month")
    ytd_window = Window.partitionBy("immigrant_country", year("month_start")).orderBy(
        "month"
    )
    return (
        count_by(
            valid_arrivals,
            "immigrant_country",
            trunc("arrival_date", "month").alias("month_start"),
        )
        .withColumn("month", month_index("month_start"))
        .withColumns(
            {
                "previous_month": F.sum("visitors").over(
                    month_window.rangeBetween(-1, -1)
                ),
                "year_before": F.sum("visitors").over(
                    month_window.rangeBetween(-12, -12)
                ),
                "year_to_date": F.sum("visitors").over(ytd_window),
            }
        )
        .selectExpr(
            "immigrant_country",
            "month_start",
            "visitors",
            "nvl(previous_month, 0) AS previous_month",
            "nvl(year_before, 0) AS year_before",
            "visitors / previous_month - 1 AS month_growth",
            "visitors / year_before - 1 AS year_growth",
            "year_to_date",
        )
    )


def top_origins_per_state(
    fact: DataFrame, state_codes: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` countries of residence per state and travel purpose, including ties.

    Only states in `state_codes` are included.
    """
    group_cols = ["destination_state", "visa"]
    valid_states = state_codes.selectExpr("state_code AS destination_state")
    valid_arrivals = fact.filter("immigrant_country IS NOT NULL").withColumn(
        "visa", visa_label()
    )
    return (
        count_by(valid_arrivals, *group_cols, "immigrant_country")
        .join(valid_states.distinct(), "destination_state")
        .withColumns(
            {
                "origin_rank": rank_by("visitors", *group_cols),
                "share": share_of("visitors", *group_cols),
            }
        )
        .filter(col("origin_rank") <= top_n)
    )


def visitor_age_profile(fact: DataFrame) -> DataFrame:
    """Compute age statistics, female share and missing visa post counts per visa class and country.

    Ages outside 0 to 120 are ignored. The exact median is computed from an age histogram, which
    avoids collecting all of a group's records in one task.
    """
    group_cols = ["visa_classification", "immigrant_country"]
    age_counts = fact.groupBy(
        *group_cols, expr("IF(age BETWEEN 0 AND 120, age, NULL) AS age")
    ).agg(
        count("*").alias("records"),
        expr("count_if(gender = 'F') AS women"),
        expr("count_if(gender = 'M') AS men"),
        expr("count_if(visa_issued_at IS NULL) AS no_post"),
    )
    return age_counts.groupBy(group_cols).agg(
        F.sum("records").alias("visitors"),
        expr("sum(IF(age < 18, records, 0)) AS minors"),
        expr("sum(IF(age >= 65, records, 0)) AS seniors"),
        expr(
            "sum(age * records) / sum(records) FILTER (WHERE age IS NOT NULL) AS mean_age"
        ),
        expr("percentile(age, 0.5, records) AS median_age"),
        expr("try_divide(sum(women), sum(women + men)) AS female_share"),
        F.sum("no_post").alias("no_post"),
    )


def frequent_routes(
    fact: DataFrame, min_share: float = 0.001, counters: int = 1 << 15
) -> DataFrame:
    """Find (origin, port, destination) routes with a relative frequency of at least `min_share`.

    The first pass counts records in `counters` hash buckets. A frequent route's bucket must also
    meet the threshold, and at most 1 / `min_share` buckets can. The second pass counts only the
    routes in those buckets, giving an exact result without materializing or shuffling the long
    tail.
    """
    routes = fact.select(ROUTE_KEY).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ROUTE_KEY)
    )
    routes = routes.withColumn("counter", pmod(xxhash64(*ROUTE_KEY), lit(counters)))
    frequent_buckets = (
        count_by(routes, "counter")
        .withColumn(
            "threshold", F.sum("visitors").over(Window.partitionBy()) * min_share
        )
        .filter("visitors >= threshold")
        .collect()
    )
    if not frequent_buckets:
        return count_by(routes.filter("false"), *ROUTE_KEY)
    bucket_ids = ", ".join(str(row.counter) for row in frequent_buckets)
    candidates = routes.filter(f"counter IN ({bucket_ids})")
    return count_by(candidates, *ROUTE_KEY).filter(
        col("visitors") >= frequent_buckets[0].threshold
    )
