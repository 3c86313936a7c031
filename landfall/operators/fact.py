"""Build the fact table: arrival records with descriptive column names and typed dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    equal_null,
    isnull,
    month,
    row_number,
    when,
    year,
)

from landfall.functions.codes import MODE_LABELS, VISA_LABELS
from landfall.functions.dates import date_from_offset

# The sixteen fact columns, in order, mapped to their source fields.
FACT_SOURCES = {
    "immigration_id": "admnum",
    "immigrant_country": "i94res",
    "arrival_date": "arrdate",
    "departure_date": "depdate",
    "arrival_port": "i94port",
    "destination_state": "i94addr",
    "arrival_mode": "i94mode",
    "visa_type": "i94visa",
    "visa_classification": "visatype",
    "age": "i94bir",
    "visa_issued_at": "visapost",
    "gender": "gender",
    "airline": "airline",
    "flightnum": "fltno",
    "arrival_month": "i94mon",
    "arrival_year": "i94yr",
}
FACT_COLUMNS = list(FACT_SOURCES)

# Identifies a record. Rows with the same key are duplicates; a greater key was filed later.
RECORD_KEY = ["file_month", "cicid"]


def shape_fact(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map arrival records to the fact schema, followed by the source fields named in `keep`.

    Nothing is filtered or cleaned. Day offsets become dates and the year is cast to an integer.
    """
    rename_exprs = [f"{source} AS {name}" for name, source in FACT_SOURCES.items()]
    return records.selectExpr(*rename_exprs, *keep).withColumns(
        {
            "arrival_date": date_from_offset("arrival_date"),
            "departure_date": date_from_offset("departure_date"),
            "arrival_year": col("arrival_year").try_cast("int"),
        }
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by `order_cols`.

    Spark applies the limit of one row per key in each task before the shuffle, so a hot key sends
    only one row per task to the window.
    """
    latest_first = Window.partitionBy(*key_cols).orderBy(*map(desc, order_cols))
    ranked_df = df.withColumn("recency", row_number().over(latest_first))
    return ranked_df.filter("recency = 1").drop("recency")


def get_current_admissions(fact: DataFrame) -> DataFrame:
    """Deduplicate by admission number, keeping the latest correction.

    `fact` must include the `RECORD_KEY` columns.
    """
    return get_latest_per_key(
        fact.filter("immigration_id IS NOT NULL"), ["immigration_id"], RECORD_KEY
    )


def get_validation_rules() -> dict[str, Column]:
    """Map each validation rule's name to a condition that is true when a raw record violates it."""
    arrival = date_from_offset("arrdate")
    departure = date_from_offset("depdate")
    in_period = equal_null("i94yr", year(arrival)) & equal_null(
        "i94mon", month(arrival)
    )
    return {
        "no_id": isnull("admnum"),
        "no_arrival": arrival.isNull(),
        "departure_before_arrival": departure < arrival,
        "wrong_period": arrival.isNotNull() & ~in_period,
        "bad_mode": isnull("i94mode") | ~col("i94mode").isin(*MODE_LABELS),
        "bad_visa": isnull("i94visa") | ~col("i94visa").isin(*VISA_LABELS),
        "bad_age": ~col("i94bir").between(0, 120),
    }


def with_rejection_reasons(records: DataFrame) -> DataFrame:
    """Add `reasons`: a comma-separated list of the rules a raw record violates, or '' if valid."""
    violations = [
        when(condition, name) for name, condition in get_validation_rules().items()
    ]
    return records.withColumn("reasons", concat_ws(",", *violations))
