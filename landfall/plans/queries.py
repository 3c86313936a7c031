"""Write job entry points. Each takes a session and a raw data directory and returns its output.

Without a `target` directory, a job does a dry run: it writes to a new directory in the session's
scratch space and leaves the warehouse untouched. Simulations always write to scratch space. They
interrupt or rerun a job to show the resulting state on real data.
"""

from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import cleaning
from landfall.operators.fact import FACT_COLUMNS
from landfall.plans import dashboard, rewrites
from landfall.plans.corrections import merge_corrections
from landfall.plans.reconciliation import reconcile
from landfall.session import checkpoint_to_scratch, make_scratch_path
from landfall.sinks.exports import export_delimited, export_json_lines
from landfall.sources.raw import RawTables
from landfall.star import DIMENSIONS, Warehouse, derive_star

# Equivalent to counting the rows of a three-way join. Each table is pre-aggregated and the counts
# are multiplied, so neither high-volume routes nor duplicate dimension keys increase the join size.
VISITORS_BY_YEAR_ORIGIN_AND_DESTINATION = """
    WITH routes AS (
        SELECT arrival_year, immigrant_country, destination_state, count(*) AS records
        FROM fact
        GROUP BY ALL
    ),
    origins AS (SELECT code, country, count(*) AS entries FROM country GROUP BY ALL),
    destinations AS (SELECT state_code, state_name, count(*) AS entries FROM state GROUP BY ALL)
    SELECT arrival_year, country, state_name,
        sum(records * origins.entries * destinations.entries) AS visitors
    FROM routes
    JOIN origins ON origins.code = routes.immigrant_country
    JOIN destinations ON destinations.state_code = routes.destination_state
    GROUP BY ALL
"""


def clean_airlines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the airlines that have an IATA code as `airline_codes.csv`."""
    airlines = cleaning.filter_airlines_with_iata_code(
        RawTables(spark, source)["airline_codes"]
    )
    export_delimited(
        airlines, target or make_scratch_path(spark, "export"), "airline_codes"
    )
    return airlines


def clean_port_labels(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the label file's usable ports as `city_codes.jsonl`, for the city dimension."""
    target = target or make_scratch_path(spark, "export")
    ports = cleaning.parse_port_labels(RawTables(spark, source)["label_lines"])
    export_json_lines(ports, target, "city_codes")
    return RawTables(spark, target, paths={"city_codes": "city_codes.jsonl"})[
        "city_codes"
    ]


def extract_code_lists(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the label file's countries and states as `country_codes.csv` and `state_codes.csv`."""
    target = target or make_scratch_path(spark, "export")
    entries = checkpoint_to_scratch(
        cleaning.parse_code_lists(RawTables(spark, source)["label_lines"])
    )
    countries = entries.filter("list_name = 'country'").selectExpr(
        "code", "label AS country"
    )
    states = entries.filter("list_name = 'state'").selectExpr(
        "code AS state_code", "label AS state_name"
    )
    export_delimited(countries, target, "country_codes")
    export_delimited(states, target, "state_codes")
    return entries


def read_binary_month_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Convert the sas7bdat files in the `month_files` table to Parquet and return the records."""
    month_files = RawTables(spark, source)["month_files"]
    return rewrites.convert_stored_months(
        month_files, target or make_scratch_path(spark, "converted")
    )


def fact_upsert_corrections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: date = date(2017, 1, 1),
) -> DataFrame:
    """Upsert the files from `since` onwards into `admissions` and return the table.

    If the table does not exist, it is first backfilled from the earlier files.
    """
    records = RawTables(spark, source)["arrival_records"]
    warehouse = Warehouse(spark, target)
    if not warehouse.table("admissions").exists():
        merge_corrections(warehouse, records.filter(records.file_month < since))
    merge_corrections(warehouse, records.filter(records.file_month >= since))
    return warehouse["admissions"].select(FACT_COLUMNS)


def arrivals_enriched(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the denormalized reporting table of arrivals, with codes resolved to names."""
    warehouse = Warehouse(spark, target)
    rewrites.write_enriched(derive_star(spark, source), warehouse)
    return warehouse["arrivals_enriched"]


def dashboard_summaries_publish(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the eight standard dashboard summaries."""
    warehouse = Warehouse(spark, target)
    dashboard.publish_summaries(warehouse, derive_star(spark, source)["fact"])
    return dashboard.read_summaries(warehouse)


def dashboard_daily_refresh(
    spark: SparkSession, source: str, since: date = date(2017, 12, 29)
) -> DataFrame:
    """Simulate the nightly refresh of `daily_totals`, including a rerun of one batch.

    Backfills the filings before `since`, then loads two nightly batches and all remaining records.
    """
    records = RawTables(spark, source)["arrival_records"]
    warehouse = Warehouse(spark)
    filing_date = records.dtadfile
    first_day, second_day = (
        f"{day:%Y%m%d}" for day in (since, since + timedelta(days=1))
    )
    batches = [
        ("start", filing_date.isNull() | (filing_date < first_day)),
        *((day, filing_date == day) for day in (first_day, second_day, second_day)),
        ("rest", (filing_date > first_day) & (filing_date != second_day)),
    ]
    for batch_name, condition in batches:
        dashboard.add_batch(warehouse, batch_name, records.filter(condition))
    return warehouse["daily_totals"]


def approx_distinct_admissions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store a sketch per port and file, and estimate distinct admissions at three grains."""
    warehouse = Warehouse(spark, target)
    dashboard.store_admission_sketches(warehouse, derive_star(spark, source)["fact"])
    return dashboard.estimate_admissions(warehouse)
