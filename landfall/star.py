"""The star schema, either materialized in a warehouse or derived from raw tables on demand."""

from collections.abc import Mapping
from functools import cached_property, partial
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession

from landfall import files
from landfall.operators import dimensions
from landfall.operators.fact import RECORD_KEY, get_current_admissions, shape_fact
from landfall.schemas import ARRIVAL_RECORDS_SCHEMA
from landfall.session import create_literal_df, make_scratch_path
from landfall.sinks.tables import StoredTable
from landfall.sources.raw import RawTables

# Dimension tables in build order.
DIMENSIONS = ("airlines", "country", "state", "city", "airports")
STAR_TABLES = (*DIMENSIONS, "fact")

# Dashboard summaries, each stored in a `dashboard_<summary>` table.
SUMMARIES = (
    "ports",
    "airlines",
    "visas",
    "seasons",
    "business_states",
    "student_states",
    "student_genders",
    "student_countries",
)
SUMMARY_TABLES = {summary: f"dashboard_{summary}" for summary in SUMMARIES}

# Additional tables exposed to analysts.
ADDITIONAL_VIEWS = (
    "ports",
    "admissions",
    "arrivals_enriched",
    "daily_totals",
    "fact_by_month",
    "quarantine",
    "unnumbered_records",
    *SUMMARY_TABLES.values(),
)

# The raw source tables for each star schema table.
RAW_SOURCES = {
    "airlines": ["airline_codes"],
    "country": ["country_codes"],
    "state": ["state_codes", "state_gdp"],
    "city": ["city_codes", "city_temperatures", "city_demographics"],
    "airports": ["airport_codes"],
    "ports": ["city_codes"],
    "fact": ["arrival_records"],
}

# Partition columns for the large warehouse tables. Within each year, the fact table has one
# partition per source file, so that a single file's rows can be overwritten.
PARTITION_COLUMNS = {
    "fact": ("arrival_year", "file_month"),
    "fact_by_month": ("arrival_year", "arrival_month"),
    "admissions": ("arrival_year", "file_month"),
    "quarantine": ("file_month",),
    "batch_totals": ("batch",),
    "counted_records": ("file_month",),
    "live_port_days": ("arrival_month",),
}

# Internal tables that only support others, stored in a separate directory the quality gate skips.
SUPPORTING_TABLES = ("ports", "batch_totals", "counted_records", "admission_history")

# Tables that may legitimately be empty: exception tables and summaries of small traveller segments.
ALLOW_EMPTY_TABLES = (
    "quarantine",
    "unnumbered_records",
    "live_late_records",
    *(
        SUMMARY_TABLES[name]
        for name in SUMMARIES
        if name.startswith(("business", "student"))
    ),
)


class StaleTableError(LookupError):
    """Raised when a table derived from the monthly files lags behind the fact table."""


class DerivedStar:
    """Compute star schema tables from raw tables on access, e.g. `star["city"]`.

    `state_aliases` and `population_once` are forwarded to the state and city dimensions.
    """

    def __init__(
        self,
        raw: RawTables,
        state_aliases: Mapping[str, str] | None = None,
        population_once: bool = False,
    ):
        self.raw = raw
        self.state_aliases = state_aliases
        self.population_once = population_once

    def __getitem__(self, name: str) -> DataFrame:
        source_dfs = [self.raw[table] for table in RAW_SOURCES[name]]
        build_table = {
            "airlines": dimensions.airlines,
            "country": dimensions.country,
            "state": partial(dimensions.state, aliases=self.state_aliases),
            "city": partial(dimensions.city, population_once=self.population_once),
            "airports": dimensions.airports,
            "ports": dimensions.ports,
            "fact": partial(shape_fact, keep=RECORD_KEY),
        }[name]
        return build_table(*source_dfs)

    @cached_property
    def ports(self) -> DataFrame:
        """Port code, city and state from the source port list."""
        return self["ports"]

    @property
    def admissions(self) -> DataFrame:
        """The fact table deduplicated to the current row per admission number."""
        return get_current_admissions(self["fact"])


class Warehouse:
    """A directory of stored tables. Read with `warehouse["city"]`; write via `table("city")`."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        """Open the warehouse at `folder`, defaulting to a new session scratch directory."""
        self.spark = spark
        self.folder = str(folder or make_scratch_path(spark, "warehouse"))

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, whether or not it has been written yet."""
        subdir = f"_supporting/{name}" if name in SUPPORTING_TABLES else name
        return StoredTable(
            self.spark, files.join(self.folder, subdir), PARTITION_COLUMNS.get(name, ())
        )

    def fact_so_far(self) -> DataFrame:
        """Return the fact table, or an empty DataFrame if nothing has been loaded yet."""
        if self.table("fact").exists():
            return self["fact"]
        return shape_fact(
            create_literal_df(self.spark, [], ARRIVAL_RECORDS_SCHEMA),
            keep=["file_month"],
        )

    @property
    def ports(self) -> DataFrame:
        """Port code, city and state from the source port list, as of the last `city` build."""
        return self["ports"]

    @property
    def admissions(self) -> DataFrame:
        """The fact table deduplicated to the current row per admission number.

        Raises `StaleTableError` unless the loaded version of every source file has been merged.
        """
        fact_table = self.table("fact")
        merged_fingerprints = self.table("admissions").version().notes
        load_metadata = fact_table.version().notes

        def is_merged(month: str) -> bool:
            fingerprints = {
                merged_fingerprints.get(month),
                load_metadata.get(month, {}).get("fingerprint"),
            }
            return month in merged_fingerprints and len(fingerprints - {None}) < 2

        stale_months = sorted(
            filterfalse(is_merged, fact_table.content().values("file_month"))
        )
        if stale_months:
            raise StaleTableError(
                f"admissions lacks the files of {', '.join(stale_months)}; run `merge`"
            )
        return self["admissions"]

    def unused_folders(self) -> list[str]:
        """List the directories of superseded files and abandoned loads across all tables."""
        tables = [*files.list_subfolders(self.spark, self.folder), *SUPPORTING_TABLES]
        return [
            folder for name in tables for folder in self.table(name).unused_folders()
        ]

    def register_views(self) -> None:
        """Register the six star schema tables and any existing additional tables as temp views."""
        additional_views = [
            name for name in ADDITIONAL_VIEWS if self.table(name).exists()
        ]
        for name in (*STAR_TABLES, *additional_views):
            self[name].createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the warehouse tables, such as fact, city or country."""
        self.register_views()
        return self.spark.sql(query)


def derive_star(spark: SparkSession, source: str) -> DerivedStar:
    """Derive the star schema from a directory of raw tables."""
    return DerivedStar(RawTables(spark, source))


def open_star(spark: SparkSession, folder: str) -> DerivedStar | Warehouse:
    """Open the star schema from a directory containing a materialized warehouse or raw tables."""
    warehouse = Warehouse(spark, folder)
    return warehouse if warehouse.table("fact").exists() else derive_star(spark, folder)
