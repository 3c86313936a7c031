"""Stored summaries, so that a dashboard never has to read the fact."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from landfall.functions.codes import BUSINESS, STUDENT, visa_label
from landfall.functions.dates import season, stay_days
from landfall.operators.fact import shape_fact
from landfall.operators.lookups import sum_totals
from landfall.plans.loads import noted_files
from landfall.session import interim_tables, map_concurrently
from landfall.sinks.tables import Load
from landfall.sources.raw import RawTables
from landfall.star import SUMMARY_TABLES, Warehouse

log = logging.getLogger(__name__)

PORT_DAY_KEY = ["arrival_date", "arrival_port"]

# Each sketch has 2 ** 14 registers: at most about 8 KB, for a standard error below 1 %.
SKETCH_PRECISION = 14

# The state of a named batch, which never changes. That of a monthly file is its fingerprint.
_ADDED = "added"


def _get_summary_definitions() -> dict[str, tuple[Column, int | None]]:
    """Per summary: what labels its rows, and the purpose of travel it is limited to, if any."""
    return {
        "ports": (col("arrival_port"), None),
        "airlines": (col("airline"), None),
        "visas": (visa_label(), None),
        "seasons": (season(), None),
        "business_states": (col("destination_state"), BUSINESS),
        "student_states": (col("destination_state"), STUDENT),
        "student_genders": (col("gender"), STUDENT),
        "student_countries": (
            expr("string(try_cast(immigrant_country AS bigint))"),
            STUDENT,
        ),
    }


def summarize(fact: DataFrame) -> DataFrame:
    """All eight summaries from one scan: summary, label, visitors and average_stay."""
    summaries = _get_summary_definitions()
    applies = " AND ".join(
        f"(summary <> '{name}' OR visa_type = {visa})"
        for name, (_, visa) in summaries.items()
        if visa is not None
    )
    labelled = [label.alias(name) for name, (label, _) in summaries.items()]
    return (
        fact.select("visa_type", stay_days().alias("stay"), *labelled)
        .unpivot(["visa_type", "stay"], list(summaries), "summary", "label")
        .filter(applies)
        .groupBy("summary", "label")
        .agg(count("*").alias("visitors"), avg("stay").alias("average_stay"))
    )


def publish_summaries(warehouse: Warehouse, fact: DataFrame) -> None:
    """Replace the eight tables `dashboard_<summary>`, also those without rows, from one scan.

    None is replaced until all eight are written, so a job that fails leaves the previous ones.
    """
    tables = {name: warehouse.table(table) for name, table in SUMMARY_TABLES.items()}

    def stage(name: str) -> Load:
        return tables[name].stage(rows.filter(col("summary") == name).drop("summary"))

    with interim_tables(warehouse.spark) as keep:
        rows = keep(summarize(fact))
        loads = list(
            map_concurrently(warehouse.spark, stage, tables, at_once=len(tables))
        )
    for table, load in zip(tables.values(), loads):
        table.replace(load)


def read_summaries(warehouse: Warehouse) -> DataFrame:
    """The rows of all eight published summaries, each with the name of its `summary`."""
    named = (
        warehouse[table].select(lit(name).alias("summary"), "*")
        for name, table in SUMMARY_TABLES.items()
    )
    return reduce(DataFrame.union, named)


def daily_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Totals per arrival date, port and further keys. They are all sums, so they can be added."""
    stay = stay_days()
    return fact.groupBy(*PORT_DAY_KEY, *keys).agg(
        count("*").alias("visitors"),
        count_if(col("visa_type") == STUDENT).alias("students"),
        count(stay).alias("departed"),
        coalesce(F.sum(stay), lit(0)).alias("stay_days"),
    )


def add_batch(warehouse: Warehouse, name: str, records: DataFrame) -> bool:
    """Add a finished batch of records to `daily_totals`, unless one of that name is in it already.

    A late record simply adds to its old arrival date. This is for records that come in batches,
    such as a day's filings, instead of in the monthly files that the two refreshes take. A summary
    that has been fed in one of these ways refuses the other.
    """
    rows = shape_fact(records).withColumn("batch", lit(name))
    return bool(_merge_batches(warehouse, {name: _ADDED}, lambda due: rows))


def refresh_from_files(raw: RawTables, warehouse: Warehouse) -> list[str]:
    """Bring `daily_totals` up to date with the delivered files; return the months that were read.

    Only new and changed files are opened, and a changed one replaces what it had added before. What
    counts is that a record has been delivered, however old or absent its day of filing is.
    """

    def rows_of(months: list[str]) -> DataFrame:
        records = raw.months(map(date.fromisoformat, months))
        return _with_file_month_batch(shape_fact(records, keep=["file_month"]))

    states = {str(month): raw.fingerprint(month) for month in raw.delivered()}
    return _merge_batches(warehouse, states, rows_of)


def refresh_from_fact(warehouse: Warehouse) -> list[str]:
    """Bring `daily_totals` up to date with the stored fact; return the months that were counted.

    Only the months are counted whose data files have changed, whichever job has changed them.
    """
    fact = warehouse.table("fact")
    content = fact.content()

    def rows_of(months: list[str]) -> DataFrame:
        return _with_file_month_batch(fact.read(content.within("file_month", months)))

    # A month that is noted but has no files any more must take its totals back.
    paths = dict.fromkeys(noted_files(fact.version()), []) | content.by("file_month")
    states = {
        month: sha256("".join(own).encode()).hexdigest() for month, own in paths.items()
    }
    return _merge_batches(warehouse, states, rows_of)


def _with_file_month_batch(fact: DataFrame) -> DataFrame:
    return fact.withColumn("batch", col("file_month").cast("string"))


def _merge_batches(
    warehouse: Warehouse,
    states: Mapping[str, str],
    rows_of: Callable[[list[str]], DataFrame],
) -> list[str]:
    """Count the batches whose state is not the one on record, and return their names.

    `batch_totals` keeps each batch's own totals, published in one step with its state, so that no
    restart adds a batch twice. `daily_totals` is their sum, which takes no record to work out.
    """
    ledger = warehouse.table("batch_totals")
    summary = warehouse.table("daily_totals")
    merged = ledger.version().notes
    if len({state == _ADDED for state in (*merged.values(), *states.values())}) > 1:
        raise ValueError("Named batches beside monthly files would count records twice")
    due = sorted(name for name, state in states.items() if merged.get(name) != state)
    if due or not ledger.exists():
        totals = daily_totals(rows_of(due), "batch").hint("rebalance", "batch")
        ledger.replace_partitions(
            "batch", due, totals, {name: states[name] for name in due}
        )
    log.info(
        "Merged %d of %d batches; the others had been merged before",
        len(due),
        len(states),
    )

    current = ledger.version().number
    if summary.version().notes.get("batch_totals", 0) != current:
        summed = sum_totals(ledger.read().drop("batch"), PORT_DAY_KEY)
        summary.replace(summed, {"batch_totals": current})
    return due


def store_admission_sketches(warehouse: Warehouse, fact_rows: DataFrame) -> None:
    """Add a HyperLogLog sketch of the admission numbers per port and source file.

    Sketches combine like sets, so storing a file a second time changes no estimate.
    """
    sketch = hll_sketch_agg(xxhash64("immigration_id"), SKETCH_PRECISION)
    warehouse.table("admission_sketches").append(
        fact_rows.filter("immigration_id IS NOT NULL AND arrival_port IS NOT NULL")
        .groupBy("arrival_port", "file_month")
        .agg(sketch.alias("sketch"))
    )


def estimate_admissions(warehouse: Warehouse) -> DataFrame:
    """Distinct admissions per port and file, per port and overall, from the stored sketches."""
    sketches = warehouse["admission_sketches"]
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("admissions")
    by_port = sketches.groupingSets(
        [["arrival_port", "file_month"], ["arrival_port"]], "arrival_port", "file_month"
    ).agg(expr("IF(grouping(file_month) = 1, 'port', 'port_file') AS grain"), estimate)
    overall = sketches.select(lit("all").alias("grain"), estimate)
    return by_port.unionByName(overall, allowMissingColumns=True).select(
        "grain", "arrival_port", "file_month", "admissions"
    )
