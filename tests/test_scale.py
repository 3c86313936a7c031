"""Query plan checks for problems that would otherwise only appear on large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from landfall.cli import get_named_queries
from landfall.session import session_settings

READ_ONLY_QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if query.__module__.split(".")[1] in ("reports", "audits", "models")
}

# Disable broadcast joins to get the plan Spark would use for large lookup tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


def get_operators_above_scans(plan: str, table: str) -> list[list[str]]:
    """Return the downstream operators of each scan of `table` in a plan string, from scan to root."""
    paths, ancestors = [], []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        ancestors = [ancestor for ancestor in ancestors if ancestor[0] < depth]
        if operator.startswith("FileScan") and f"/{table}.parquet" in operator:
            paths.append(
                [ancestor_operator for _, ancestor_operator in reversed(ancestors)]
            )
        ancestors.append((depth, operator))
    return paths


def has_unsalted_record_shuffle(plan: str) -> bool:
    """Return whether arrival records reach an unsalted shuffle before any aggregate or group limit."""
    for operators in get_operators_above_scans(plan, "arrival_records"):
        first_match = next(
            filter(re.compile(r"\w*(Exchange|Aggregate|GroupLimit)").match, operators),
            "",
        )
        if first_match.startswith("Exchange") and "salt#" not in first_match:
            return True
    return False


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detects_unsalted_shuffle_in_join_of_unaggregated_records(spark, small):
    records_df = spark.read.parquet(f"{small}/arrival_records.parquet")
    with session_settings(spark, NO_BROADCAST_CONF | FULL_PATHS_CONF):
        joined_df = (
            records_df.join(records_df.groupBy("i94port").count(), "i94port")
            .groupBy()
            .count()
        )
        assert has_unsalted_record_shuffle(get_executed_plan(joined_df))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_records_are_reduced_or_salted_before_any_shuffle(
    spark, small, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(self, path):
        """Capture the plan of each intermediate result that a query writes to scratch space."""
        plans.append(get_executed_plan(self._df))
        original_write(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with session_settings(spark, NO_BROADCAST_CONF | FULL_PATHS_CONF):
        plans.append(get_executed_plan(READ_ONLY_QUERIES[name](spark, small)))

    for plan in plans:
        assert not has_unsalted_record_shuffle(plan)
        assert not re.search("Cartesian|NestedLoop|Broadcast", plan)
