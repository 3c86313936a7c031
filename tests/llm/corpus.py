"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc row start end spans edited digest size origin weight verdict range rank line "
    "copies file host rule list shard level col"
).split()


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from rows, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashes(rows: DataFrame) -> DataFrame:
    """Add a literal 'extra' column for each conflicting column name not already present."""
    names = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")
        if name not in rows.columns
    ]
    return rows.select("*", *(lit("extra").alias(name) for name in names))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of `num_words` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def sort_rows(rows: Iterable[Sequence]) -> list:
    """Sort rows by their first column, nulls last."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))


def run_reference_sql(folder: str, query_name: str) -> list[tuple]:
    """Run a packaged SQL query in DuckDB against a folder of tables and return its rows."""
    sql = (files("landfall.llm") / "sql" / f"{query_name}.sql").read_text()
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql).fetchall()
