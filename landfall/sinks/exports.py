"""Export cleaned lookup tables in the formats that the dimension jobs read.

The output path must not already exist; earlier exports are never overwritten.
"""

from pyspark.sql import DataFrame

from landfall import files
from landfall.schemas import RAW_SCHEMAS
from landfall.sources.delimited import LAYOUTS


def export_delimited(rows: DataFrame, folder: str, table: str) -> None:
    """Write a raw table as `<table>.csv`, with its source's delimiter, quoting and header."""
    layout = LAYOUTS[table]
    rows.select(layout.columns).toDF(*layout.headers).write.csv(
        files.join(folder, f"{table}.csv"),
        header=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **layout.options,
    )


def export_json_lines(rows: DataFrame, folder: str, table: str) -> None:
    """Write a raw table as `<table>.jsonl`, one object per line, so the output is splittable."""
    rows.select(RAW_SCHEMAS[table].names).write.json(
        files.join(folder, f"{table}.jsonl"), ignoreNullFields=False
    )
