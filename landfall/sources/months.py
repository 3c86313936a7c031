"""Locate and read the monthly arrival files, named `<YYYY>/i94_<mon><yy>_sub.<extension>`."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, lit, make_date, regexp_extract

from landfall import files
from landfall.functions.dates import shift_month
from landfall.schemas import ARRIVAL_FILE_SCHEMA
from landfall.sources.sas import read_sas

# Month abbreviations used in file names, hardcoded to be independent of the system locale.
MONTH_NAMES = "jan feb mar apr may jun jul aug sep oct nov dec".split()

# Spark matches CSV columns by position, so it must validate the header against the schema.
FORMAT_OPTIONS = {"csv": {"header": "true", "enforceSchema": "false", "escape": '"'}}


def month_file_name(run_date: date) -> str:
    """The file that belongs to a run date, without its extension: '2016/i94_jan16_sub'."""
    return f"{run_date.year}/i94_{MONTH_NAMES[run_date.month - 1]}{run_date.year % 100:02d}_sub"


def extract_month_from_path(path_col: str) -> Column:
    """Extract the month from a column of monthly file paths; other paths yield null."""
    pattern = rf"/([1-9][0-9]{{3}})/i94_({'|'.join(MONTH_NAMES)})[0-9]{{2}}_sub\."
    year, month_name = (regexp_extract(path_col, pattern, group) for group in (1, 2))
    return make_date(
        year.try_cast("int"), array_position(lit(MONTH_NAMES), month_name), lit(1)
    )


def list_delivered_months(spark: SparkSession, source_dir: str) -> list[date]:
    """List the months that have a file in the directory, in chronological order."""
    months = []
    for year in files.list_subfolders(spark, source_dir, "[1-9][0-9][0-9][0-9]"):
        file_names = files.names(spark, files.join(source_dir, year))
        stems = {f"{year}/{name.split('.')[0]}" for name in file_names}
        candidates = (date(int(year), month, 1) for month in range(1, 13))
        months += [month for month in candidates if month_file_name(month) in stems]
    return months


def find_month_file(
    spark: SparkSession, source_dir: str, run_date: date, file_format: str | None = None
) -> str | None:
    """Return the run date's file path, or None. `file_format` selects among multiple matches."""
    year, stem = month_file_name(run_date).split("/")
    matches = files.names(spark, files.join(source_dir, year), f"{stem}.*")
    if f"{stem}.{file_format}" in matches:
        matches = [f"{stem}.{file_format}"]
    if len(matches) > 1:
        raise ValueError(
            f"Name the format to choose between {matches} in {files.join(source_dir, year)}"
        )
    return files.join(source_dir, year, matches[0]) if matches else None


def read_month(
    spark: SparkSession, source_dir: str, run_date: date, file_format: str | None = None
) -> DataFrame | None:
    """Read the run date's monthly file, or return None if it has not been delivered.

    `file_format` is 'sas7bdat' or the name of any Spark data source; by default it is inferred from
    the file extension.
    """
    path = find_month_file(spark, source_dir, run_date, file_format)
    if path is None:
        return None
    file_format = file_format or path.rsplit("/", 1)[1].split(".")[1]
    file_month = run_date.replace(day=1)
    if file_format == "sas7bdat":
        return read_sas(spark, {file_month: path})
    options = FORMAT_OPTIONS.get(file_format, {})
    reader = (
        spark.read.format(file_format).schema(ARRIVAL_FILE_SCHEMA).options(**options)
    )
    return reader.load(path).select(lit(file_month).alias("file_month"), "*")


def filter_by_file_month(df: DataFrame, run_date: date) -> DataFrame:
    """Filter records to the run date's file month and truncate `file_month` to its first day."""
    file_month = run_date.replace(day=1)
    in_month = (df.file_month >= file_month) & (
        df.file_month < shift_month(run_date, 1)
    )
    return df.filter(in_month).withColumn("file_month", lit(file_month))
