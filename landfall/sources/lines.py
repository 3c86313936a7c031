"""Read text files as numbered lines and parse delivered lines into typed rows.

Deliveries are stored as lines so that every parsed row can be traced to its source file and line.
The parsers flag an invalid line or document as `malformed` instead of failing.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    row_number,
    size,
    substring_index,
)
from pyspark.sql.types import ArrayType

from landfall import files
from landfall.functions.text import as_date, as_int, as_number, is_not_blank
from landfall.schemas import RAW_SCHEMAS
from landfall.sources.delimited import LAYOUTS

# Maps each delimited feed in a delivery to the raw table whose layout it uses.
DELIMITED_FEEDS = {
    "temperatures": "city_temperatures",
    "demographics": "city_demographics",
    "countries": "country_codes",
    "states": "state_codes",
}
JSON_FEED = "cities"


def read_numbered_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files into file_path, line_no (1-based per file) and line_text columns.

    Large files are split across tasks. A line's number is its position in its file block plus the
    line count of the preceding blocks, which avoids sending a whole file through a single task.
    """
    lines_df = spark.read.text(list(paths)).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    block_keys = ["file_path", "file_block_start"]
    running_count = F.sum("count").over(
        Window.partitionBy("file_path").orderBy(block_keys[1])
    )
    offsets_df = (
        lines_df.groupBy(block_keys)
        .count()
        .withColumn("before", running_count - col("count"))
    )
    block_line_no = row_number().over(Window.partitionBy(block_keys).orderBy("place"))
    return (
        lines_df.withColumn("in_block", block_line_no)
        .join(offsets_df, block_keys)
        .selectExpr("file_path", "before + in_block AS line_no", "line_text")
    )


def read_delivery(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Read the `delivered_lines` table from a directory with one subdirectory per feed."""
    feeds = files.list_subfolders(spark, delivery_dir)
    lines_df = read_numbered_lines(
        spark,
        *(files.join(delivery_dir, feed) for feed in feeds if feed in DELIMITED_FEEDS),
    )
    if JSON_FEED in feeds:
        documents_df = spark.read.text(
            files.join(delivery_dir, JSON_FEED), wholetext=True
        )
        lines_df = lines_df.union(
            documents_df.selectExpr("_metadata.file_path", "1L", "value")
        )
    # Spark returns paths as URIs. Escape plus signs, which form decoding would turn into spaces.
    file_name = expr(
        "url_decode(replace(substring_index(file_path, '/', -2), '+', '%2B'))"
    )
    return lines_df.select(
        file_name.alias("file_name"),
        "line_no",
        substring_index(file_name, "/", 1).alias("feed"),
        "line_text",
    )


def _parse_fields(lines_df: DataFrame, feed: str) -> DataFrame:
    """Split a feed's data lines into string fields, flagging wrong field counts as malformed.

    The same rule applies regardless of line length. A field is quoted if it starts with a quote and
    its closing quote is followed only by spaces; embedded quotes are escaped by doubling. Any other
    field extends to the next separator, and its quotes are literal.
    """
    layout = LAYOUTS[DELIMITED_FEEDS[feed]]
    separator, quote = layout.separator, layout.quote
    quoted_pattern = f"{quote}((?:[^{quote}]++|{quote}{quote})*+){quote} *"
    field_pattern = f"(?:{quoted_pattern}|([^{separator}]*+))[{separator}]"
    terminated_line = concat("line_text", lit(separator))

    def extract_field(index: int) -> Column:
        unescaped = replace(get("inside_quotes", index), lit(quote * 2), lit(quote))
        return nullif(concat(unescaped, get("bare", index)), lit(""))

    return (
        lines_df.filter(
            (lines_df.feed == feed) & (lines_df.line_no > 1) & is_not_blank("line_text")
        )
        .withColumn(
            "inside_quotes", regexp_extract_all(terminated_line, lit(field_pattern), 1)
        )
        .withColumn("bare", regexp_extract_all(terminated_line, lit(field_pattern), 2))
        .select(
            "file_name",
            "line_no",
            *(
                extract_field(index).alias(name)
                for index, name in enumerate(layout.columns)
            ),
            (size("bare") != len(layout.columns)).alias("malformed"),
        )
    )


def parse_temperatures(lines_df: DataFrame) -> DataFrame:
    """Parse readings from the comma-separated temperature files. Invalid values become null."""
    return _parse_fields(lines_df, "temperatures").select(
        "file_name",
        "line_no",
        as_date("dt").alias("dt"),
        as_number("average_temperature", "float").alias("temperature"),
        as_number("average_temperature_uncertainty", "float").alias("uncertainty"),
        "city",
        "country",
        "latitude",
        "longitude",
        "malformed",
    )


def parse_demographics(lines_df: DataFrame) -> DataFrame:
    """Parse the columns the warehouse needs from the semicolon-separated demographics files."""
    return _parse_fields(lines_df, "demographics").select(
        "file_name",
        "line_no",
        "city",
        col("state_code").alias("state"),
        as_number("total_population").alias("total_population"),
        "malformed",
    )


def parse_countries(lines_df: DataFrame) -> DataFrame:
    """Parse the pipe-separated country lists. Unparseable codes become null."""
    return _parse_fields(lines_df, "countries").select(
        "file_name", "line_no", as_int("code").alias("code"), "country", "malformed"
    )


def parse_states(lines_df: DataFrame) -> DataFrame:
    """Parse the state lists, whose fields are separated by an equals sign."""
    return _parse_fields(lines_df, "states")


def parse_port_lists(lines_df: DataFrame) -> DataFrame:
    """Explode JSON arrays into one row per port; an invalid document yields one malformed row."""
    # The parser stops after the first JSON value. Wrapping the document in an outer array with a
    # sentinel element forces it to continue, so text after the closing bracket is detected.
    wrapped_json = from_json(
        concat(lit("["), "line_text", lit(",null]")),
        ArrayType(ArrayType(RAW_SCHEMAS["city_codes"])),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return (
        lines_df.filter(lines_df.feed == JSON_FEED)
        .select("file_name", wrapped_json.alias("parsed"))
        .selectExpr("file_name", "IF(size(parsed) = 2, get(parsed, 0), NULL) AS ports")
        .selectExpr(
            "file_name", "inline_outer(ports)", "ports IS NULL AS malformed", "ports"
        )
        .filter("malformed OR size(ports) > 0")
        .drop("ports")
    )
