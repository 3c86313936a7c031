"""Parse and clean the dimensions' code lists, mostly from the agency's label file.

The label file is a sequence of sections. A line that starts with '/*' is a heading, and the
entries below it have the format `code = 'label'`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    floor,
    get,
    isnull,
    last,
    lit,
    max_by,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    translate,
    trim,
    when,
)

from landfall.functions.text import as_int, is_not_blank, split_part

# Heading prefixes of the sections that the warehouse uses.
COUNTRY_HEADING = "/* I94CIT"
PORT_HEADING = "/* I94PORT"
STATE_HEADING = "/* I94ADDR"

# Prefixes of placeholder port names, after removing spaces.
PLACEHOLDER_NAMES = ("NOTREPORTED", "NoPORTCode", "UNAVAILABLE")

# Characters that start a remark after a two-letter state, as in 'AR (BPS)' or 'CO #ARPT'.
REMARK_PREFIXES = ("(", "#", " ")


def filter_airlines_with_iata_code(airline_codes: DataFrame) -> DataFrame:
    """Keep airlines with an IATA code, the only ones that arrival records can reference."""
    return airline_codes.filter(is_not_blank("iata_code"))


def with_headings(label_lines: DataFrame, lines_per_block: int = 65536) -> DataFrame:
    """Add `heading`: the nearest heading at or before each line, by line number.

    Headings are forward-filled within blocks of lines, and across blocks using one row per block,
    which avoids shuffling all lines into a single partition.
    """
    lines = label_lines.withColumns(
        {
            "block": floor(col("line_no") / lines_per_block),
            "heading": when(col("line_text").startswith("/*"), col("line_text")),
        }
    )
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    inherited_headings = (
        lines.groupBy("block")
        .agg(
            expr(
                "max_by(heading, line_no) FILTER (WHERE heading IS NOT NULL) AS closing"
            )
        )
        .select(
            "block",
            last("closing", ignorenulls=True).over(preceding_blocks).alias("opening"),
        )
    )
    filled_heading = last("heading", ignorenulls=True).over(
        Window.partitionBy("block").orderBy("line_no")
    )
    return (
        lines.withColumn("heading", filled_heading)
        .join(inherited_headings, "block")
        .select("line_no", "line_text", coalesce("heading", "opening").alias("heading"))
    )


def _clean_entry_part(part: Column) -> Column:
    """Strip padding, a trailing semicolon and enclosing quotes from a code or label."""
    return regexp_replace(btrim(part, lit(" \t;")), r"(?s)\A'(.*)'\z", "$1")


def parse_label_entries(label_lines: DataFrame) -> DataFrame:
    """Parse the entries of all sections into line_no, heading, code and label."""
    text = col("line_text")
    parts = split(text, "=", 2)
    return (
        with_headings(label_lines)
        .filter(text.contains("=") & ~text.startswith("/*"))
        .select(
            "line_no",
            "heading",
            _clean_entry_part(get(parts, 0)).alias("code"),
            _clean_entry_part(get(parts, 1)).alias("label"),
        )
    )


def parse_code_lists(label_lines: DataFrame) -> DataFrame:
    """Parse countries and states into line_no, list_name, code and label, keeping placeholders."""
    heading = col("heading")
    list_name = when(heading.startswith(COUNTRY_HEADING), "country").when(
        heading.startswith(STATE_HEADING), "state"
    )
    return (
        parse_label_entries(label_lines)
        .select("line_no", list_name.alias("list_name"), "code", "label")
        .filter("list_name IS NOT NULL")
    )


def parse_port_labels(label_lines: DataFrame) -> DataFrame:
    """Parse the port section into city_code, city_name and state, dropping placeholder names.

    Labels have the format 'CITY, STATE'. Any remark after the two-letter state code is removed.
    """
    state = nullif(trim(split_part("label", ",", 1)), lit(""))
    has_remark = substring(state, 3, 1).isin(*REMARK_PREFIXES)
    is_placeholder = translate("city_name", " ", "").rlike(
        f"^(?:{'|'.join(PLACEHOLDER_NAMES)})"
    )
    return (
        parse_label_entries(label_lines)
        .filter(col("heading").startswith(PORT_HEADING))
        .select(
            trim("code").alias("city_code"),
            trim(split_part("label", ",", 0)).alias("city_name"),
            when(has_remark, substring(state, 1, 2)).otherwise(state).alias("state"),
        )
        .filter(~is_placeholder)
    )


def parse_port_mergers(label_lines: DataFrame) -> DataFrame:
    """Map each port code labelled 'Merged into (X)' to `successor` X, using its last such line."""
    successor_pattern = r"Merged into \(([^)]*)\)"
    code_pattern = r"\A[^']*'([^']*)'"
    text = col("line_text")
    return (
        label_lines.filter(text.rlike(successor_pattern) & text.rlike(code_pattern))
        .groupBy(trim(regexp_extract(text, code_pattern, 1)).alias("code"))
        .agg(
            max_by(regexp_extract(text, successor_pattern, 1), "line_no").alias(
                "successor"
            )
        )
    )


def parse_revised_countries(label_lines: DataFrame) -> DataFrame:
    """Parse the country section, keeping the last name listed for each integer code."""
    return (
        parse_label_entries(label_lines)
        .filter(col("heading").startswith(COUNTRY_HEADING))
        .groupBy(as_int("code").alias("code"))
        .agg(max_by(trim("label"), "line_no").alias("country"))
        .filter("code IS NOT NULL")
    )


def deduplicate_countries(country: DataFrame) -> DataFrame:
    """Return one row per non-null country code, keeping the trimmed name that sorts first."""
    return (
        country.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(F.min(trim("country")).alias("country"))
    )


def merge_countries(existing_df: DataFrame, revised_df: DataFrame) -> DataFrame:
    """Upsert the revised countries, adding each code's `previous_country` and merge `outcome`.

    Codes missing from the revision are retained because historical records still reference them.
    """
    previous_df = existing_df.selectExpr(
        "code", "country AS previous_country", "true AS was_stored"
    )
    outcome = (
        when(isnull("was_stored"), "inserted")
        .when(isnull("country"), "retained")
        .when(col("country") == col("previous_country"), "unchanged")
        .otherwise("updated")
    )
    return previous_df.join(revised_df, "code", "full").select(
        "code",
        coalesce("country", "previous_country").alias("country"),
        "previous_country",
        outcome.alias("outcome"),
    )
