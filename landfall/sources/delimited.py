"""Read delimited sources, each with its own separator, quoting and header."""

import csv
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from landfall import files
from landfall.schemas import RAW_SCHEMAS, build_string_schema


@dataclass(frozen=True)
class DelimitedLayout:
    """The file layout of a delimited raw table.

    `titles` maps column names to source headers where the two differ. `grows` marks a source that
    can become large; it is read in single-line mode so that Spark can split a file across tasks.
    The small code lists are read in multiline mode, where quoted values may span lines.
    """

    table: str
    separator: str = ","
    quote: str = '"'
    titles: dict[str, str] = field(default_factory=dict)
    grows: bool = False

    @property
    def columns(self) -> list[str]:
        return RAW_SCHEMAS[self.table].names

    @property
    def headers(self) -> list[str]:
        return [self.titles.get(name, name) for name in self.columns]

    @property
    def options(self) -> dict[str, str]:
        """Spark CSV options. Quotes are escaped by doubling; backslashes are literal."""
        return {"sep": self.separator, "quote": self.quote, "escape": self.quote}


LAYOUTS = {
    layout.table: layout
    for layout in (
        DelimitedLayout("airline_codes"),
        DelimitedLayout("airport_codes"),
        DelimitedLayout(
            "country_codes", "|", "'", titles={"code": "Code", "country": "Country"}
        ),
        DelimitedLayout("state_codes", "=", "'"),
        DelimitedLayout("state_gdp", titles={"gdp": "GDP", "region_name": "Region"}),
        DelimitedLayout(
            "city_temperatures",
            grows=True,
            titles={
                "average_temperature": "AverageTemperature",
                "average_temperature_uncertainty": "AverageTemperatureUncertainty",
                "city": "City",
                "country": "Country",
                "latitude": "Latitude",
                "longitude": "Longitude",
            },
        ),
        DelimitedLayout(
            "city_demographics",
            ";",
            grows=True,
            titles={
                name: name.replace("_", " ").title()
                for name in RAW_SCHEMAS["city_demographics"].names
            },
        ),
    )
}

# Columns that no job requires. They are filled with null if a version of a source omits them.
OPTIONAL_COLUMNS = frozenset(
    {
        "ident",
        "elevation_ft",
        "id",
        "percent_of_nation",
        "average_temperature_uncertainty",
        "median_age",
        "male_population",
        "female_population",
        "foreign_born",
        "resident_group",
        "group_count",
    }
)


def read_delimited(
    spark: SparkSession, path: str, layout: DelimitedLayout
) -> DataFrame:
    """Read the layout's columns as strings from a file or a directory of files sharing a header.

    Columns are matched by header name, ignoring case and order, because publishers add and reorder
    columns between releases. Values are not trimmed, and empty fields become null.
    """
    headers = _read_header(spark, path, layout)
    raw_df = spark.read.schema(build_string_schema(*headers)).csv(
        path,
        header=True,
        enforceSchema=False,
        multiLine=not layout.grows,
        **layout.options,
    )
    header_lookup = {header.lower(): header for header in headers}
    select_exprs = []
    for name, header in zip(layout.columns, layout.headers):
        source_col = header_lookup.get(header.lower(), header_lookup.get(name))
        if source_col is None and name not in OPTIONAL_COLUMNS:
            raise ValueError(
                f"{path} has no column {header!r}; its header is {headers}"
            )
        select_exprs.append(
            f"`{source_col}` AS {name}"
            if source_col
            else f"CAST(NULL AS string) AS {name}"
        )
    return raw_df.selectExpr(*select_exprs)


def _read_header(spark: SparkSession, path: str, layout: DelimitedLayout) -> list[str]:
    line = files.read_first_line(spark, path)
    if not line:
        return layout.headers
    line = line.removeprefix("\N{BYTE ORDER MARK}")
    return next(csv.reader([line], delimiter=layout.separator, quotechar=layout.quote))
