"""Explicit schemas for the raw inputs. The library never infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def build_string_schema(*names: str) -> StructType:
    """Build a schema in which every column is a string, as in a delimited file."""
    return StructType([StructField(name, StringType()) for name in names])


# Schema of a monthly arrival file. The upstream statistical package stores numbers as doubles.
ARRIVAL_FILE_SCHEMA = StructType(
    [
        StructField("cicid", LongType()),  # record number; restarts in each file
        StructField("admnum", DoubleType()),  # admission number; reused by corrections
        StructField("arrdate", DoubleType()),  # days since 1960-01-01
        StructField(
            "depdate", DoubleType()
        ),  # days since 1960-01-01; null until departure
        StructField("i94yr", DoubleType()),  # arrival year as reported
        StructField("i94mon", DoubleType()),  # arrival month as reported
        StructField("dtadfile", StringType()),  # filing date, YYYYMMDD
        StructField("i94res", DoubleType()),  # country of residence
        StructField("i94cit", DoubleType()),  # country of citizenship
        StructField("i94port", StringType()),  # port of entry
        StructField("i94addr", StringType()),  # destination state
        StructField("i94mode", DoubleType()),  # travel mode
        StructField("i94visa", DoubleType()),  # travel purpose
        StructField("visatype", StringType()),  # visa class
        StructField("visapost", StringType()),  # post that issued the visa
        StructField("i94bir", DoubleType()),  # age
        StructField("gender", StringType()),
        StructField("airline", StringType()),
        StructField("fltno", StringType()),  # flight number
        StructField("occup", StringType()),  # occupation
    ]
)

# Records combined across files; `file_month` is the first day of the source file's month.
ARRIVAL_RECORDS_SCHEMA = StructType(
    [StructField("file_month", DateType()), *ARRIVAL_FILE_SCHEMA.fields]
)

RAW_SCHEMAS = {
    "arrival_records": ARRIVAL_RECORDS_SCHEMA,
    "airline_codes": build_string_schema(
        "iata_code", "icao_code", "airline", "call_sign", "country_region"
    ),
    "airport_codes": build_string_schema(
        "ident",
        "type",
        "name",
        "elevation_ft",
        "iso_country",
        "iso_region",
        "municipality",
        "iata_code",
        "coordinates",
    ),
    "country_codes": build_string_schema("code", "country"),
    "state_codes": build_string_schema("state_code", "state_name"),
    "state_gdp": build_string_schema(
        "id", "state", "gdp", "percent_of_nation", "gdp_per_capita", "region_name"
    ),
    "city_codes": build_string_schema("city_code", "city_name", "state"),
    "city_temperatures": build_string_schema(
        "dt",
        "average_temperature",
        "average_temperature_uncertainty",
        "city",
        "country",
        "latitude",
        "longitude",
    ),
    "city_demographics": build_string_schema(
        "city",
        "state",
        "median_age",
        "male_population",
        "female_population",
        "total_population",
        "foreign_born",
        "state_code",
        "resident_group",
        "group_count",
    ),
    "label_lines": StructType(
        [StructField("line_no", LongType()), StructField("line_text", StringType())]
    ),
    "delivered_lines": StructType(
        [
            StructField("file_name", StringType()),
            StructField("line_no", LongType()),
            StructField("feed", StringType()),
            StructField("line_text", StringType()),
        ]
    ),
    "month_files": StructType(
        [StructField("file_name", StringType()), StructField("content", BinaryType())]
    ),
}
