"""Codes used in the arrival records and their human-readable labels."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Purposes of travel (visa_type).
BUSINESS, PLEASURE, STUDENT = 1, 2, 3
VISA_LABELS = {BUSINESS: "Business", PLEASURE: "Pleasure", STUDENT: "Student"}

# Travel modes (arrival_mode).
AIR, SEA, LAND, MODE_NOT_REPORTED = 1, 2, 3, 9
MODE_LABELS = {AIR: "Air", SEA: "Sea", LAND: "Land", MODE_NOT_REPORTED: "Not reported"}

# The home country's identifier in the airport list, temperature history and warehouse, respectively.
HOME_ISO_CODE = "US"
HOME_COUNTRY = "United States"
HOME_LABEL = "USA"


def _map_code_to_label(
    code_column: str, labels: dict[int, str], default: str
) -> Column:
    cases = " ".join(f"WHEN {value} THEN '{label}'" for value, label in labels.items())
    return expr(f"CASE `{code_column}` {cases} ELSE '{default}' END")


def visa_label(code_column: str = "visa_type") -> Column:
    """Map a visa code to its purpose of travel, or 'Misc' for null and unknown codes."""
    return _map_code_to_label(code_column, VISA_LABELS, "Misc")


def mode_label(code_column: str = "arrival_mode") -> Column:
    """Map a travel mode code to its label, or 'Not reported' for null and unknown codes."""
    return _map_code_to_label(code_column, MODE_LABELS, MODE_LABELS[MODE_NOT_REPORTED])
