"""Business classifications used across the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from forecourt.functions.text import standard_code

# Company names start with the legal form "PT".
COMPANY_PREFIX = "PT "

# Price class thresholds, in whole currency units.
LOW_PRICE_MIN = 100_000_000
MEDIUM_PRICE_MIN = 250_000_000
MEDIUM_PRICE_MAX = 400_000_000

# Service priority thresholds, as ticket counts.
MEDIUM_PRIORITY_MIN = 5
MEDIUM_PRIORITY_MAX = 10


def customer_type(name: Column | str) -> Column:
    """Classify company names as CORPORATE and all other names, including null, as INDIVIDUAL."""
    return when(standard_code(name).startswith(COMPANY_PREFIX), "CORPORATE").otherwise(
        "INDIVIDUAL"
    )


def price_class(amount: Column) -> Column:
    """Classify an amount as HIGH, MEDIUM or LOW, or as UNCLASSIFIED if it is null or too low for a vehicle."""
    return (
        when(amount > MEDIUM_PRICE_MAX, "HIGH")
        .when(amount >= MEDIUM_PRICE_MIN, "MEDIUM")
        .when(amount >= LOW_PRICE_MIN, "LOW")
        .otherwise("UNCLASSIFIED")
    )


def service_priority(tickets: Column) -> Column:
    """Classify a vehicle's service priority as HIGH, MED or LOW based on its ticket count."""
    return (
        when(tickets > MEDIUM_PRIORITY_MAX, "HIGH")
        .when(tickets >= MEDIUM_PRIORITY_MIN, "MED")
        .otherwise("LOW")
    )
