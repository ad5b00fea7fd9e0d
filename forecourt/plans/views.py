"""The four cleaning views that all reports are built on.

VINs, models, prices and ticket numbers are entered manually, so comparisons are case- and accent-insensitive.
Every sort defines a total order, which makes the results deterministic regardless of input partitioning.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, trim, when

from forecourt.functions.classes import customer_type
from forecourt.functions.parsing import price_amount, typed_date
from forecourt.functions.text import match_key, standard_code
from forecourt.operators.dedup import first_per_key

# Placeholder entered when a customer's birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
DASHED_PLACEHOLDER_PATTERN = r"^1900-0?1-0?1\z"

# Deduplication keeps the earliest record; a null `created_at` sorts first.
SALE_DEDUP_ORDER = ("created_at", "vin", "model", "price")
TICKET_DEDUP_ORDER = (
    "created_at",
    "vin",
    "customer_id",
    "model",
    "service_date",
    "service_type",
    "service_ticket",
)


def sale_dedup_keys() -> dict[str, Column]:
    """Return the deduplication keys for sales. Prices are compared as strings, not as parsed amounts."""
    return {
        "vin_key": match_key("vin"),
        "customer_id": col("customer_id"),
        "model_key": match_key("model"),
        "invoice_date": col("invoice_date"),
        "price_key": match_key("price"),
    }


def clean_customers(customers_raw: DataFrame) -> DataFrame:
    """Trim customer names, parse birth dates (null if invalid) and derive the customer type.

    Only the dash-separated placeholder birth date becomes null; the slash-separated form is kept as a date.
    """
    dob_text = trim("dob")
    return customers_raw.select(
        "id",
        trim("name").alias("customer_name"),
        when(~dob_text.rlike(DASHED_PLACEHOLDER_PATTERN), typed_date(dob_text)).alias(
            "dob"
        ),
        customer_type("name").alias("customer_type"),
        "created_at",
    )


def clean_sales(sales_raw: DataFrame) -> DataFrame:
    """Deduplicate sales, keeping the earliest record, and parse prices into amounts."""
    deduplicated = first_per_key(
        sales_raw, list(sale_dedup_keys().values()), SALE_DEDUP_ORDER
    )
    amount = price_amount("price").alias("price_amount")
    return deduplicated.select(
        "vin", "customer_id", "model", "invoice_date", amount, "created_at"
    )


def clean_tickets(tickets_raw: DataFrame) -> DataFrame:
    """Keep the earliest record per ticket and normalize its service type. Null ticket numbers count as one ticket."""
    deduplicated = first_per_key(
        tickets_raw, [match_key("service_ticket")], TICKET_DEDUP_ORDER
    )
    return deduplicated.withColumn("service_type", standard_code("service_type"))


def latest_addresses(current_addresses: DataFrame) -> DataFrame:
    """Return the latest address record for each customer."""
    recency_order = [desc("created_at"), desc("updated_at"), desc("id")]
    latest = first_per_key(current_addresses, ["customer_id"], recency_order)
    return latest.select("customer_id", "address", "city", "province", "created_at")
