"""Schemas for the dealer tables. All timestamps are timezone-naive local times with millisecond precision."""

CUSTOMERS_SCHEMA = "id bigint, name string, dob string, created_at timestamp_ntz"
CUSTOMER_BATCH_SCHEMA = f"row_no bigint, {CUSTOMERS_SCHEMA}"
SALES_SCHEMA = "vin string, customer_id bigint, model string, invoice_date date, price string, created_at timestamp_ntz"
TICKETS_SCHEMA = (
    "service_ticket string, vin string, customer_id bigint, model string, service_date date, "
    "service_type string, created_at timestamp_ntz"
)
ADDRESS_VERSION_SCHEMA = "id bigint, customer_id bigint, address string, city string, province string, created_at timestamp_ntz"
ADDRESS_HISTORY_SCHEMA = (
    f"{ADDRESS_VERSION_SCHEMA}, source_file string, ingested_at timestamp_ntz"
)
CURRENT_ADDRESSES_SCHEMA = f"{ADDRESS_VERSION_SCHEMA}, updated_at timestamp_ntz"
DELIVERED_FILES_SCHEMA = "file_name string, arrived_at timestamp_ntz, content string"

TABLE_SCHEMAS = {
    "customers_raw": CUSTOMERS_SCHEMA,
    "customers_load": CUSTOMER_BATCH_SCHEMA,
    "sales_raw": SALES_SCHEMA,
    "after_sales_raw": TICKETS_SCHEMA,
    "customer_addresses_raw": ADDRESS_HISTORY_SCHEMA,
    "customer_addresses": CURRENT_ADDRESSES_SCHEMA,
    "address_files": DELIVERED_FILES_SCHEMA,
}

RAW_TABLES = ("customers_raw", "sales_raw", "after_sales_raw")
DATAMART_TABLES = (*RAW_TABLES, "customer_addresses")

# Maximum length of each string column in the raw tables, in code points.
RAW_MAX_LENGTHS = {
    "name": 200,
    "dob": 20,
    "vin": 50,
    "model": 100,
    "price": 30,
    "service_ticket": 100,
    "service_type": 20,
}

VERSION_COLUMNS = ("id", "customer_id", "address", "city", "province", "created_at")

# Maximum length of each address column, in code points.
ADDRESS_MAX_LENGTHS = {"address": 255, "city": 100, "province": 100}
