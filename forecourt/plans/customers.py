"""Customer queries: new customer detection, a cross-table overview and referential integrity checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from forecourt.functions.money import exact_sum, zero_if_null
from forecourt.functions.text import match_key
from forecourt.operators.dedup import first_per_key
from forecourt.operators.joins import union_by_name


def get_new_customers(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows to insert: the batch's first row, by `row_no`, for each id not already in `existing`."""
    deduplicated = first_per_key(batch.dropna(subset=["id"]), ["id"], ["row_no"])
    return deduplicated.join(existing, "id", "left_anti").drop("row_no")


def build_overview(
    customers: DataFrame, sales: DataFrame, tickets: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return one row per registered customer with their location, sales metrics and service metrics.

    Each side is reduced to one row per customer first, so the joins are one-to-one and share the same partitioning.
    """
    sales_metrics = sales.groupBy("customer_id").agg(
        count("*").alias("sale_count"),
        exact_sum("price_amount").alias("total_spent"),
        F.min("invoice_date").alias("first_sale_date"),
        F.max("invoice_date").alias("last_sale_date"),
    )
    service_metrics = tickets.groupBy("customer_id").agg(
        count("*").alias("ticket_count"),
        count_distinct(match_key("vin")).alias("serviced_vehicles"),
        F.max("service_date").alias("last_service_date"),
    )
    return (
        customers.select(
            col("id").alias("customer_id"), "customer_name", "customer_type"
        )
        .join(
            addresses.select("customer_id", "city", "province"), "customer_id", "left"
        )
        .join(sales_metrics, "customer_id", "left")
        .join(service_metrics, "customer_id", "left")
        .fillna(0, ["sale_count", "ticket_count", "serviced_vehicles"])
        .withColumn("total_spent", zero_if_null("total_spent"))
    )


def find_orphan_references(
    customers: DataFrame,
    pending: DataFrame,
    sales: DataFrame,
    tickets: DataFrame,
    current_addresses: DataFrame,
) -> DataFrame:
    """Return referenced but unregistered customer ids with reference counts, flagging those in the pending load."""

    def tag_customer_ids(df: DataFrame, id_column: str, role: str) -> DataFrame:
        return df.select(col(id_column).alias("customer_id"), lit(role).alias("role"))

    def count_role(role: str) -> Column:
        return count_if(col("role") == role)

    counts = (
        union_by_name(
            tag_customer_ids(sales, "customer_id", "sale"),
            tag_customer_ids(tickets, "customer_id", "ticket"),
            tag_customer_ids(current_addresses, "customer_id", "address"),
            tag_customer_ids(pending, "id", "pending"),
            tag_customer_ids(customers, "id", "registered"),
        )
        .dropna()
        .groupBy("customer_id")
        .agg(
            *(
                count_role(role).alias(f"{role}_count")
                for role in ("sale", "ticket", "address")
            ),
            (count_role("pending") > 0).alias("in_load"),
            (count_role("registered") > 0).alias("registered"),
        )
    )
    is_referenced = col("sale_count") + col("ticket_count") + col("address_count") > 0
    return counts.filter(is_referenced & ~col("registered")).drop("registered")
