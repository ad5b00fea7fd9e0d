"""Creation and loading of the raw warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    trunc,
    when,
)

from forecourt import schemas
from forecourt.functions.times import month_label
from forecourt.jobs.statements import CLEANING
from forecourt.operators.joins import lookup, union_by_name
from forecourt.plans.customers import get_new_customers
from forecourt.sources.catalog import create_isolated_session
from forecourt.sources.scratch import materialize

QUARANTINE_TABLE = "refused_rows"

_TABLES = {name: schemas.TABLE_SCHEMAS[name] for name in schemas.DATAMART_TABLES} | {
    QUARANTINE_TABLE: "table_name string, row_no bigint, customer_id bigint, created_at timestamp_ntz, reason string, "
    "column_name string, whole_row string"
}


class Warehouse:
    """The dealer's Parquet tables in a catalog database, accessible to any SQL client of the catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self._spark = spark
        self._database = database

    def create_if_absent(self, location: str) -> None:
        """Create the database, data tables and quarantine table if they do not exist. Existing data is preserved."""
        self._spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self._database, "location": location},
        )
        for name, schema in _TABLES.items():
            ddl = (
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema}) USING parquet"
            )
            self._spark.sql(ddl, {"name": self._qualified(name)})

    def table(self, name: str) -> DataFrame:
        return self._spark.table(self._qualified(name))

    def session(self) -> SparkSession:
        """Create a session that resolves the warehouse's tables and views by their unqualified names."""
        return create_isolated_session(self._spark, self._database)

    def publish_views(self) -> None:
        """Create or replace the cleaning views. They persist in the catalog and always reflect the current data."""
        session = self.session()
        for statement in CLEANING:
            session.sql(statement)

    def insert(self, name: str, rows: DataFrame) -> None:
        """Append rows unchanged, matching columns by name. A null or duplicate customer id rejects the whole batch."""
        if name == "customers_raw":
            id_counts_df = (
                union_by_name(rows.select("id"), self.table(name).select("id"))
                .groupBy("id")
                .count()
            )
            if violation := id_counts_df.filter(
                col("id").isNull() | (col("count") > 1)
            ).first():
                raise ValueError(f"Customer id {violation.id} is missing or repeated")
        self._append(name, rows)

    def load(self, name: str, rows: DataFrame, origin: str | None = None) -> None:
        """Append rows that satisfy the table's key and maximum length constraints, and quarantine the rest.

        The rejection reason is the first of `null_key`, `too_long` and `duplicate_key` that applies. Customers are
        processed in `row_no` order, if present, and a rejected row does not reserve its id. `origin` identifies the
        source in the quarantine table.
        """
        max_lengths = {
            column: schemas.RAW_MAX_LENGTHS.get(column)
            for column in self.table(name).columns
        }
        too_long_col = coalesce(
            *(
                when(length(column) > max_len, column)
                for column, max_len in max_lengths.items()
                if max_len
            )
        )
        reason = when(too_long_col.isNotNull(), "too_long")
        customer_id_col = "customer_id"
        row_json = to_json(struct(*rows.columns), {"ignoreNullFields": "false"})
        if "row_no" not in rows.columns:
            rows = rows.withColumn("row_no", lit(None).cast("bigint"))
        if name == "customers_raw":
            rows = self._with_taken_ids(rows.withColumn("fits", too_long_col.isNull()))
            customer_id_col = "id"
            reason = when(col("id").isNull(), "null_key").otherwise(
                reason.when(col("is_taken"), "duplicate_key")
            )

        quarantine_columns = {
            "table_name": lit(origin or name),
            "customer_id": col(customer_id_col),
            "reason": reason,
            "column_name": when(reason == "too_long", too_long_col).otherwise("id"),
            "whole_row": row_json,
        }
        self._append(
            QUARANTINE_TABLE,
            rows.filter(reason.isNotNull()).withColumns(quarantine_columns),
        )
        self._append(name, rows.filter(reason.isNull()))

    def insert_new_customers(self, batch_df: DataFrame) -> None:
        """Append the batch's new customers. Existing rows are never updated, so the load is idempotent."""
        self._append(
            "customers_raw", get_new_customers(batch_df, self.table("customers_raw"))
        )

    def control_totals(self) -> DataFrame:
        """Return the row count, distinct customers and `created_at` range per table and month, to reconcile a load."""

        def select_audit_columns(name: str) -> DataFrame:
            customer_id = col("id" if name == "customers_raw" else "customer_id").alias(
                "customer"
            )
            return self.table(name).select(
                lit(name).alias("table_name"), customer_id, "created_at"
            )

        return (
            union_by_name(*map(select_audit_columns, schemas.RAW_TABLES))
            .groupBy(
                "table_name",
                trunc(col("created_at").cast("date"), "month").alias("periode"),
            )
            .agg(
                count("*").alias("row_count"),
                count_distinct("customer").alias("customers"),
                F.min("created_at").alias("first_created_at"),
                F.max("created_at").alias("last_created_at"),
            )
            .withColumn("periode", month_label("periode"))
        )

    def _append(self, name: str, rows: DataFrame) -> None:
        rows.select(self.table(name).columns).write.insertInto(self._qualified(name))

    def _with_taken_ids(self, customers_df: DataFrame) -> DataFrame:
        """Add an `is_taken` flag for ids already used by a stored row or by an earlier row where `fits` is true."""
        incoming_df = materialize(
            customers_df.withColumn(
                "turn", coalesce("row_no", monotonically_increasing_id())
            )
        )
        first_valid_df = (
            incoming_df.filter("fits").groupBy("id").agg(F.min("turn").alias("winner"))
        )
        joined_df = lookup(
            incoming_df,
            first_valid_df.join(self.table("customers_raw"), "id", "left_anti"),
            ["id"],
        )
        return materialize(
            joined_df.withColumn("is_taken", ~col("turn").eqNullSafe(col("winner")))
        )

    def _qualified(self, name: str) -> str:
        return f"{self._database}.{name}"
