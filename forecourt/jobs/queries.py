"""Predefined queries that run the batch jobs on the tables in a data directory.

Each query writes to a scratch directory and reads the result back.
"""

import uuid
from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from forecourt import schemas
from forecourt.dealer import BOOKS_CLOSED_AT, HALF_YEAR_CLOSE, Dealer
from forecourt.functions.times import month_label, timestamp_literal
from forecourt.jobs.daily import run_daily_job
from forecourt.jobs.warehouse import QUARANTINE_TABLE, Warehouse
from forecourt.operators.joins import union_by_name
from forecourt.plans import addresses, sketches
from forecourt.sources.catalog import quoted
from forecourt.sources.scratch import create_scratch_folder
from forecourt.sources.table import Table

TICKET_TYPE_VIEWS = (
    "CREATE OR REPLACE VIEW distinct_tickets AS SELECT DISTINCT * FROM after_sales_raw",
    """CREATE OR REPLACE VIEW dated_tickets AS
       SELECT service_date, upper(trim(service_type)) AS service_type
       FROM distinct_tickets
       WHERE service_date IS NOT NULL""",
)
TICKET_TYPE_REPORTS = (
    """SELECT date_format(service_date, 'yyyy') AS periode, service_type, count(*) AS row_count
       FROM dated_tickets
       GROUP BY ALL""",
)

# The column that each cleaning view derives or selects.
CLEANED_COLUMN_BY_VIEW = {
    "customers_clean": "dob",
    "sales_clean": "price_amount",
    "after_sales_clean": "service_type",
    "customer_addresses_latest": "address",
}


def raw_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three raw tables into a new warehouse and return its control totals."""
    dealer = Dealer(spark, data_dir)
    warehouse = _create_warehouse(spark)
    for name in schemas.RAW_TABLES:
        warehouse.insert(name, dealer.table(name))
    return warehouse.control_totals()


def raw_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables and the pending customer batch, and return the quarantined rows.

    Each row violates a key or maximum length constraint and includes the rejection reason.
    """
    dealer = Dealer(spark, data_dir)
    warehouse = _create_warehouse(spark)
    for name in schemas.RAW_TABLES:
        warehouse.load(name, dealer.table(name))
    warehouse.load(
        "customers_raw", dealer.table("customers_load"), origin="customers_load"
    )
    return warehouse.table(QUARANTINE_TABLE).drop("whole_row")


def lasting_clean_views(
    spark: SparkSession, data_dir: str, published: datetime = HALF_YEAR_CLOSE
) -> DataFrame:
    """Return monthly totals of the cleaning views, read from separate sessions before and after an incremental load."""
    dealer = Dealer(spark, data_dir)
    warehouse = _create_warehouse(spark)
    in_initial_load = col("created_at").isNull() | (
        col("created_at") < timestamp_literal(published)
    )
    schema = "stage string, view_name string, periode string, row_count bigint, distinct_values bigint"
    totals_table = Table(spark, create_scratch_folder(spark, "view-totals"), schema)
    for stage, stage_filter in (
        ("before", in_initial_load),
        ("after", ~in_initial_load),
    ):
        for name in schemas.DATAMART_TABLES:
            warehouse.insert(name, dealer.table(name).filter(stage_filter))
        if stage == "before":
            warehouse.publish_views()
        totals_table.append(
            _compute_view_totals(warehouse.session()).withColumn("stage", lit(stage))
        )
    return totals_table.read()


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers from the pending batch and return the resulting customer table."""
    dealer = Dealer(spark, data_dir)
    warehouse = _create_warehouse(spark)
    warehouse.insert("customers_raw", dealer.table("customers_raw"))
    warehouse.insert_new_customers(dealer.table("customers_load"))
    return warehouse.table("customers_raw")


def address_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a compacted address history with one row per distinct version."""
    compacted_df = addresses.compact(Dealer(spark, data_dir).address_history)
    history_table = Table(
        spark, create_scratch_folder(spark, "history"), compacted_df.schema
    )
    history_table.replace(compacted_df)
    return history_table.read()


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle and customer counts per month, per year and overall from stored monthly sketches."""
    sketch_table = Table(
        spark,
        create_scratch_folder(spark, "activity"),
        sketches.MONTHLY_ACTIVITY_SCHEMA,
    )
    sketch_table.replace(
        sketches.build_monthly_activity_sketches(Dealer(spark, data_dir).tickets)
    )
    return sketches.estimate_activity_per_period(sketch_table.read())


def _compute_view_totals(session: SparkSession) -> DataFrame:
    return union_by_name(
        *(
            session.table(name)
            .groupBy(
                lit(name).alias("view_name"),
                month_label(col("created_at").cast("date")).alias("periode"),
            )
            .agg(
                count("*").alias("row_count"),
                count_distinct(column).alias("distinct_values"),
            )
            for name, column in CLEANED_COLUMN_BY_VIEW.items()
        )
    )


def _create_database(spark: SparkSession) -> str:
    name = f"trial_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :location",
        {"location": create_scratch_folder(spark, "database")},
    )
    return name


def _create_warehouse(spark: SparkSession) -> Warehouse:
    warehouse = Warehouse(spark, f"warehouse_{uuid.uuid4().hex}")
    warehouse.create_if_absent(create_scratch_folder(spark, "warehouse"))
    return warehouse
