"""Entry points that run the incremental jobs on the tables in a data folder.

Each table is replayed in batches. For every batch, the stream restarts from its checkpoint and stops once it has
caught up, as it would under a scheduler. The result is read from the job's persisted output.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from forecourt.dealer import HALF_YEAR_CLOSE, Dealer
from forecourt.functions.times import timestamp_literal
from forecourt.sources.scratch import create_scratch_folder
from forecourt.sources.table import COMPRESSION
from forecourt.streaming.addresses import IncrementalCustomerAddresses, watch_inbox
from forecourt.streaming.priority import IncrementalServicePriority
from forecourt.streaming.runner import split_into_batches, pooled_file_lookups
from forecourt.streaming.sales import IncrementalMonthlySales, detect_restatements
from forecourt.streaming.visits import IncrementalEarlyService, IncrementalEpisodes

NUM_REPLAY_BATCHES = 3


def stream_customer_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the address history and return the latest address for each customer."""
    job = IncrementalCustomerAddresses(
        spark, create_scratch_folder(spark, "customer-addresses")
    )
    _replay_as_stream(job.follow, Dealer(spark, data_dir).address_history)
    return job.read()


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales and return the monthly sales report."""
    job = IncrementalMonthlySales(spark, create_scratch_folder(spark, "monthly-sales"))
    _replay_as_stream(job.follow, Dealer(spark, data_dir).table("sales_raw"))
    return job.read()


def stream_service_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw tickets and return the service priority report."""
    dealer = Dealer(spark, data_dir)
    job = IncrementalServicePriority(
        spark,
        create_scratch_folder(spark, "priority"),
        dealer.customers,
        dealer.latest_addresses,
    )
    _replay_as_stream(job.follow, dealer.table("after_sales_raw"))
    return job.read()


def stream_service_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw tickets and return the repairs that required multiple visits."""
    job = IncrementalEpisodes(spark, create_scratch_folder(spark, "episodes"))
    _replay_as_stream(job.follow, Dealer(spark, data_dir).table("after_sales_raw"))
    return job.read()


def stream_early_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales and tickets and return the sales followed by a service visit within 30 days."""
    dealer = Dealer(spark, data_dir)
    job = IncrementalEarlyService(spark, create_scratch_folder(spark, "early-service"))
    _replay_as_stream(
        job.follow, dealer.table("sales_raw"), dealer.table("after_sales_raw")
    )
    return job.read()


def monthly_sales_incremental(
    spark: SparkSession, data_dir: str, published: datetime = HALF_YEAR_CLOSE
) -> DataFrame:
    """Update the monthly sales report with rows created since `published` and compare it to the published totals."""
    raw_sales_df = Dealer(spark, data_dir).table("sales_raw")
    is_before_cutoff = col("created_at").isNull() | (
        col("created_at") < timestamp_literal(published)
    )
    job = IncrementalMonthlySales(spark, create_scratch_folder(spark, "monthly-sales"))
    job.add(raw_sales_df.filter(is_before_cutoff))
    published_df = job.read()
    job.add(raw_sales_df.filter(~is_before_cutoff))
    return detect_restatements(published_df, job.read())


def _replay_as_stream(
    start_query: Callable[..., StreamingQuery], *tables: DataFrame
) -> None:
    landing_dirs = [
        create_scratch_folder(table.sparkSession, "landing") for table in tables
    ]
    for batches in zip(
        *(split_into_batches(table, NUM_REPLAY_BATCHES) for table in tables)
    ):
        for batch_df, landing_dir in zip(batches, landing_dirs):
            batch_df.write.parquet(landing_dir, mode="append", compression=COMPRESSION)
        start_query(*landing_dirs).awaitTermination()
