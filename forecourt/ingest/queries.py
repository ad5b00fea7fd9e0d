"""Predefined queries that run address ingestion and its steps on the pending files and tables in a data directory.

Each row of `address_files` is a pending file. Queries that load or move data do so in a `Rehearsal`, so the data
directory is never modified.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.dealer import BOOKS_CLOSED_AT, Dealer
from forecourt.functions.times import timestamp_literal
from forecourt.ingest import feed
from forecourt.operators.joins import having_key_in

TEN_DAY_CUTOFFS = (datetime(2025, 12, 11), datetime(2025, 12, 21), BOOKS_CLOSED_AT)
SEMIMONTHLY_CUTOFFS = (datetime(2025, 12, 16), BOOKS_CLOSED_AT)


def feed_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed ids, timestamp and validation status of each readable record."""
    records_df = feed.filter_readable_records(_read_pending_records(spark, data_dir))
    return feed.validate(records_df).select(
        "source_file", "id", "customer_id", "created_at", "verdict"
    )


def file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status, rejection reason and valid row count of each pending file."""
    summary_df = feed.summarize_files(
        feed.prepare_records(_read_pending_records(spark, data_dir))
    )
    return summary_df.select("source_file", "status", "reason", "missing", "row_count")


def feed_problem_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that outlets must correct: those that are dropped or cause their file to be rejected."""
    return feed.get_invalid_records(_read_pending_records(spark, data_dir))


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned address versions from the pending files."""
    return feed.normalize(_read_pending_records(spark, data_dir))


def _read_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dealer(spark, data_dir).table("address_files")


def _read_pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_file_records(_read_pending_files(spark, data_dir))


def _filter_by_arrival_time(
    files_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    return files_df.filter(
        (col("arrived_at") >= timestamp_literal(start))
        & (col("arrived_at") < timestamp_literal(end))
    )
