"""Incremental updates to the address tables from incoming files and address versions."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from forecourt import schemas
from forecourt.functions.times import business_now
from forecourt.ingest import feed
from forecourt.ingest.job import load_files
from forecourt.ingest.store import FolderStore
from forecourt.operators.dedup import first_per_key
from forecourt.plans.addresses import latest_version_order
from forecourt.streaming.runner import (
    DAILY_INTERVAL,
    IncrementalResult,
    create_file_stream_reader,
    start,
)
from forecourt.streaming.state import DerivedTable, DeduplicationState

logger = logging.getLogger(__name__)


def watch_inbox(
    spark: SparkSession,
    input_dir: str,
    target_dir: str,
    pattern: str = feed.FILE_PATTERN,
    interval: str | None = DAILY_INTERVAL,
    history_only: bool = False,
    time_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Load existing address files into the `FolderStore` at `target_dir`, then poll for new ones every `interval`.

    The stream processes each file name once and never moves files. The batch ingest over the same folders archives
    streamed files without reloading them and retries rejected files; the two must not run concurrently.
    `unattended.run_unattended` combines both in one job.
    """
    input_folder = feed.open_input_folder(spark, input_dir, pattern)
    store = FolderStore(spark, target_dir, streamed=True)

    def load_batch(batch_df: DataFrame) -> None:
        validated_df = feed.prepare_records(
            input_folder.records_of(batch_df), time_formats
        )
        if history_only:
            store.append_files(validated_df, business_now())
        else:
            _, totals = load_files(store, validated_df, business_now())
            logger.info("Batch from %s: %s", input_dir, totals)

    return start(
        input_folder.stream(lambda: create_file_stream_reader(spark)),
        load_batch,
        f"{target_dir}/checkpoint",
        interval,
    )


class IncrementalCustomerAddresses(IncrementalResult):
    """A persisted table of each customer's latest address, updated from batches of address versions.

    Reassigning a record to another customer affects both customers: the previous one falls back to another record,
    or is removed if none remains.
    """

    input_schema = schemas.ADDRESS_HISTORY_SCHEMA

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._records = DeduplicationState(
            spark,
            f"{path}/records",
            schemas.ADDRESS_HISTORY_SCHEMA,
            ["id"],
            latest_version_order(),
        )
        input_columns = [*schemas.VERSION_COLUMNS, "sign"]
        self._latest = DerivedTable(
            self._records.changes,
            f"{path}/latest",
            schemas.ADDRESS_VERSION_SCHEMA,
            ["customer_id"],
            input_columns,
        )

    def add(self, batch_df: DataFrame) -> None:
        self._records.merge(batch_df)
        self._latest.refresh(_get_latest_per_customer)
        self._records.compact()

    def read(self) -> DataFrame:
        address_id = col("id").alias("address_id")
        return self._latest.read().select(
            "customer_id", address_id, "address", "city", "province", "created_at"
        )


def _get_latest_per_customer(changes: DataFrame) -> DataFrame:
    active_df = (
        changes.groupBy(*schemas.VERSION_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") > 0)
    )
    return first_per_key(active_df, ["customer_id"], [desc("created_at"), desc("id")])
