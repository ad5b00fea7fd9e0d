"""Run the full ingest pipeline as a long-running scheduled job."""

import itertools
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from forecourt.ingest import feed
from forecourt.ingest.job import IngestTotals, run_ingest
from forecourt.ingest.store import FolderStore
from forecourt.sources.files import file_names
from forecourt.sources.scratch import create_scratch_folder
from forecourt.streaming.runner import DAILY_INTERVAL, start

_POLL_SECONDS = 0.1


def run_unattended(
    spark: SparkSession,
    input_dir: str,
    archive_dir: str,
    target: str,
    interval: str = DAILY_INTERVAL,
    at_startup: bool = True,
    carry_on: Callable[[IngestTotals], bool] = lambda totals: True,
    **ingest_options,
) -> None:
    """Run the ingest every `interval` until a cycle fails or `carry_on` returns False for a cycle's totals.
    The first cycle runs immediately unless `at_startup` is False.

    Each cycle rescans the inbox: accepted files are archived, rejected files are retried, and new content under a
    known file name is loaded. Spark's file source reads each path only once, so the stream serves only as a timer.
    Completed loads are recorded in the target, so the job can be stopped and restarted at any time.
    """
    trigger_counter = itertools.count()
    stop_event = threading.Event()

    def run_cycle(_: DataFrame) -> None:
        is_due = (next(trigger_counter) > 0 or at_startup) and not stop_event.is_set()
        if is_due and not carry_on(
            run_ingest(spark, input_dir, archive_dir, target, **ingest_options)
        ):
            stop_event.set()

    timer_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    query = start(
        timer_stream, run_cycle, create_scratch_folder(spark, "clock"), interval
    )
    try:
        while query.isActive and not stop_event.wait(_POLL_SECONDS):
            pass
    finally:
        query.stop()
    query.awaitTermination()


def get_file_status(files: DataFrame, input_dir: str, store: FolderStore) -> DataFrame:
    """Return the location (inbox or archive), load count and history row count for each delivered `file_name`."""
    file_name = col("source_file").alias("file_name")
    is_new_load = feed.is_accepted() & ~col("loaded_before")
    load_counts = (
        store.file_log()
        .groupBy(file_name)
        .agg(count_if(is_new_load).cast("int").alias("loads"))
    )
    row_counts = store.history().groupBy(file_name).agg(count("*").alias("row_count"))
    inbox_files = file_names(files.sparkSession, input_dir).withColumn(
        "location", lit("inbox")
    )
    return (
        files.join(inbox_files, "file_name", "left")
        .join(load_counts, "file_name", "left")
        .join(row_counts, "file_name", "left")
        .fillna({"location": "archive", "loads": 0, "row_count": 0})
        .select("file_name", "location", "loads", "row_count")
    )
