"""Helpers for starting file streams and replaying stored tables through them."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from forecourt.sources.scratch import short_lived_scratch

DAILY_INTERVAL = "1 day"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class IncrementalResult(ABC):
    """A persisted, incrementally updated result that tolerates out-of-order and duplicate batches."""

    input_schema: str

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._checkpoint_dir = f"{path}/checkpoint"

    @abstractmethod
    def add(self, batch_df: DataFrame) -> None:
        """Merge a batch into the persisted result. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the persisted result that is unaffected by later batches."""

    def follow(self, input_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that merges the Parquet files arriving in `input_dir`."""
        stream_df = create_file_stream_reader(self._spark).load(
            input_dir, "parquet", self.input_schema
        )
        return start(stream_df, self.add, self._checkpoint_dir, interval)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for new files of any age. By default, Spark skips files over a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


@contextmanager
def pooled_file_lookups(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing parallelism to one task per core instead of one task per file.

    The overhead of a task exceeds the cost of reading a small file.
    """
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers immediately and then every `interval`, or stops once caught up if none is given.

    Spark replays an unfinished batch after a restart, so `process_batch` must be idempotent.
    """

    def process_with_cleanup(batch_df: DataFrame, _: int) -> None:
        with short_lived_scratch():
            process_batch(batch_df)

    writer = stream_df.writeStream.foreachBatch(process_with_cleanup)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split `df` by row hash into `num_batches` unordered batches for replay through a stream."""
    batch_index = pmod(xxhash64(*df.columns), lit(num_batches))
    return [df.filter(batch_index == index) for index in range(num_batches)]
