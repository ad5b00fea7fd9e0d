"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.folders import TemporaryFolder

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch cleanup", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder and return its URI. It is deleted by application exit."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark), prefix)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.discard)
    return folder.uri


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders created in this context when it exits. Intended for long-running applications."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to scratch storage and reading it back.

    This truncates the lineage and gives the optimizer accurate size statistics, so only small results are broadcast.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()
