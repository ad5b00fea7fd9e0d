"""Helpers for detecting skewed keys and repartitioning before expensive steps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forecourt.sources.scratch import materialize


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], most_rows: int
) -> DataFrame | None:
    """Return the keys with more than `most_rows` rows, or None if there are none."""
    skewed_keys = materialize(
        df.groupBy(*keys).count().filter(col("count") > most_rows).select(*keys)
    )
    return None if skewed_keys.isEmpty() else skewed_keys


def repartition_across_cluster(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across the whole cluster before a step with high fan-out or a high per-row cost.

    The partition count is explicit because adaptive query execution would coalesce partitions based on their current
    size. It is the greater of the session's shuffle partition count and default parallelism.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )
