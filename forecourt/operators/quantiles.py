"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, shiftright

from forecourt.operators.joins import lookup

_BINS_PER_DOUBLING = 4096


def lower_median(
    histogram: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the median of a non-negative integer column per key, taking the lower middle value for even counts.

    `histogram` gives the `count` of each value. A first pass over narrow logarithmic bins finds the bin containing
    the median. Only that bin's distinct values are then sorted, so no task holds an entire group.
    """
    binned = histogram.withColumn(
        "bin", floor(log2(col(value_column) + 1.0) * _BINS_PER_DOUBLING)
    )
    key_window = Window.partitionBy(*keys)
    median_rank = shiftright(F.sum("count").over(key_window) + 1, 1)
    preceding_count = F.sum("count").over(key_window.orderBy("bin")) - col("count")
    median_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("place_in_bin", median_rank - preceding_count)
        .filter(col("place_in_bin").between(1, col("count")))
        .drop("count")
    )
    return (
        lookup(binned, median_bins, [*keys, "bin"], "inner")
        .withColumn("reached", F.sum("count").over(key_window.orderBy(value_column)))
        .filter(col("reached") >= col("place_in_bin"))
        .groupBy(*keys)
        .agg(F.min(value_column).alias(output_column))
    )
