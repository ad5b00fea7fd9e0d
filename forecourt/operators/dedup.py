"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

Columns = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, with_ties: bool = False
) -> DataFrame:
    """Return the first row per key by `order_by`, including ties if `with_ties` is set. Null keys form their own group.

    Spark applies this filter both before and after the shuffle, so each task shuffles only its local first row per
    key and the rows of a skewed key are never all sent to one partition.
    """
    rank = (F.rank() if with_ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn("_place", rank).filter(col("_place") == 1).drop("_place")
