"""Joins that stay eligible for skew join optimization in adaptive query execution (AQE).

Spark splits a skewed join partition only when both inputs come directly from a shuffle and nothing downstream
relies on the join's partitioning. A side that was just grouped by the join key skips its shuffle, so a single task
processes the hot key. These joins use null-safe equality, which Spark partitions differently from an aggregation
or a plain join, so both conditions hold unless two of them are chained on the same keys.

No join hints are used, so Spark broadcasts a side only after checking its size.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    rows: DataFrame, details: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `details` on `keys` with a `left` or `inner` join. Null keys never match."""
    return _null_safe_join(rows, details.dropna(subset=list(keys)), keys, how)


def having_key_in(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `others` (left semi join). Null keys match each other."""
    return _null_safe_join(rows, others.select(*keys), keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in `others`. Null keys match each other."""
    return _null_safe_join(rows, others.select(*keys), keys, "left_anti")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )
