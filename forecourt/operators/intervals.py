"""As-of joins that select the maximum value among the intervals covering a date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    length,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from forecourt.operators.joins import (
    having_key_in,
    null_safe_anti_join,
    lookup,
    union_by_name,
)
from forecourt.operators.skew import find_skewed_keys
from forecourt.sources.scratch import materialize

MAX_LIST_LENGTH = 32

# Days are numbered from the smallest possible date, so that every number is a non-negative 32-bit value.
_EPOCH_DAY = 2**31
_LAST_DAY = 2**32 - 1


def join_max_covering_value(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    date_column: str,
    max_list_length: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Add to each row the maximum `value` among its key's intervals that cover its date, or null if none does.

    `intervals` contains the join key, `first_day` and `last_day` (inclusive, null if unbounded) and `value`. Intervals
    may overlap. For keys with at most `max_list_length` intervals, the intervals are joined as a single array. Skewed
    keys use a sweep over aligned blocks of days, which avoids joining every row to every interval of its key.
    """
    start_day = coalesce(_day_number("first_day"), lit(0))
    end_day = coalesce(_day_number("last_day"), lit(_LAST_DAY))
    day_ranges = intervals.select(
        key, "value", start_day.alias("first"), end_day.alias("last")
    )
    day_ranges = materialize(
        day_ranges.filter(col(key).isNotNull() & (col("first") <= col("last")))
    )
    numbered = df.withColumn("_day", _day_number(date_column))

    skewed_keys = find_skewed_keys(day_ranges, [key], max_list_length)
    if skewed_keys is None:
        return _search_lists(numbered, day_ranges, key).drop("_day")
    unskewed_result = _search_lists(
        numbered.join(skewed_keys, key, "left_anti"),
        null_safe_anti_join(day_ranges, skewed_keys, [key]),
        key,
    )
    skewed_result = _sweep_blocks(
        having_key_in(numbered, skewed_keys, [key]),
        having_key_in(day_ranges, skewed_keys, [key]),
        key,
    )
    return unskewed_result.unionByName(skewed_result).select(*df.columns, "value")


def _day_number(date_column: str) -> Column:
    return unix_date(date_column).cast("bigint") + _EPOCH_DAY


def _search_lists(df: DataFrame, day_ranges: DataFrame, key: str) -> DataFrame:
    sorted_ranges = sort_array(
        collect_list(struct("value", "first", "last")), asc=False
    )
    ranges_by_key = day_ranges.groupBy(key).agg(sorted_ranges.alias("_spans"))
    covering = F.filter(
        "_spans",
        lambda day_range: col("_day").between(day_range["first"], day_range["last"]),
    )
    return (
        lookup(df, ranges_by_key, [key])
        .withColumn("value", get(covering, 0)["value"])
        .drop("_spans")
    )


def _sweep_blocks(df: DataFrame, day_ranges: DataFrame, key: str) -> DataFrame:
    """Compute the maximum covering value for each distinct day using running maxima.

    An interval's level is the highest bit in which its endpoints differ. Among the aligned blocks of 2**level days,
    it covers a suffix of an even block and a prefix of the following odd block. All interval fragments in a block
    therefore share a boundary, and a running maximum towards that boundary gives each day its maximum covering value.
    Each day is probed once per level used by its key.
    """
    level = length(F.bin(col("first").bitwiseXOR(col("last")))) - 1
    endpoints = day_ranges.select(
        key,
        level.alias("level"),
        explode(array("first", "last")).alias("_day"),
        "value",
    )
    levels = day_ranges.groupBy(key).agg(collect_set(level).alias("levels"))
    days = df.select(key, "_day").dropna().distinct()
    probes = days.join(levels, key).select(
        key, explode("levels").alias("level"), "_day"
    )

    sweep_points = (
        union_by_name(endpoints, probes)
        .groupBy(key, "level", "_day")
        .agg(F.max("value").alias("value"))
    )
    block = call_function("shiftright", col("_day"), col("level"))
    sweep_order = when(block % 2 == 0, col("_day")).otherwise(-col("_day"))
    sweep_window = Window.partitionBy(key, "level", block).orderBy(sweep_order)
    running_maxima = sweep_points.withColumn("value", F.max("value").over(sweep_window))
    return lookup(
        df,
        running_maxima.groupBy(key, "_day").agg(F.max("value").alias("value")),
        [key, "_day"],
    )
