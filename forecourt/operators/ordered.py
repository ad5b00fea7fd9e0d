"""Running aggregates, lag and lead over window partitions that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from forecourt.operators.dedup import Columns
from forecourt.operators.joins import having_key_in, null_safe_anti_join
from forecourt.operators.skew import find_skewed_keys, repartition_across_cluster
from forecourt.sources.scratch import materialize

MAX_UNSLICED_ROWS = 50_000

SLICE_COLUMN = "_slice"


class OrderedWindow:
    """Window functions over each key's rows in a given order. Results are added as columns."""

    def __init__(self, keys: Sequence[str], order_by: Columns):
        self._window = Window.partitionBy(*keys).orderBy(*order_by)
        self._so_far = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Prepare `rows` for the window methods. This is a no-op in the base class."""
        return rows

    def running_sum(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the running sum of each non-null expression, including the current row."""
        return rows.withColumns(
            {name: F.sum(value).over(self._so_far) for name, value in values.items()}
        )

    def running_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum of `value`, including the current row."""
        return rows.withColumn(name, F.max(value).over(self._so_far))

    def previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's `value`, or null for the first row. `value` must be non-null."""
        return rows.withColumn(name, lag(value).over(self._window))

    def following(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's `value`, or null for the last row. `value` must be non-null."""
        return rows.withColumn(name, lead(value).over(self._window))


class SlicedOrderedWindow(OrderedWindow):
    """An `OrderedWindow` over slices: consecutive ranges of the sort order, numbered by `SLICE_COLUMN`.

    Each slice is windowed independently and then adjusted using a summary of the other slices. The summary has one
    row per key and slice, and is the only data a single task processes for an entire key. The sort order must be
    ascending; negate a numeric column to reverse it.
    """

    def __init__(self, keys: Sequence[str], order_by: Columns):
        super().__init__([*keys, SLICE_COLUMN], order_by)
        self._keys = list(keys)
        self._order = list(order_by)
        self._slices = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
        self._earlier_slices = self._slices.rowsBetween(Window.unboundedPreceding, -1)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Range-partition `rows` into slices of roughly equal size, keeping ties in the same slice.

        Range boundaries are sampled, so the result is materialized to keep slice assignments stable.
        """
        partitioned = rows.repartitionByRange(*self._keys, *self._order)
        return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))

    def running_sum(self, rows: DataFrame, **values: Column) -> DataFrame:
        carry_exprs = {
            name: F.sum(F.sum(value)).over(self._earlier_slices)
            for name, value in values.items()
        }
        local_result = super().running_sum(rows, **values)
        return self._correct(
            local_result,
            rows,
            carry_exprs,
            lambda local, carry: coalesce(local + carry, local),
        )

    def running_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        carry_expr = F.max(F.max(value)).over(self._earlier_slices)
        return self._correct(
            super().running_max(rows, name, value), rows, {name: carry_expr}, greatest
        )

    def previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        carry_expr = lag(max_by(value, struct(*self._order))).over(self._slices)
        return self._correct(
            super().previous(rows, name, value), rows, {name: carry_expr}, coalesce
        )

    def following(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        carry_expr = lead(min_by(value, struct(*self._order))).over(self._slices)
        return self._correct(
            super().following(rows, name, value), rows, {name: carry_expr}, coalesce
        )

    def _correct(
        self,
        local_result: DataFrame,
        rows: DataFrame,
        carry_exprs: dict[str, Column],
        merge: Callable[..., Column],
    ) -> DataFrame:
        """Merge each column computed within a slice with the value carried over from the other slices."""
        carry = struct(*(value.alias(name) for name, value in carry_exprs.items()))
        summary = rows.groupBy(*self._keys, SLICE_COLUMN).agg(carry.alias("_carry"))
        merged = {name: merge(col(name), col("_carry")[name]) for name in carry_exprs}
        return (
            local_result.join(summary, [*self._keys, SLICE_COLUMN])
            .withColumns(merged)
            .drop("_carry")
        )


def apply_ordered_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Columns,
    transform: Callable[[DataFrame, OrderedWindow], DataFrame],
    longest_unsliced: int = MAX_UNSLICED_ROWS,
) -> DataFrame:
    """Apply a window transformation to each key's ordered rows. Keys must not be null.

    Skewed keys, with more than `longest_unsliced` rows, are processed in slices. Other keys are shuffled once and use
    plain windows. Their partitions are not coalesced, since sorting needs many times the compressed shuffle size.
    """
    skewed_keys = find_skewed_keys(rows, keys, longest_unsliced)
    unskewed_rows = (
        rows if skewed_keys is None else null_safe_anti_join(rows, skewed_keys, keys)
    )
    unskewed_result = transform(
        repartition_across_cluster(unskewed_rows, *keys), OrderedWindow(keys, order_by)
    )
    if skewed_keys is None:
        return unskewed_result
    return unskewed_result.unionByName(
        transform(
            having_key_in(rows, skewed_keys, keys), SlicedOrderedWindow(keys, order_by)
        ).drop(SLICE_COLUMN)
    )
