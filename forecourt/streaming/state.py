"""Persistent state for incremental jobs.

Rows can arrive months late and supersede a row that has already been counted. No watermark suits that delay, and
Spark's streaming aggregations do not support retractions, so state is stored in Parquet tables. Each batch appends
only its changes, and only the affected groups are recomputed. The tables are clustered by key, so a small batch reads
little data, and they are compacted as commits accumulate. A batch that is large relative to the state affects most
groups anyway, so it triggers a full recompute in a single pass.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, first, lit, row_number

from forecourt.operators.dedup import Columns, first_per_key
from forecourt.operators.joins import union_by_name
from forecourt.sources.keyed_table import KeyedTable, VersionedTable
from forecourt.sources.table import MAX_COMMITS, Table


class DeduplicationState:
    """A changelog that tracks the top-ranked row per key across all batches.

    A row is appended to `changes` with `sign` 1 when it ranks first for its key, and retracted with `sign` -1 when it
    is superseded. Replaying previously seen rows has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order_by: Columns,
        most_commits: int = MAX_COMMITS,
    ):
        self.changes = KeyedTable(
            spark, path, f"{schema}, sign int", keys, most_commits
        )
        self._keys = keys
        self._order = order_by

    def merge(self, batch: DataFrame) -> None:
        incoming = batch.withColumn("sign", lit(1))
        num_commits = len(list(self.changes.live_commits()))
        if not num_commits:
            self.changes.append(first_per_key(incoming, self._keys, self._order))
            return

        existing = (
            self.changes.rows_covering(batch)
            .filter(col("sign") == 1)
            .withColumn("sign", lit(-1))
        )
        existing_first_window = Window.partitionBy(*self._keys).orderBy(
            "sign", *self._order
        )
        dedup_window = Window.partitionBy(*self._keys).orderBy(*self._order, "sign")

        # Each commit contributes at most one existing row per key, so the top num_commits + 1 rows include the first
        # incoming row. Spark also applies this limit before the only shuffle, so a skewed key's rows never all land in
        # one task.
        ranked = union_by_name(existing, incoming).withColumn(
            "place", row_number().over(existing_first_window)
        )
        candidates = ranked.filter(col("place") <= num_commits + 1)

        # When the incoming row ranks first, the second-ranked row is the one it supersedes and must be retracted.
        self.changes.append(
            first_per_key(candidates, [*self._keys, "sign"], self._order)
            .withColumns(
                {
                    "place": row_number().over(dedup_window),
                    "winner": first("sign").over(dedup_window),
                }
            )
            .filter((col("winner") == 1) & (col("place") <= 2))
        )

    def compact(self) -> None:
        """Drop superseded rows if compaction is due. All consumers of `changes` must have caught up first."""
        self.changes.compact(
            lambda: first_per_key(self.changes.read(), self._keys, self._order)
        )


class DerivedTable:
    """A materialized per-group result over a growing source table, refreshed by recomputing only affected groups.

    If the source is not keyed by `group_keys`, a copy of its `input_cols` is maintained with those keys.
    """

    def __init__(
        self,
        source: Table,
        path: str,
        schema: str,
        group_keys: Sequence[str],
        input_cols: Columns = ("*",),
        most_commits: int = MAX_COMMITS,
    ):
        self._source = self._by_group = source
        self._inputs = input_cols
        if not (isinstance(source, KeyedTable) and source.keys == list(group_keys)):
            input_schema = source.read().select(*input_cols).schema
            self._by_group = KeyedTable(
                source.spark, f"{path}_inputs", input_schema, group_keys, most_commits
            )
        self._results = VersionedTable(
            source.spark, path, schema, group_keys, most_commits
        )

    def read(self) -> DataFrame:
        return self._results.read()

    def refresh(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Process new source rows. `transform` receives all source rows for a set of groups and returns their results."""
        source, by_group = self._source, self._by_group
        if by_group is not source and by_group.source_version != source.version:
            by_group.append(
                source.read(after=by_group.source_version).select(*self._inputs),
                source.version,
            )

        processed_version = self._results.source_version
        latest_version = by_group.version
        if processed_version == latest_version:
            return
        changed_keys = by_group.read(after=processed_version).select(*by_group.keys)
        if processed_version and not by_group.is_large_share(changed_keys):
            self._results.revise(
                transform(by_group.rows_of(changed_keys)),
                latest_version,
                emptied=changed_keys.distinct(),
            )
        else:
            self._results.replace(transform(by_group.read()), latest_version)
        by_group.compact()
