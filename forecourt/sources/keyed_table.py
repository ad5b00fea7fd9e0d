"""Tables hash-bucketed by key, so that update cost scales with the affected rows rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod
from pyspark.sql.types import IntegerType, StructField, StructType

from forecourt.operators.dedup import first_per_key
from forecourt.operators.joins import having_key_in, null_safe_anti_join, union_by_name
from forecourt.sources.folders import Folder
from forecourt.sources.table import MAX_COMMITS, Commit, Table

PARTITIONS = 8
_NUM_SLOTS = 4096
_MAX_LISTED_SLOTS = 256
# Once a batch reaches this fraction of the table size, filtering by key moves more data than it saves.
_LARGE_FRACTION = 0.25


class KeyedTable(Table):
    """A table whose rows are hashed by `keys` into 4,096 buckets, called slots.

    All files are sorted by slot, so lookups can use Parquet statistics to skip pages. The base snapshot (the latest
    overwrite or compaction) is also partitioned by groups of slots, which allows partition pruning. The few later
    appends are not worth partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        most_commits: int = MAX_COMMITS,
    ):
        super().__init__(spark, path, schema, most_commits)
        self.keys = list(keys)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `keys_df`."""
        if not self.version:
            return self.read()
        keys_df = keys_df.to(StructType([self.schema[key] for key in self.keys]))
        slots = keys_df.select(collect_set(self._slot())).first()[0]
        folders = [
            folder
            for commit in self.live_commits()
            for folder in self._folders_of(commit, slots)
        ]
        stored_df = self._scan(
            folders, StructType([*self.schema, StructField("slot", IntegerType())])
        )
        if len(slots) <= _MAX_LISTED_SLOTS:
            stored_df = stored_df.filter(col("slot").isin(slots))
        return having_key_in(stored_df.drop("slot"), keys_df.distinct(), self.keys)

    def is_large_share(self, df: DataFrame) -> bool:
        """Return whether `df` is large enough, relative to the table, to justify a full table scan."""
        return df.count() >= _LARGE_FRACTION * self.read().count()

    def rows_covering(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of `rows_of(keys_df)`: the matching rows for a small batch, all rows for a large one."""
        return (
            self.read()
            if not self.version or self.is_large_share(keys_df)
            else self.rows_of(keys_df)
        )

    def append_unseen(self, df: DataFrame) -> None:
        """Append the distinct rows that are not already stored, so that replaying a batch is idempotent."""
        combined_df = union_by_name(
            df, self.rows_covering(df).withColumn("_stored", lit(True))
        )
        distinct_df = combined_df.groupBy(*self.schema.names).agg(
            F.max("_stored").alias("_stored")
        )
        self.append(distinct_df.filter(col("_stored").isNull()))

    def _slot(self) -> Column:
        return pmod(F.hash(*self.keys), lit(_NUM_SLOTS))

    def _folders_of(self, commit: Commit, slots: list[int]) -> list[str]:
        commit_path = f"{self.path}/{commit.name}"
        if not commit.replaces:
            return [commit_path]
        partition_names = {f"part={slot % PARTITIONS}" for slot in slots}
        return [
            f"{commit_path}/{name}"
            for name in Folder(self.spark, commit_path).names()
            if name in partition_names
        ]

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        bucketed_df = df.withColumn("slot", self._slot())
        if mode == "append":
            return bucketed_df.sortWithinPartitions("slot").write
        partitioned_df = bucketed_df.withColumn("part", col("slot") % PARTITIONS)
        return partitioned_df.sortWithinPartitions("part", "slot").write.partitionBy(
            "part"
        )


class VersionedTable:
    """A merge-on-read keyed table that upserts by appending a new revision of each affected key.

    Reads return the latest revision per key. Older revisions are compacted away once `most_commits` is exceeded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        most_commits: int = MAX_COMMITS,
    ):
        self._log = KeyedTable(
            spark,
            path,
            f"{schema}, revision bigint, is_blank boolean",
            keys,
            most_commits,
        )

    @property
    def source_version(self) -> int:
        return self._log.source_version

    def read(self) -> DataFrame:
        """Return all current rows. Only appended revisions are ranked; the base snapshot is anti-joined to them."""
        *revisions, base_version = [
            commit.version for commit in self._log.live_commits()
        ] or [0]
        if not revisions:
            return self._present(self._log.read())
        updates_df = self._log.read(after=base_version)
        unchanged_df = null_safe_anti_join(
            self._log.read(until=base_version), updates_df, self._log.keys
        )
        return self._present(
            union_by_name(unchanged_df, self._last_revisions(updates_df))
        )

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        return self._present(self._last_revisions(self._log.rows_of(keys_df)))

    def last_revised(self) -> DataFrame | None:
        """Return the rows of the latest commit, or None if it was an overwrite or there are no commits."""
        latest = next(self._log.live_commits(), None)
        return (
            None
            if latest is None or latest.replaces
            else self._present(self._log.read(after=latest.version - 1))
        )

    def replace(self, df: DataFrame, source_version: int = 0) -> None:
        self._log.replace(self._as_revision(df, 0), source_version)

    def revise(
        self, df: DataFrame, source_version: int, emptied: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key. Existing rows for the keys in `emptied` are deleted even if `df` has no replacement."""
        self._log.compact(lambda: self._as_revision(self.read(), 0))
        revision = self._log.version + 1
        tombstones = (
            []
            if emptied is None
            else [self._as_revision(emptied, revision, is_blank=True)]
        )
        self._log.append(
            union_by_name(self._as_revision(df, revision), *tombstones), source_version
        )

    @staticmethod
    def _as_revision(df: DataFrame, revision: int, is_blank: bool = False) -> DataFrame:
        return df.withColumns({"revision": lit(revision), "is_blank": lit(is_blank)})

    def _last_revisions(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self._log.keys, [desc("revision")], with_ties=True)

    @staticmethod
    def _present(df: DataFrame) -> DataFrame:
        return df.filter(~col("is_blank")).drop("revision", "is_blank")
