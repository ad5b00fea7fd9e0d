"""Parquet tables with atomic writes."""

import math
import re
from collections import deque
from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources.catalog import quoted
from forecourt.sources.folders import Folder, NewFolder

MAX_COMMITS = 16
COMPRESSION = "zstd"

_COMMIT_NAME_PATTERN = re.compile(r"v(\d+)-(append|replace)(?:-from-v(\d+))?")


class Commit(NamedTuple):
    """Metadata for a single table write."""

    version: int
    replaces: bool
    source_version: int
    name: str


class Table:
    """A Parquet table stored as a folder with one subfolder per commit.

    A write is committed once Spark creates its `_SUCCESS` marker, and committed data is immutable. A job can
    therefore safely stop at any point, or overwrite the table it is reading. A table supports one writer at a time
    and is empty until its first commit.

    A derived table can record its source table's version in each commit, so that the next refresh reads only the
    data added to the source since then.

    A commit written by this instance is deleted `most_commits` writes after it is superseded, which gives active
    readers time to finish. Nothing else is ever deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        most_commits: int = MAX_COMMITS,
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._folder = Folder(spark, path)
        self._most_commits = most_commits
        self._own_live: list[NewFolder] = []
        self._own_superseded: deque[tuple[int, NewFolder]] = deque()

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""
        return next((commit.version for commit in self.live_commits()), 0)

    @property
    def source_version(self) -> int:
        """The source table version recorded in the latest commit, or 0 if unknown."""
        return next((commit.source_version for commit in self.live_commits()), 0)

    @property
    def last_write_uri(self) -> str:
        return f"{self._folder.uri}/{next(self.live_commits()).name}"

    def read(self, after: int = 0, until: float = math.inf) -> DataFrame:
        """Read the current snapshot, optionally limited to commits with `after < version <= until`."""
        commits = takewhile(lambda commit: commit.version > after, self.live_commits())
        return self._scan(
            [
                f"{self.path}/{commit.name}"
                for commit in commits
                if commit.version <= until
            ],
            self.schema,
        )

    def append(self, df: DataFrame, source_version: int = 0) -> None:
        """Append `df` to the table, matching columns by name."""
        self._write(df, "append", source_version)

    def replace(self, df: DataFrame, source_version: int = 0) -> None:
        """Overwrite the table with `df`."""
        self._write(df, "replace", source_version)

    def compact(self, read_snapshot: Callable[[], DataFrame] | None = None) -> None:
        """Compact the live commits into one if there are more than `most_commits`, using `read_snapshot` if given.

        The version is unchanged, so an up-to-date incremental reader sees no new data.
        """
        commits = list(self.live_commits())
        if len(commits) > self._most_commits and self._attempts()[0] == commits[0]:
            self._write(
                (read_snapshot or self.read)(),
                "replace",
                commits[0].source_version,
                commits[0].version,
            )

    def live_commits(self) -> Iterator[Commit]:
        """Yield the commits in the current snapshot, newest first."""
        for commit in self._attempts():
            if self._folder.contains(f"{commit.name}/_SUCCESS"):
                yield commit
                if commit.replaces:
                    return

    def superseded(self) -> list[str]:
        """Return the paths of overwritten and failed writes, which a retention policy may delete once unused."""
        live_commits = list(self.live_commits())
        older_commits = (
            commit
            for commit in self._attempts()
            if live_commits and commit < live_commits[0]
        )
        return [
            f"{self.path}/{commit.name}"
            for commit in older_commits
            if commit not in live_commits
        ]

    def _attempts(self) -> list[Commit]:
        """Return all write attempts, committed or not, newest first."""
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self._folder.names())
        )
        commits = (
            Commit(int(match[1]), match[2] == "replace", int(match[3] or 0), match[0])
            for match in matches
        )
        return sorted(commits, reverse=True)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).filter("false")
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        return df.write

    def _write(
        self, df: DataFrame, mode: str, source_version: int, version: int | None = None
    ) -> None:
        version = (
            version
            or max((commit.version for commit in self._attempts()), default=0) + 1
        )
        commit_name = f"v{version:06d}-{mode}" + (
            f"-from-v{source_version:06d}" if source_version else ""
        )
        folder = NewFolder(self.spark, f"{self.path}/{commit_name}")
        writer = self._writer(
            df.select(*map(quoted, self.schema.names)).to(self.schema), mode
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(folder.uri, compression=COMPRESSION)

        if mode == "replace":
            self._own_superseded.extend(
                (version, old_folder) for old_folder in self._own_live
            )
            self._own_live.clear()
        self._own_live.append(folder)
        while (
            self._own_superseded
            and self._own_superseded[0][0] <= version - self._most_commits
        ):
            self._own_superseded.popleft()[1].discard()
