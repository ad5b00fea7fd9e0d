"""Bulk CSV reader with per-file headers and per-file error reporting.

Spark's CSV source applies one schema to all files by position and cannot distinguish too few fields from too many.
This module reads files as text and splits them into records and fields with Spark's regex functions.

Every reader returns one row per record, and at least one per file, with these columns:

- `source_file` and `file_modified` (epoch milliseconds), which identify the file;
- `is_record`, false for a placeholder row that only represents its file;
- `fault`, one of `PARSE_ERRORS` or null, and `missing`, the required columns absent from the header;
- the required columns as untrimmed strings, null where empty or absent.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    is_valid_utf8,
    lag,
    last,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unix_millis,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from forecourt.operators.joins import null_safe_anti_join, lookup, union_by_name
from forecourt.operators.skew import repartition_across_cluster
from forecourt.sources.files import file_sizes
from forecourt.sources.folders import Folder
from forecourt.sources.scratch import materialize

FILE_METADATA_COLUMNS = ("source_file", "file_modified")
PARSE_ERRORS = (
    "bad_encoding",
    "empty_file",
    "missing_columns",
    "broken_quoting",
    "surplus_fields",
)

MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024
# A multiline record longer than this many bytes is treated as an unclosed quote, regardless of file size.
LONGEST_MULTILINE_RECORD = 16 * 1024 * 1024
_REPARTITION_THRESHOLD_BYTES = 512 * 1024
_COMPRESSED_SUFFIX = re.compile(r"\.(gz|bz2)$")

# A quote opens a quoted field only at the start of the field; anywhere else it is a literal character. An unclosed
# quoted field extends to the end of the file.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_QUOTED_FIELD = f'{_QUOTED_FIELD_PREFIX}"'
_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?+)?+[^,\r\n]*+'
_ENDS_INSIDE_QUOTES = rf"^(?:{_FIELD},)*+{_QUOTED_FIELD_PREFIX}\z"
_NON_BLANK_RECORD = rf"(?! *+(?:[\r\n]|\z)){_FIELD}(?:,{_FIELD})*+"
_VALID_FIELD = rf'(?:{_QUOTED_FIELD}|(?!")[^,]*+)'
_VALID_RECORD = rf"^{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
# Placeholder for the lines consumed by a malformed quoted field.
_BROKEN_QUOTING_SENTINEL = '"'

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Input files have no Hadoop checksum files, and the checksum lookup fails on file names containing a colon.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class CsvFolder:
    """Reader for the CSV files in a folder that match a glob pattern (`*`, `?` and `[...]`).

    A file of up to `whole_file_bytes` is read by a single task, and its records are shuffled only if it exceeds one
    core's share of the input. Larger or compressed files are read line by line, in blocks where splittable, so there
    is no file size limit.
    """

    spark: SparkSession
    path: str
    pattern: str
    columns: Sequence[str]
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES

    def listing(self) -> dict[str, int]:
        """Return the size in bytes of each matching file, keyed by file name."""
        self._require_folder()
        return file_sizes(self.spark, self.path, self.pattern)

    def records(self, listing: dict[str, int] | None = None) -> DataFrame:
        """Parse the files currently in the folder. Pass a fresh `listing` to avoid listing the folder again."""
        sizes = self.listing() if listing is None else listing
        files_df = self._small_files(self.spark.read)
        # Spark's file sources return no rows for zero-byte files.
        if empty_files := [name for name, size in sizes.items() if size == 0]:
            empty_files_df = self.spark.createDataFrame(
                pa.table({"source_file": empty_files})
            )
            files_df = union_by_name(
                files_df, empty_files_df.withColumn("text", lit(""))
            )
        return self._split(
            sizes, files_df, lambda: self._large_file_lines(self.spark.read)
        )

    def stream(self, reader_factory: Callable[[], DataStreamReader]) -> DataFrame:
        """Stream the raw text of files as they arrive. Use `records_of` to parse each micro-batch."""
        self._require_folder()
        return union_by_name(
            self._small_files(reader_factory()),
            self._large_file_lines(reader_factory()),
        )

    def records_of(self, batch_df: DataFrame) -> DataFrame:
        is_line = col("block").isNotNull()
        return self._split(
            self.listing(), batch_df.filter(~is_line), lambda: batch_df.filter(is_line)
        )

    def _require_folder(self) -> None:
        if not Folder(self.spark, self.path).exists():
            raise FileNotFoundError(f"There is no folder {self.path}")

    def _small_files(self, reader: Reader) -> DataFrame:
        files_df = self._load(
            reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA), large=False
        )
        return files_df.select(
            *_file_metadata_columns(), col("content").cast("string").alias("text")
        )

    def _large_file_lines(self, reader: Reader) -> DataFrame:
        lines_df = self._load(
            reader.format("text").schema("text string").option("lineSep", "\n"),
            large=True,
        )
        return lines_df.select(
            *_file_metadata_columns(),
            "text",
            col("_metadata.file_block_start").alias("block"),
        )

    def _load(self, reader: Reader, large: bool) -> DataFrame:
        """Load either the large or the small top-level files. Spark applies these filters before opening a file.

        Recursive lookup is enabled only to disable partition discovery on subfolders named like `a=b`.
        """
        metadata = col("_metadata")
        depth = len(re.findall("/[^/]", Folder(self.spark, self.path).uri))
        is_top_level = regexp_count(metadata["file_path"], lit("/[^/]")) == depth + 1
        is_large = (metadata["file_size"] > self.whole_file_bytes) | metadata[
            "file_name"
        ].rlike(_COMPRESSED_SUFFIX.pattern)
        files_df = reader.load(
            self.path,
            pathGlobFilter=self.pattern,
            recursiveFileLookup=True,
            **_NO_CHECKSUM_FILES,
        )
        return files_df.filter(is_top_level & (is_large if large else ~is_large))

    def _split(
        self,
        sizes: dict[str, int],
        small_files_df: DataFrame,
        read_large_files: Callable[[], DataFrame],
    ) -> DataFrame:
        small_sizes = [
            size
            for name, size in sizes.items()
            if size <= self.whole_file_bytes and not _COMPRESSED_SUFFIX.search(name)
        ]
        threshold_bytes = max(
            sum(small_sizes) / self.spark.sparkContext.defaultParallelism,
            _REPARTITION_THRESHOLD_BYTES,
        )
        if max(small_sizes, default=0) > threshold_bytes:
            records_df = _split_and_repartition(
                small_files_df, self.columns, threshold_bytes
            )
        else:
            records_df = _split_whole_files(small_files_df, self.columns)
        if len(small_sizes) < len(sizes):
            records_df = union_by_name(
                records_df, _split_lines(read_large_files(), self.columns)
            )
        return _extract_columns(records_df, self.columns)


def parse_csv_table(
    files_df: DataFrame, name_pattern: str, columns: Sequence[str]
) -> DataFrame:
    """Parse the CSV files stored as (`file_name`, `content`) rows whose names match a LIKE pattern."""
    text_df = files_df.filter(col("file_name").like(name_pattern)).select(
        col("file_name").alias("source_file"),
        lit(None).cast("bigint").alias("file_modified"),
        col("content").alias("text"),
    )
    return _extract_columns(
        _split_and_repartition(text_df, columns, _REPARTITION_THRESHOLD_BYTES), columns
    )


def _split_and_repartition(
    files_df: DataFrame, columns: Sequence[str], threshold_bytes: float
) -> DataFrame:
    """Split whole files into records, repartitioning only files above `threshold_bytes` to reduce skew."""
    is_oversized = octet_length("text") > threshold_bytes
    repartitioned_df = repartition_across_cluster(
        _split_whole_files(files_df.filter(is_oversized), columns),
        "source_file",
        "number",
    )
    return union_by_name(
        _split_whole_files(files_df.filter(~is_oversized), columns), repartitioned_df
    )


def _file_metadata_columns() -> list[Column]:
    # The file name is percent-encoded except for plus signs, which url_decode would turn into spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return [
        file_name.alias("source_file"),
        unix_millis("_metadata.file_modification_time").alias("file_modified"),
    ]


def _split_whole_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    records = _records(concat(regexp_replace("text", r"^\ufeff", ""), lit("\n")))
    return (
        files_df.select(
            *FILE_METADATA_COLUMNS,
            is_valid_utf8("text").alias("is_utf8"),
            records.alias("records"),
        )
        .withColumn("names", _parse_header_names(get("records", 0)))
        .withColumns(_header_layout(columns))
        .select(
            "*",
            posexplode_outer(F.slice("records", 2, F.size("records"))).alias(
                "number", "record"
            ),
        )
        .drop("records", "names")
    )


def _split_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    text_df = _rejoin_quoted_lines(lines_df)
    records_df = materialize(
        text_df.withColumn("record", get(_records(col("text")), 0)).drop("text")
    )
    position = when(col("record").isNotNull(), col("position"))
    headers_df = (
        records_df.groupBy("source_file")
        .agg(
            F.min(position).alias("header_at"),
            min_by("record", position).alias("header"),
            bool_and("is_utf8").alias("is_utf8"),
        )
        .withColumn("names", _parse_header_names(col("header")))
        .withColumns(_header_layout(columns))
        .drop("header", "names")
    )
    data_record = when(col("position") > col("header_at"), col("record"))
    return lookup(records_df.drop("is_utf8"), headers_df, ["source_file"]).withColumn(
        "record", data_record
    )


def _rejoin_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Reassemble multiline records and return the `text` and `position` of each record or blank line."""
    positioned_df = _assign_record_positions(lines_df)
    keys = [*FILE_METADATA_COLUMNS, "position"]
    multiline_df = positioned_df.filter("is_part")
    is_utf8 = bool_and("is_utf8").alias("is_utf8")
    sizes_df = multiline_df.groupBy(*keys).agg(
        F.sum(octet_length("text")).alias("bytes"), is_utf8
    )
    oversized_df = materialize(
        sizes_df.filter(col("bytes") > LONGEST_MULTILINE_RECORD + len("\r\n")).drop(
            "bytes"
        )
    )
    sorted_lines = sort_array(collect_list(struct("block", "line", "text")))
    record_text = array_join(sorted_lines["text"], "").alias("text")
    return union_by_name(
        positioned_df.filter(~col("is_part")).select(*keys, "is_utf8", "text"),
        null_safe_anti_join(multiline_df, oversized_df, keys)
        .groupBy(*keys)
        .agg(is_utf8, record_text),
        oversized_df.withColumn("text", lit(_BROKEN_QUOTING_SENTINEL)),
    )


def _assign_record_positions(lines_df: DataFrame) -> DataFrame:
    """Return each line with its terminator, its record's start `position` and a multiline flag, `is_part`.

    A file block's initial quote state is unknown, so its lines are evaluated for both cases: outside quotes (0) and
    inside (1). Propagating the state again over one summary row per block then resolves each block's initial state.
    """
    terminated_lines = regexp_extract_all(
        concat("text", lit("\n")), lit(r"[^\r\n]*+(?:\r\n|\r|\n)"), 0
    )
    ends_in_quotes = (
        concat(lit(prefix), "text").rlike(_ENDS_INSIDE_QUOTES).cast("int")
        for prefix in ("", '"')
    )
    numbered_df = (
        lines_df.select(
            *FILE_METADATA_COLUMNS,
            "block",
            is_valid_utf8("text").alias("is_utf8"),
            terminated_lines.alias("lines"),
        )
        .withColumn("text", explode("lines"))
        .withColumns(
            {"line": monotonically_increasing_id(), "ends": array(*ends_in_quotes)}
        )
        .drop("lines")
    )
    block_window = Window.partitionBy("source_file", "block").orderBy("line")
    first_lines = (
        F.max(when(col("before")[state] == 0, col("line"))).over(block_window)
        for state in (0, 1)
    )
    line_states_df = materialize(
        _propagate_quote_state(numbered_df, block_window).withColumn(
            "first_line", array(*first_lines)
        )
    )

    first_line = get("first_line", "case")
    start_in_block = when(
        first_line.isNotNull(), struct("block", first_line.alias("line"))
    )
    file_window = Window.partitionBy("source_file").orderBy("block")
    block_summaries_df = line_states_df.groupBy("source_file", "block").agg(
        max_by("after", "line").alias("ends"),
        max_by("first_line", "line").alias("first_line"),
    )
    block_states_df = (
        _propagate_quote_state(block_summaries_df, file_window)
        .withColumn("case", col("before")[0])
        .withColumn(
            "earlier_start",
            F.max(start_in_block).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("source_file", "block", "case", "earlier_start")
    )
    is_multiline = get("before", "case") + get("after", "case") > 0
    joined_df = line_states_df.join(
        materialize(block_states_df), ["source_file", "block"]
    )
    return joined_df.withColumns(
        {"position": coalesce(start_in_block, "earlier_start"), "is_part": is_multiline}
    )


def _propagate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state (0 outside quotes, 1 inside) `before` and `after` each row.

    `ends` holds a row's end state for each start state; `before` and `after` are indexed by the window's initial state.
    A row sets, toggles or preserves the state, so the result is the last state set plus the toggles since, modulo 2.
    """
    from_outside = col("ends")[0]
    from_inside = col("ends")[1]
    last_reset = last(
        when(from_outside == from_inside, from_outside + col("flips")), ignorenulls=True
    ).over(window)
    states = (
        ((coalesce(last_reset, lit(initial_state)) + col("flips")) % 2).cast("int")
        for initial_state in (0, 1)
    )
    return (
        transitions_df.withColumn(
            "flips", count_if(from_outside > from_inside).over(window)
        )
        .withColumn("after", array(*states))
        .withColumn("before", coalesce(lag("after").over(window), lit([0, 1])))
        .drop("ends", "flips")
    )


def _extract_columns(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract the required columns by their positions in each file's header, and flag parse errors."""
    record = col("record")
    parse_error = (
        when(~col("is_utf8"), "bad_encoding")
        .when(col("width").isNull(), "empty_file")
        .when(col("missing").isNotNull(), "missing_columns")
        .when(record.contains('"') & ~record.rlike(_VALID_RECORD), "broken_quoting")
        .when(array_size("fields") > col("width"), "surplus_fields")
    )
    values = [
        nullif(_unquote(get("fields", col("places")[index])), lit("")).alias(name)
        for index, name in enumerate(columns)
    ]
    return (
        records_df.withColumn("record", _mask_malformed_multiline(record))
        .withColumn("fields", _fields(record))
        .select(
            *FILE_METADATA_COLUMNS,
            record.isNotNull().alias("is_record"),
            parse_error.alias("fault"),
            "missing",
            *values,
        )
    )


def _header_layout(columns: Sequence[str]) -> dict[str, Column]:
    """Derive the field count, each required column's first index and the missing columns from the header `names`."""
    missing_columns = concat_ws(
        ",", *(when(~array_contains("names", name), name) for name in columns)
    )
    return {
        "width": array_size("names"),
        "places": array(
            *(array_position("names", name).cast("int") - 1 for name in columns)
        ),
        "missing": nullif(missing_columns, lit("")),
    }


def _parse_header_names(header: Column) -> Column:
    return transform(_fields(_mask_malformed_multiline(header)), _unquote)


def _mask_malformed_multiline(record: Column) -> Column:
    is_malformed = (octet_length(record) > LONGEST_MULTILINE_RECORD) | ~record.rlike(
        _VALID_RECORD
    )
    return when(
        (record.contains("\n") | record.contains("\r")) & is_malformed,
        _BROKEN_QUOTING_SENTINEL,
    ).otherwise(record)


def _records(text: Column) -> Column:
    return regexp_extract_all(text, lit(_NON_BLANK_RECORD), 0)


def _fields(record: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD})"), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
