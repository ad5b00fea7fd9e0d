"""Validation and cleaning of records from incoming address files.

A record with an invalid id, customer id or timestamp is dropped individually. An error that makes the whole export
unreliable rejects that file without affecting the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.parsing import is_fraction, typed_timestamp, whole_number
from forecourt.functions.text import null_if_in, strip_white_space, title_case
from forecourt.functions.times import nearest_millisecond
from forecourt.operators.joins import null_safe_anti_join, lookup
from forecourt.schemas import ADDRESS_MAX_LENGTHS, VERSION_COLUMNS
from forecourt.sources import csv_files
from forecourt.sources.csv_files import FILE_METADATA_COLUMNS, CsvFolder
from forecourt.sources.scratch import materialize

FILE_PATTERN = "customer_addresses_*.csv"

# File rejection reasons in priority order; the first that applies is reported.
REJECTION_REASONS = (*csv_files.PARSE_ERRORS, "fractional_id", "too_long")

# Strings that spreadsheets and export tools use for missing values.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def open_input_folder(
    spark: SparkSession, input_dir: str, pattern: str = FILE_PATTERN
) -> CsvFolder:
    """Return a `CsvFolder` for the pending address files in `input_dir`."""
    return CsvFolder(spark, input_dir, pattern, VERSION_COLUMNS)


def parse_file_records(files_df: DataFrame) -> DataFrame:
    """Parse address records from a DataFrame that holds one file per row."""
    return csv_files.parse_csv_table(
        files_df, FILE_PATTERN.replace("_", r"\_").replace("*", "%"), VERSION_COLUMNS
    )


def filter_readable_records(df: DataFrame) -> DataFrame:
    """Return the raw string records of files that are well-formed and have all required columns."""
    records_df = materialize(df)
    bad_files_df = records_df.dropna(subset=["fault"]).select("source_file").distinct()
    return null_safe_anti_join(
        records_df.filter("is_record"), bad_files_df, ["source_file"]
    ).select("source_file", *VERSION_COLUMNS)


def validate(df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the id and timestamp columns, and add a `verdict` column holding `valid` or the validation error."""
    validation_status = (
        when(col("has_fraction"), "fractional_id")
        .when(col("id").isNull(), "bad_id")
        .when(col("customer_id").isNull(), "bad_customer_id")
        .when(col("created_at").isNull(), "bad_created_at")
        .otherwise("valid")
    )
    parsed_columns = {
        "has_fraction": is_fraction(col("id")) | is_fraction(col("customer_id")),
        "id": whole_number(col("id")),
        "customer_id": whole_number(col("customer_id")),
        "created_at": typed_timestamp("created_at", time_formats),
    }
    return (
        df.withColumns(parsed_columns)
        .withColumn("verdict", validation_status)
        .drop("has_fraction")
    )


def prepare_records(df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Validate, clean and deduplicate each file's records, adding `is_valid` and any file-level `fault`.

    Deduplication runs before timestamps are rounded to milliseconds, so records that differ only at sub-millisecond
    precision are both kept.
    """
    return (
        _validate_and_clean(df, time_formats)
        .select(
            *FILE_METADATA_COLUMNS, "missing", "fault", "is_valid", *VERSION_COLUMNS
        )
        .distinct()
        .withColumn("created_at", nearest_millisecond(col("created_at")))
    )


def get_invalid_records(df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Return the raw records the sender must correct, each with its error (`problem`) and count (`copies`).

    `rejects_file` indicates whether the error rejects the whole file. A header error is reported as one blank row.
    """
    is_header_level = col("missing").isNotNull() | ~col("is_record")
    validated_df = _validate_and_clean(
        df.withColumn("written", when(~is_header_level, struct(*VERSION_COLUMNS))),
        time_formats,
    )
    error = coalesce("fault", when(~is_header_level & ~col("is_valid"), col("verdict")))
    annotated_df = validated_df.select(
        "source_file",
        error.alias("problem"),
        col("fault").isNotNull().alias("rejects_file"),
        "written.*",
    )
    invalid_df = materialize(annotated_df).dropna(subset=["problem"])
    return invalid_df.groupBy(invalid_df.columns).agg(count("*").alias("copies"))


def summarize_files(validated_df: DataFrame) -> DataFrame:
    """Return one row per file with its status, rejection reason, valid row count and record checksum."""
    reasons = lit(list(REJECTION_REASONS))
    first_reason = get(
        reasons, F.min(array_position(reasons, col("fault"))).cast("int") - 1
    )
    summary_df = validated_df.groupBy(*FILE_METADATA_COLUMNS, "missing").agg(
        first_reason.alias("reason"),
        count_if("is_valid").alias("row_count"),
        bit_xor(xxhash64(*VERSION_COLUMNS)).alias("file_checksum"),
    )
    return summary_df.withColumns(
        {
            "status": when(is_accepted(), "accepted").otherwise("rejected"),
            "row_count": when(is_accepted(), col("row_count")).otherwise(0),
        }
    )


def is_accepted() -> Column:
    """Return a predicate that matches accepted files in the output of `summarize_files`."""
    return col("reason").isNull()


def get_valid_records(validated_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the valid records of the given files, joined with all columns of `files_df`."""
    return lookup(
        validated_df.filter("is_valid").select(*VERSION_COLUMNS, "source_file"),
        files_df,
        ["source_file"],
        "inner",
    )


def normalize(df: DataFrame) -> DataFrame:
    """Return the cleaned address versions from accepted files, each with its `source_file`."""
    validated_df = materialize(prepare_records(df))
    return get_valid_records(
        validated_df,
        materialize(
            summarize_files(validated_df).filter(is_accepted()).select("source_file")
        ),
    )


def _validate_and_clean(df: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    """Parse and clean every record, adding `verdict`, `is_valid` and any `fault`."""
    stripped_columns = {
        name: strip_white_space(coalesce(null_if_in(col(name), *NULL_TOKENS), lit("")))
        for name in ADDRESS_MAX_LENGTHS
    }
    is_valid = col("verdict") == "valid"
    is_too_long = (
        greatest(
            *(length(name) - max_len for name, max_len in ADDRESS_MAX_LENGTHS.items())
        )
        > 0
    )
    file_error = when(col("verdict") == "fractional_id", "fractional_id").when(
        is_valid & is_too_long, "too_long"
    )
    return (
        validate(df, time_formats)
        .withColumns(stripped_columns)
        .withColumns({"city": title_case("city"), "province": title_case("province")})
        .withColumns({"is_valid": is_valid, "fault": coalesce("fault", file_error)})
    )
