"""Helpers for running vectorized text processing inside Spark tasks in size-bounded slices.

A Python worker retains the memory allocated for its largest batch, so these helpers lower the session's Arrow batch
size limit to 4 MiB. Code that allocates several values per character needs even smaller inputs, so each batch is
further sliced by text size in bytes. Texts are passed as UTF-8 bytes, with nulls converted to empty bytes.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
_ROW_BYTES = 256

Fields = Mapping[str, pa.Array | np.ndarray | list]


def make_text_udf(func: Callable[..., Fields], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, plus any extra columns, to a struct with the given DDL schema.

    `func` receives each slice's texts and extra arrays, and must return one value per text for every field.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *extras = columns
        results = (
            func(_as_bytes(texts[slc]), *(extra[slc] for extra in extras))
            for slc in _iter_slices(texts, SLICE_BYTES)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes], pa.RecordBatch], Fields],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice to any number of output rows. `func` receives the slice's `text` column and the slice itself."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slc in _iter_slices(batch["text"], slice_bytes):
                yield pa.record_batch(
                    func(_as_bytes(batch["text"][slc]), batch[slc]), arrow_schema
                )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, spark_schema)


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless the session already configures one explicitly."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
        if end > start
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
