"""Two-pass external shuffle that splits a larger-than-memory corpus into equal shards in uniformly random order.

The first pass partitions rows into buckets by a seeded hash of id and text. The second loads one bucket at a time,
permutes it with Fisher-Yates and writes it. The concatenated buckets form a random permutation of the entire corpus.

Row statistics (16 bytes per row) are computed first to size the buckets, find their start offsets and detect duplicate
rows. Each duplicate gets its own hash, so that even heavily duplicated rows cannot overflow a bucket.
"""

import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from forecourt.operators.joins import having_key_in, null_safe_anti_join
from forecourt.operators.skew import find_skewed_keys, repartition_across_cluster
from forecourt.sources.catalog import quoted
from forecourt.sources.scratch import materialize

BUCKET_BYTES = 32 << 20

# Estimated in-memory size of a row, excluding its string and binary columns.
_ROW_BYTES = 200
_ROWS_PER_BATCH = 1000
_COPIES_PER_BLOCK = 10_000


def shuffle(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle the rows, adding a `shard` and a `slot` within that shard, numbered consecutively from 0.

    Shard sizes differ by at most one row. The order depends on the seed, the bucket size and the data, but not on the
    input partitioning, so task retries are deterministic. Each output partition holds one bucket, in order.

    Duplicate texts and rows are shuffled like any others. Null, empty and long texts are preserved, as are null ids.
    Existing `shard` and `slot` columns are replaced. Empty input produces empty output.
    """
    keyed, row_stats = _assign_shuffle_keys(docs.drop("shard", "slot"), seed)
    num_buckets = max(
        shards, -(-(row_stats.agg(F.sum("weight")).first()[0] or 0) // bucket_bytes)
    )
    bucket = pmod("draw", lit(num_buckets)).cast("int").alias("bucket")

    bucket_counts = row_stats.groupBy(bucket).count().toArrow()
    sizes = np.zeros(num_buckets, np.int64)
    sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    starts = docs.sparkSession.sparkContext.broadcast(np.cumsum(sizes) - sizes)

    bucketed = keyed.select("*", bucket).repartitionById(num_buckets, "bucket")
    schema = StructType([keyed.schema["row"], StructField("position", LongType())])
    permuted = bucketed.mapInArrow(partial(_permute_bucket, seed, starts), schema)

    num_rows = max(1, int(sizes.sum()))
    shard = expr(f"position * {shards} div {num_rows}")
    shard_start = expr(f"(shard * {num_rows}L + {shards - 1}) div {shards}")
    sharded = permuted.withColumn("shard", shard.cast("int"))
    return sharded.select(
        "row.*", "shard", (col("position") - shard_start).alias("slot")
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the result of `shuffle` to a new directory as Parquet and return a DataFrame that reads it back.

    Each shard is a `shard=N` subdirectory. Reading its files in part number order yields its rows sorted by slot.
    """
    shuffled = shuffle(docs, shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return (
        docs.sparkSession.read.schema(shuffled.schema)
        .parquet(output_dir)
        .to(shuffled.schema.toNullable())
    )


def fisher_yates(size: int, rng: random.Random) -> list[int]:
    """Return a uniformly random permutation of `range(size)`."""
    order = list(range(size))
    for i in range(size - 1, 0, -1):
        j = rng.randrange(i + 1)
        order[i], order[j] = order[j], order[i]
    return order


def _assign_shuffle_keys(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return each full `row` with its own random shuffle key (`draw`), and a table of row sizes (`weight`) by key."""
    shuffle_key = xxhash64(lit(seed), "doc_id", "text")
    keyed = docs.select(
        shuffle_key.alias("draw"),
        _estimate_row_bytes(docs).alias("weight"),
        struct("*").alias("row"),
    )
    row_stats = materialize(keyed.drop("row"))
    if (
        duplicate_keys := find_skewed_keys(row_stats, ["draw"], most_rows=1)
    ) is not None:
        rekeyed = _rekey_duplicates(having_key_in(keyed, duplicate_keys, ["draw"]))
        keyed = null_safe_anti_join(keyed, duplicate_keys, ["draw"]).union(rekeyed)
        row_stats = materialize(
            null_safe_anti_join(row_stats, duplicate_keys, ["draw"]).union(
                rekeyed.drop("row")
            )
        )
    return keyed.drop("weight"), row_stats


def _estimate_row_bytes(docs: DataFrame) -> Column:
    """Estimate the number of bytes a row occupies in a bucket."""
    sizes = (
        octet_length(quoted(name))
        for name, dtype in docs.dtypes
        if dtype in ("string", "binary")
    )
    return sum((coalesce(size, lit(0)) for size in sizes), lit(_ROW_BYTES).cast("long"))


def _rekey_duplicates(duplicates: DataFrame) -> DataFrame:
    """Assign new shuffle keys by hashing all columns and the copy number.

    Identical rows are aggregated into a count before the shuffle and exploded in blocks, so no task handles them all.
    """
    counts = materialize(
        duplicates.groupBy(
            xxhash64("draw", to_json("row")).alias("draw"), "weight", "row"
        ).count()
    )
    blocks = counts.withColumn(
        "first", explode(sequence(lit(1), "count", lit(_COPIES_PER_BLOCK)))
    )
    copy_numbers = sequence(
        "first", least(col("first") + (_COPIES_PER_BLOCK - 1), "count")
    )
    copies = repartition_across_cluster(blocks, "draw", "first").withColumn(
        "copy", explode(copy_numbers)
    )
    return copies.select(xxhash64("draw", "copy").alias("draw"), "weight", "row")


def _permute_bucket(
    seed: int, starts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Permute a bucket's rows and add their global `position`. Rows are sorted first because input order can vary."""
    if not (buffered := list(batches)):
        return
    rows = pa.concat_batches(buffered)
    buffered.clear()
    bucket = rows["bucket"][0].as_py()
    order = np.argsort(rows["draw"].to_numpy())[
        fisher_yates(len(rows), random.Random(f"{seed}/{bucket}"))
    ]
    for offset in range(0, len(order), _ROWS_PER_BATCH):
        indices = order[offset : offset + _ROWS_PER_BATCH]
        positions = starts.value[bucket] + offset + np.arange(len(indices))
        yield pa.record_batch({"row": rows["row"].take(indices), "position": positions})
