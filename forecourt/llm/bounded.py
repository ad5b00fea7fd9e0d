"""Samples and subsets with a guaranteed size limit, making them safe to collect or broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from forecourt.operators.dedup import first_per_key
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize

# Per-row overhead added to the text size, so that a byte limit also bounds the row count.
_ROW_BYTES = 100


def sample_by_id(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most `max_rows` rows by hashing `doc_id`, so the result is independent of partitioning.

    The input is prefiltered to a small multiple of `max_rows`, and only those candidates are sorted.
    """
    id_hash = xxhash64(lit(seed), "doc_id")
    candidates = df.filter(
        pmod(id_hash, lit(max(1, df.count() // (2 * max_rows)))) == 0
    )
    return candidates.orderBy(id_hash, *df.columns).limit(max_rows)


def label_sample(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct `doc_id` values with their binary `label`, and add a broadcast hint.

    Rows with a null id or a label other than 0 or 1 are dropped. If an id has both labels, 1 takes precedence.
    """
    valid = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .filter(col("label").isin(0, 1))
    )
    return broadcast(
        materialize(
            sample_by_id(
                valid.groupBy("doc_id").agg(F.max("label").alias("label")), max_rows
            )
        )
    )


def select_top_within_budget(
    df: DataFrame, priority: Column, key: str, budget: int, weight: Column | None = None
) -> DataFrame:
    """Select the highest-priority rows whose total `weight` (1 per row by default) is at most `budget`.

    `priority` must be positive. To avoid sorting the rows, the cutoff comes from a histogram of narrow priority
    buckets, subdivided by a hash of the key.
    """
    bucket = floor(log2(priority) * 8) * 16 + pmod(xxhash64(key), lit(16))
    histogram = df.groupBy(bucket.alias("band")).agg(
        F.sum(lit(1) if weight is None else weight)
    )
    total_weight = 0
    for bucket_id, bucket_weight in sorted(histogram.collect(), reverse=True):
        total_weight += bucket_weight
        if total_weight > budget:
            return df.filter(bucket > bucket_id)
    return df


def sample_balanced_texts(docs: DataFrame, label_col: str, max_bytes: int) -> DataFrame:
    """Return a hash-based stratified sample of distinct, untruncated texts with non-null labels, up to `max_bytes`.

    Each label gets roughly the same number of bytes, or all of its texts if it has fewer. Texts are selected in
    ascending order of expected offset: the number of bytes with the same label expected to precede them in hash order.
    """
    labelled = docs.select(label_col, "text", xxhash64("text").alias("draw")).dropna()
    sizes = labelled.select(
        label_col, "draw", (octet_length("text") + _ROW_BYTES).alias("bytes")
    )
    stats = materialize(sizes.filter(col("bytes") <= max_bytes).distinct())
    stats = lookup(
        stats,
        materialize(stats.groupBy(label_col).agg(F.sum("bytes").alias("total"))),
        [label_col],
        "inner",
    )
    expected_offset = (shiftrightunsigned("draw", 1) + 1.0) / 2.0**63 * col("total")
    selected = select_top_within_budget(
        stats, 1 / expected_offset, "draw", max_bytes, col("bytes")
    ).select(label_col, "draw")
    sample = labelled.join(broadcast(selected), [label_col, "draw"], "left_semi")
    return first_per_key(sample, [label_col, "draw"], ["text"]).drop("draw")
