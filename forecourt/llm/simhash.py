"""Near-duplicate document detection using SimHash and a segment-popcount embedding.

Each fingerprint is split into segments whose popcounts form the coordinates of a grid point. Flipping one bit moves
the point by one step, so the Manhattan distance between two points is a lower bound on the Hamming distance between
their fingerprints. A range join on the grid therefore finds every near pair, and each candidate is then verified.

Fingerprints are deduplicated before the join, so any number of exact duplicates maps to a single point.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    lit,
    shiftleft,
    struct,
    xxhash64,
)

from forecourt.llm.batches import make_text_udf
from forecourt.operators.components import connected_components
from forecourt.operators.dedup import first_per_key
from forecourt.operators.joins import lookup
from forecourt.operators.skew import repartition_across_cluster
from forecourt.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Two-bit segments give 32 coordinates. Two unrelated fingerprints then fall within distance 2 with a probability of
# about 2e-11, which is less than one false positive candidate per document in a corpus of 50 billion.
SEGMENT_BITS = 2

_HASH_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: a strict majority vote per bit over the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle counts. A text with
    fewer than `shingle_words` words forms a single shingle; a null or blank text has fingerprint zero.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "value long")(
        text
    )["value"]


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return all pairs `a` < `b` of distinct `fingerprint` values within Hamming distance `max_distance`.

    Two points are within Manhattan distance d if and only if some cell is within ceil(d/2) of one and floor(d/2) of
    the other. Each point is expanded to those cells, and points that share a cell are verified by Hamming distance.
    """
    points = repartition_across_cluster(
        fingerprints.select("fingerprint"), "fingerprint"
    )
    left_cells = _cells_within(
        points, max_distance - max_distance // 2, segment_bits
    ).toDF("a", "cell")
    right_cells = _cells_within(points, max_distance // 2, segment_bits).toDF(
        "b", "cell"
    )
    is_near_pair = (col("a") < col("b")) & (
        bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    )
    # Force a sort-merge join: Spark estimates size from the input points (about 50x fewer rows) and would broadcast.
    return (
        left_cells.join(right_cells.hint("merge"), "cell")
        .filter(is_near_pair)
        .select("a", "b")
        .distinct()
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Near pairs form the edges. Null and blank texts have fingerprint zero and are matched like any others. Texts are
    not truncated. Duplicate rows each get a result, and `component_id` is null only if all ids in the component are
    null. Other columns are ignored; empty input gives empty output.
    """
    clustered = _with_component_representative(docs, shingle_words, max_distance)
    return clustered.select(
        "identity.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row, the one with the smallest id, per component of `find_near_duplicates`.

    Only the keys of dropped or repeated rows are joined to the texts, which avoids shuffling them if those are few.
    """
    clustered = _with_component_representative(docs, shingle_words, max_distance)
    key_counts = clustered.groupBy(
        "identity", (col("identity") == col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter(~col("stays") | (col("count") > 1)))
    rows = docs.select(_row_key().alias("identity"), struct("*").alias("row"))
    deduped = rows.join(duplicate_keys, "identity", "left_anti")
    if not (repeated_keys := duplicate_keys.filter("stays")).isEmpty():
        deduped = deduped.union(
            first_per_key(
                rows.join(repeated_keys, "identity", "left_semi"),
                ["identity"],
                ["identity"],
            )
        )
    return deduped.select("row.*")


def _with_component_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (`identity`), its `fingerprint` and the smallest key in its component (`first`)."""
    fingerprint_col = fingerprint(col("text"), shingle_words)
    fingerprints = materialize(
        docs.select(_row_key().alias("identity"), fingerprint_col.alias("fingerprint"))
    )
    groups = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )

    edges = materialize(find_near_pairs(groups, max_distance))
    # Avoid a broadcast: there is about one group per document, and the table would take many times its size on disk.
    groups = groups.hint("merge")
    components = connected_components(
        edges.select(explode(array("a", "b")).alias("node")).distinct(), edges
    )
    components = materialize(
        components.select(col("node").alias("fingerprint"), "component").join(
            groups, "fingerprint"
        )
    )
    min_keys = components.groupBy("component").agg(F.min("first").alias("head"))
    merged = lookup(components, min_keys, ["component"], "inner").select(
        "fingerprint", "head"
    )

    representatives = groups.join(merged, "fingerprint", "left").withColumn(
        "first", coalesce("head", "first")
    )
    return lookup(
        fingerprints, representatives.drop("head").hint("merge"), ["fingerprint"]
    )


def _row_key() -> Column:
    """Build a row key from the id and text hash that sorts by id with nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )


def _cells_within(points: DataFrame, radius: int, segment_bits: int) -> DataFrame:
    """Expand each `fingerprint` to every grid `cell` within Manhattan distance `radius` of its own.

    A cell is packed into 64 bits, with each coordinate stored at the bit offset of its segment.
    """
    shifts = range(0, 64, segment_bits)
    moves = [(0, 0), *((shift, step) for shift in shifts for step in (-1, 1))]
    moves_col = array(
        *(
            struct(lit(shift).alias("shift"), lit(step).alias("step"))
            for shift, step in moves
        )
    )

    def extract_segment(col_name: str, shift: Column) -> Column:
        return call_function("shiftrightunsigned", col_name, shift).bitwiseAND(
            (1 << segment_bits) - 1
        )

    popcounts = (
        shiftleft(
            bit_count(extract_segment("fingerprint", lit(shift))).cast("long"), shift
        )
        for shift in shifts
    )
    origin_cell = reduce(lambda acc, popcount: acc.bitwiseOR(popcount), popcounts)
    cells = points.select(
        "fingerprint", origin_cell.alias("cell"), lit(0).alias("last")
    )
    old_coord = extract_segment("cell", col("shift"))
    new_coord = old_coord + col("step")
    new_cell = col("cell").bitwiseXOR(
        call_function("shiftleft", old_coord.bitwiseXOR(new_coord), "shift")
    )
    for _ in range(radius):
        cells = (
            cells.select("*", inline(moves_col))
            .filter((col("shift") >= col("last")) & new_coord.between(0, segment_bits))
            .select("fingerprint", new_cell.alias("cell"), col("shift").alias("last"))
        )
    return cells.drop("last")


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> dict:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(fingerprint_bits, texts):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        row_bits[:] = 2 * votes > len(hashes)
    return {"value": np.packbits(fingerprint_bits).view(np.int64)}
