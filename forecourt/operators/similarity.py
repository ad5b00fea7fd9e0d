"""Exact text similarity joins within blocks, without an all-pairs comparison.

`group_by_text` deduplicates identical texts, `edit_distance_join` or `ngram_jaccard_join` pairs the groups, and
`expand_to_record_pairs` expands group pairs into record pairs. Both joins generate a few signatures per text, such
that similar texts are guaranteed to share at least one, and compare only texts that share a signature.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from forecourt.operators.joins import (
    having_key_in,
    null_safe_anti_join,
    lookup,
    union_by_name,
)
from forecourt.operators.skew import find_skewed_keys, repartition_across_cluster
from forecourt.sources.scratch import materialize

# A segment shared by more texts than this is not selective enough, so those texts use deletion signatures instead.
COMMON_SEGMENT_THRESHOLD = 32
# Blocks of up to this many texts are matched within one task; larger blocks have their signatures shuffled.
SMALL_BLOCK_THRESHOLD = 5_000
# Large groups of identical texts are paired in tiles of about this many records.
TILE_RECORDS = 256
# Maximum CoveringLSH radius (number of differing elements) per part. Costs 2 ** (radius + 1) - 1 signatures.
_COVER_RADIUS = 6


def group_by_text(records: DataFrame) -> DataFrame:
    """Group records with a unique `id` by `block` and `text`. `group` is the minimum id and `size` the record count."""
    groups = (
        records.dropna()
        .groupBy("block", "text")
        .agg(F.min("id").alias("group"), count("*").alias("size"))
    )
    return materialize(groups)


def edit_distance_join(
    groups: DataFrame,
    max_edits: int,
    max_segment_freq: int = COMMON_SEGMENT_THRESHOLD,
    small_block: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return all group pairs `a`, `b` within a block whose Levenshtein distance, `edits`, is at most `max_edits`.

    When a text is split into `max_edits + 1` segments, at least one is unedited, so a similar text contains it near
    the same position (Pass-Join; Li, Deng, Wang and Feng, VLDB 2011). Texts that share a high-frequency segment,
    such as a common first name, are matched on deletion signatures instead.
    """
    large_blocks = find_skewed_keys(groups, ["block"], small_block)
    if large_blocks is None:
        segment_matches = _candidates_within_partitions(
            groups, max_edits, max_segment_freq
        )
    else:
        segment_matches = union_by_name(
            _candidates_within_partitions(
                null_safe_anti_join(groups, large_blocks, ["block"]),
                max_edits,
                max_segment_freq,
            ),
            _candidates_across_partitions(
                having_key_in(groups, large_blocks, ["block"]),
                max_edits,
                max_segment_freq,
            ),
        )
    segment_matches = materialize(segment_matches)

    candidates = segment_matches.filter(col("group_b").isNotNull())
    fallback_ids = segment_matches.filter(col("group_b").isNull()).select(
        col("group_a").alias("group")
    )
    if not fallback_ids.isEmpty():
        fallback_groups = groups.join(fallback_ids.hint("merge"), "group", "left_semi")
        candidates = union_by_name(
            candidates,
            _self_join_on_signature(
                _deletion_signatures(
                    repartition_across_cluster(fallback_groups, "text"), max_edits
                )
            ),
        )
    edit_distance = levenshtein("a.text", "b.text")
    return (
        _group_pairs(candidates, groups)
        .withColumn("edits", edit_distance)
        .filter(col("edits") <= max_edits)
    )


def ngram_jaccard_join(
    groups: DataFrame, threshold: Fraction, width: int = 3
) -> DataFrame:
    """Return all group pairs `a`, `b` within a block whose `similarity` is at least `threshold`.

    `similarity` is the Jaccard similarity of the texts' sets of `width`-character n-grams; no text may be shorter
    than `width`. Similar sets differ in few elements, and covering signatures find all such pairs (CoveringLSH; Pagh,
    SODA 2016). Each retains about half of a set, which is not selective enough for small sets, so those use subset
    signatures instead.
    """

    def extract_ngrams(text_column: str) -> Column:
        return array_distinct(
            regexp_extract_all(text_column, lit(f"(?s)(?=(.{{{width}}}))."), 1)
        )

    hashes = transform(extract_ngrams("text"), lambda ngram: xxhash64(ngram))
    ngram_sets = repartition_across_cluster(groups, "group").select(
        "group", "block", hashes.alias("hashes")
    )
    # Sets that share at most this many elements are similar only if each has at most two additional elements.
    max_overlap = (
        math.ceil(3 * threshold / (1 - threshold)) - 1 if threshold < 1 else 2**31
    )
    signatures = union_by_name(
        _subset_signatures(ngram_sets, threshold, max_overlap),
        _covering_signatures(
            ngram_sets.filter(F.size("hashes") > max_overlap), threshold
        ),
    )
    intersection_size = col("shared")
    union_size = col("either")
    return (
        _group_pairs(_self_join_on_signature(signatures), groups)
        .withColumns(
            {"grams_a": extract_ngrams("a.text"), "grams_b": extract_ngrams("b.text")}
        )
        .withColumn("shared", F.size(array_intersect("grams_a", "grams_b")))
        .withColumn("either", F.size("grams_a") + F.size("grams_b") - intersection_size)
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select("a", "b", (intersection_size / union_size).alias("similarity"))
    )


def expand_to_record_pairs(
    records: DataFrame,
    groups: DataFrame,
    group_pairs: DataFrame,
    tile_records: int = TILE_RECORDS,
) -> DataFrame:
    """Expand group pairs into all record pairs with `id_a` < `id_b`, keeping each pair's other columns."""

    def count_tiles(size_column: str) -> Column:
        return ceil(col(size_column) / tile_records)

    ids_by_tile = (
        lookup(records, groups, ["block", "text"], "inner")
        .groupBy("group", pmod(xxhash64("id"), count_tiles("size")).alias("tile"))
        .agg(collect_list("id"))
    )
    score_columns = [name for name in group_pairs.columns if name not in ("a", "b")]
    tile_pairs = group_pairs
    for side in "ab":
        tile_pairs = tile_pairs.withColumn(f"group_{side}", col(f"{side}.group"))
        tile_pairs = tile_pairs.withColumn(
            f"tile_{side}", explode(sequence(lit(0), count_tiles(f"{side}.size") - 1))
        )
        join_keys = [f"group_{side}", f"tile_{side}"]
        tile_pairs = lookup(
            tile_pairs, ids_by_tile.toDF(*join_keys, f"ids_{side}"), join_keys, "inner"
        )
    return (
        repartition_across_cluster(
            tile_pairs.drop("a", "b"), "group_a", "tile_a", "group_b", "tile_b"
        )
        .withColumn("one", explode("ids_a"))
        .withColumn("other", explode("ids_b"))
        .filter((col("group_a") != col("group_b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("id_a"),
            greatest("one", "other").alias("id_b"),
            *score_columns,
        )
    )


def _candidates_within_partitions(
    groups: DataFrame, max_edits: int, max_segment_freq: int
) -> DataFrame:
    """Return candidate pairs `group_a`, `group_b` sharing a segment; `group_b` is null for high-frequency segments.

    Texts are partitioned by block before signature generation, so their many signatures are never shuffled.
    """
    texts = repartition_across_cluster(
        groups.select("group", "text", xxhash64("block").alias("block")), "block"
    )
    signature_window = Window.partitionBy("signature", "block")
    is_rare = col("holders") <= max_segment_freq
    return (
        _segment_signatures(texts, max_edits)
        .withColumns(
            {
                "holders": count_if("is_own").over(signature_window),
                "visitors": count("*").over(signature_window),
            }
        )
        .filter((col("holders") > 0) & (col("visitors") > 1))
        .withColumn(
            "others",
            collect_list(when(col("is_own") & is_rare, col("group"))).over(
                signature_window
            ),
        )
        .withColumn("other", explode_outer("others"))
        .filter(~col("group").eqNullSafe(col("other")))
        .select(least("group", "other"), when(is_rare, greatest("group", "other")))
        .toDF("group_a", "group_b")
    )


def _candidates_across_partitions(
    groups: DataFrame, max_edits: int, max_segment_freq: int
) -> DataFrame:
    """Return candidates like `_candidates_within_partitions`, using a signature join to handle blocks of any size."""
    signatures = _segment_signatures(
        repartition_across_cluster(groups, "group"), max_edits
    )
    probes, segments = (
        df.select("group", "signature")
        for df in (signatures, signatures.filter("is_own"))
    )
    frequent_signatures = find_skewed_keys(segments, ["signature"], max_segment_freq)
    if frequent_signatures is None:
        return _join_on_signature(probes, segments)
    return union_by_name(
        _join_on_signature(
            probes, segments.join(frequent_signatures, "signature", "left_anti")
        ),
        having_key_in(probes, frequent_signatures, ["signature"]).select(
            col("group").alias("group_a")
        ),
    )


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    matches = lookup(
        left, right.withColumnRenamed("group", "other"), ["signature"], "inner"
    )
    pairs = matches.filter(col("group") != col("other"))
    return pairs.select(
        least("group", "other").alias("group_a"),
        greatest("group", "other").alias("group_b"),
    )


def _self_join_on_signature(signatures: DataFrame) -> DataFrame:
    """Return group pairs that share a signature. Nearly all signatures are unique and are dropped before the join."""
    flagged = signatures.groupBy("signature").agg(
        (F.min("group") < F.max("group")).alias("is_shared")
    )
    shared_signatures = materialize(flagged.filter("is_shared").select("signature"))
    candidate_rows = materialize(
        having_key_in(signatures, shared_signatures, ["signature"]).distinct()
    )
    return _join_on_signature(candidate_rows, candidate_rows)


def _group_pairs(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Return candidate pairs as structs `a` and `b`, plus a self-pair for each group with multiple records."""
    pairs = candidates.distinct()
    for side in "ab":
        details = groups.select(
            col("group").alias(f"group_{side}"), struct("*").alias(side)
        )
        pairs = lookup(pairs, details, [f"group_{side}"], "inner")
    self_pairs = groups.filter(col("size") > 1).select(
        struct("*").alias("a"), struct("*").alias("b")
    )
    return (
        pairs.filter(col("a.block") == col("b.block"))
        .select("a", "b")
        .unionByName(self_pairs)
    )


def _segment_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate a signature for each substring that could be a segment of a similar text.

    Each substring is at the position of segment `number` in a text `shorter_by` characters shorter, offset by `shift`.
    `is_own` marks the segments of the text itself.
    """
    edit_range = range(max_edits + 1)
    probe_specs = [
        (length_diff, segment_index, shift)
        for length_diff in edit_range
        for segment_index in edit_range
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    specs_sql = ", ".join(
        f"struct({length_diff}, {segment_index}, {shift})"
        for length_diff, segment_index, shift in probe_specs
    )
    probes = texts.select(
        "*", inline(expr(f"array({specs_sql})")).alias("shorter_by", "number", "shift")
    )
    length = F.length("text") - col("shorter_by")
    segment_index = col("number")
    start, end = (
        floor(length * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    segment = substring("text", start + col("shift") + 1, end - start)
    signature = xxhash64("block", length, segment_index, segment)
    is_own_segment = (col("shorter_by") == 0) & (col("shift") == 0)
    return probes.select(
        "group", "block", signature.alias("signature"), is_own_segment.alias("is_own")
    )


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant of a text with up to `max_edits` characters deleted. Deleting past the end is a no-op."""
    variants = texts.withColumn("cut", lit(1))
    for _ in range(max_edits):
        variants = variants.withColumn(
            "cut", explode(sequence("cut", F.length("text") + 1))
        )
        variants = variants.withColumn("text", overlay("text", lit(""), "cut", 1))
    return variants.select("group", xxhash64("block", "text").alias("signature"))


def _subset_signatures(
    ngram_sets: DataFrame, threshold: Fraction, max_overlap: int
) -> DataFrame:
    """Hash each subset of at most `max_overlap` elements that could be a set's intersection with a similar set."""
    size = F.size("hashes")
    first_removed = col("first")
    second_removed = col("second")
    subset_size = (
        size - (first_removed >= 0).cast("int") - (second_removed >= 0).cast("int")
    )
    signature = col("all")
    for index in (first_removed, second_removed):
        signature = signature.bitwiseXOR(coalesce(get("hashes", index), lit(0)))
    return (
        ngram_sets.filter(size <= max_overlap + 2)
        .withColumn(
            "all",
            aggregate("hashes", lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)),
        )
        .withColumn("first", explode(sequence(lit(-1), size - 1)))
        .withColumn(
            "second", explode(sequence(lit(-1), greatest(first_removed - 1, lit(-1))))
        )
        .filter(
            (subset_size <= max_overlap)
            & (subset_size * threshold.denominator >= size * threshold.numerator)
        )
        .select("group", xxhash64("block", signature).alias("signature"))
    )


def _covering_signatures(ngram_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate CoveringLSH signatures, at least one of which excludes every element in which two similar sets differ.

    A mask selects the elements for which `hash & mask` has odd parity. For any r elements, at least one non-zero
    mask of r + 1 bits selects none of them. A set that may differ in more than `_COVER_RADIUS` elements is split by
    hash into parts, at least one of which is within that radius. It is also split using the part counts of smaller
    sets, down to its smallest possible match.
    """

    def get_max_differences(size: Column) -> Column:
        return floor(
            size * (threshold.denominator - threshold.numerator) / threshold.numerator
        )

    def count_parts(size: Column) -> Column:
        return floor(get_max_differences(size) / (_COVER_RADIUS + 1)) + 1

    @arrow_udf("array<bigint>")
    def subset_sums(hashes: pa.Array, radius: pa.Array) -> pa.Array:
        """Sum the hashes selected by each non-zero mask of radius + 1 bits."""
        elements = hashes.flatten().to_numpy()
        offsets = np.append(0, np.cumsum(hashes.value_lengths()))
        mask_counts = (2 << radius.to_numpy()) - 1
        sums = np.empty((mask_counts.max(initial=0), len(mask_counts)), np.int64)
        for mask in range(1, len(sums) + 1):
            masked_hashes = elements * (np.bitwise_count(elements & mask) & 1)
            sums[mask - 1] = np.diff(np.append(0, np.cumsum(masked_hashes))[offsets])
        is_valid_mask = np.arange(len(sums)) < mask_counts[:, None]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(mask_counts)), sums.T[is_valid_mask]
        )

    size = F.size("hashes")
    min_match_size = ceil(size * threshold.numerator / threshold.denominator)
    radius = least(floor(col("differences") / col("parts")), lit(_COVER_RADIUS))
    part_hashes = F.filter(
        "hashes", lambda x: pmod(shiftright(x, 32), "parts") == col("part")
    )
    return (
        ngram_sets.withColumns(
            {"differences": get_max_differences(size), "scope": xxhash64("block")}
        )
        .withColumn(
            "parts", explode(sequence(count_parts(min_match_size), count_parts(size)))
        )
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            "group",
            "scope",
            "parts",
            "part",
            subset_sums(part_hashes, radius).alias("sums"),
        )
        .select("*", posexplode_outer("sums").alias("mask", "sum"))
        .select(
            "group",
            xxhash64("scope", "parts", "part", "mask", "sum").alias("signature"),
        )
    )
