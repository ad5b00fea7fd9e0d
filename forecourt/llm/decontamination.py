"""Detect benchmark contamination in a training corpus using spaced seeds, tolerating word substitutions.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores those at the 0 positions. Document seeds
are joined with benchmark seeds, and each hit is verified by comparing the surrounding words position by position.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and formatting. A size-bounded
Bloom filter, which has no false negatives, discards nearly all of the corpus before the join.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count_distinct,
    exists,
    explode,
    expr,
    least,
    length,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.batches import to_list_array, map_texts
from forecourt.llm.words import Words, combine_hashes
from forecourt.operators.joins import null_safe_anti_join
from forecourt.sources.scratch import materialize

_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 27
_FILTER_PROBES = (0, 32)
_NO_WORD = -1


@dataclass(frozen=True)
class SeedConfig:
    """Overlap criteria and the seed masks guaranteed to detect every such overlap.

    Two texts overlap if they differ by at most `substitutions` words in `window` aligned positions. A benchmark item
    too short to meet that threshold must match in full. Items shorter than every mask are inconclusive and ignored.
    """

    masks: tuple[str, ...] = ("1101111", "110100111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if (
            not all(mask[0] == mask[-1] == "1" for mask in self.masks)
            or self.reach + self.window > 62
        ):
            raise ValueError(
                "Masks must begin and end with 1, and the window must be shorter"
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_bits in combinations(
            [1 << pos for pos in range(self.window)], self.substitutions
        ):
            if all(
                shifted_mask & sum(substituted_bits) for shifted_mask in shifted_masks
            ):
                raise ValueError(
                    f"The masks {self.masks} miss some overlaps with {self.substitutions} substitutions"
                )

    @property
    def reach(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def windows(self) -> list[int]:
        """Bitmasks of the context positions covered by each window around a seed."""
        return [((1 << self.window) - 1) << shift for shift in range(self.reach + 1)]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per alignment of a document and a benchmark item (`item_id`, `text`) that contains an overlap.

    The overlap is `words` words long and begins at the zero-based word offsets `start` in the document and `item_start`
    in the item, whose length is `item_words`. Items are deduplicated by text, keeping the smallest id.
    """
    doc_seeds, item_seeds = _build_seed_tables(docs, col("doc_id"), benchmark, seeds)
    candidates = doc_seeds.join(item_seeds, "seed").select(
        col("doc.id").alias("doc_id"),
        col("item.id").alias("item_id"),
        col("item.words").alias("item_words"),
        (col("doc.position") - col("item.position")).alias("diagonal"),
        (col("doc.position") - seeds.reach).alias("origin"),
        _word_match_mask(seeds).alias("agreeing"),
    )

    match_mask = col("agreeing").bitwiseAND(col("window"))
    windows = candidates.withColumn("window", explode(lit(seeds.windows)))
    verified = windows.filter(_is_overlap(match_mask, col("item_words"), seeds))

    start = F.min(col("origin") + bit_count(match_mask.bitwiseAND(-match_mask) - 1))
    end = F.max(col("origin") + length(F.bin(match_mask)))
    spans = verified.groupBy("doc_id", "item_id", "item_words", "diagonal").agg(
        start.alias("start"), (end - start).alias("words")
    )
    return spans.withColumn("item_start", col("start") - col("diagonal")).drop(
        "diagonal"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, the number of matching items (`n_items`), and the `item_id`
    and `overlap_words` of its longest overlap, breaking ties by smallest item id.

    Null and empty texts on either side never match, and long texts are not truncated. Rows sharing an id, including
    null, are treated as one document and get the same result. An empty benchmark flags nothing. Other columns are ignored.
    """
    longest_overlap = F.min(struct((-col("words")).alias("shortness"), "item_id"))
    overlaps = find_overlaps(docs, benchmark, seeds).groupBy(
        col("doc_id").alias("found")
    )
    overlaps = overlaps.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        longest_overlap.alias("longest"),
    )
    return (
        docs.select("doc_id")
        .join(overlaps, col("doc_id").eqNullSafe(col("found")), "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "longest.item_id",
            coalesce(-col("longest.shortness"), lit(0)).alias("overlap_words"),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop rows whose text overlaps the benchmark, preserving all columns.

    Each row is evaluated on its own text, even if its id is duplicated or null. The semi join stops at a seed's first
    verified hit, so a passage shared by many items does not cause join fan-out.
    """
    row_key = struct("doc_id", xxhash64("text").alias("digest"))
    doc_seeds, item_seeds = _build_seed_tables(docs, row_key, benchmark, seeds)

    def has_overlap(window: Column) -> Column:
        return _is_overlap(
            _word_match_mask(seeds).bitwiseAND(window), col("item.words"), seeds
        )

    join_condition = (col("doc.seed") == col("item.seed")) & exists(
        lit(seeds.windows), has_overlap
    )
    contaminated_keys = materialize(
        doc_seeds.join(item_seeds, join_condition, "left_semi").select("id").distinct()
    )
    keyed_docs = docs.select(row_key.alias("id"), struct("*").alias("row"))
    return null_safe_anti_join(keyed_docs, contaminated_keys, ["id"]).select("row.*")


def _build_seed_tables(
    docs: DataFrame, row_key: Column, benchmark: DataFrame, seeds: SeedConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the document seeds that pass the Bloom filter (aliased `doc`) and all benchmark seeds (aliased `item`)."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("id"))
    item_seeds = materialize(_extract_seeds(items, seeds, None))
    doc_seeds = _extract_seeds(
        docs.select(row_key.alias("id"), "text"), seeds, _build_bloom_filter(item_seeds)
    )
    return doc_seeds.alias("doc"), item_seeds.alias("item")


def _word_match_mask(seeds: SeedConfig) -> Column:
    """Return a bitmask of the context positions where the document and the item have the same word."""
    doc_context = col("doc.context")
    item_context = col("item.context")
    return sum(
        when(
            (doc_context[pos] == item_context[pos]) & (doc_context[pos] != _NO_WORD),
            1 << pos,
        )
        .otherwise(0)
        .cast("long")
        for pos in range(seeds.reach + seeds.window)
    )


def _is_overlap(match_mask: Column, item_words: Column, seeds: SeedConfig) -> Column:
    return bit_count(match_mask) >= least(
        item_words, lit(seeds.window - seeds.substitutions)
    )


def _extract_seeds(
    texts: DataFrame, seeds: SeedConfig, bloom_filter: Broadcast | None
) -> DataFrame:
    """Extract each `seed` that passes the filter, with its `position`, `context` word hashes and text length in `words`."""
    schema = f"id {dict(texts.dtypes)['id']}, seed long, position long, words long, context array<int>"
    return map_texts(texts, partial(_hash_seeds, seeds, bloom_filter), schema)


def _hash_seeds(
    seeds: SeedConfig,
    bloom_filter: Broadcast | None,
    texts: list[bytes],
    batch: pa.RecordBatch,
) -> dict:
    words = Words(texts)
    seed_hashes, seed_starts = [], []
    for mask in seeds.masks:
        num_starts = max(0, len(words.hashes) - len(mask) + 1)
        selected_hashes = (
            words.hashes[offset : offset + num_starts]
            for offset, flag in enumerate(mask)
            if flag == "1"
        )
        hashes = combine_hashes(*selected_hashes) ^ int(mask, 2)
        is_candidate = words.owners[:num_starts] == words.owners[len(mask) - 1 :]
        for shift in _FILTER_PROBES if bloom_filter else ():
            bit = (hashes >> shift) & (64 * len(bloom_filter.value) - 1)
            is_candidate &= (bloom_filter.value[bit >> 6] >> (bit & 63)) & 1 == 1
        seed_hashes.append(hashes[is_candidate])
        seed_starts.append(np.flatnonzero(is_candidate))

    seed_starts = np.concatenate(seed_starts)
    text_idx = words.owners[seed_starts]
    positions = seed_starts - (np.cumsum(words.counts) - words.counts)[text_idx]
    lengths = words.counts[text_idx]
    context = np.full(
        (len(seed_starts), seeds.reach + seeds.window), _NO_WORD, np.int32
    )
    for column, offset in enumerate(range(-seeds.reach, seeds.window)):
        in_bounds = (positions + offset >= 0) & (positions + offset < lengths)
        context[in_bounds, column] = (
            words.hashes[seed_starts[in_bounds] + offset] & 0x7FFFFFFF
        )
    return {
        "id": batch["id"].take(text_idx),
        "seed": np.concatenate(seed_hashes),
        "position": positions,
        "words": lengths,
        "context": to_list_array(
            context.ravel(), np.full(len(seed_starts), context.shape[1])
        ),
    }


def _build_bloom_filter(item_seeds: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of all benchmark seeds, capped at 16 MiB.

    Beyond the cap, a larger benchmark only lets more false positives into the join.
    """
    num_bits = min(
        _MAX_FILTER_BITS,
        1 << (item_seeds.count() * _FILTER_BITS_PER_SEED + 64).bit_length(),
    )
    probes = array(
        *(
            shiftright("seed", shift).bitwiseAND(num_bits - 1)
            for shift in _FILTER_PROBES
        )
    )
    bits = item_seeds.select(explode(probes).alias("bit"))
    cells = bits.groupBy(shiftright("bit", 6).alias("cell"))
    nonzero_cells = cells.agg(
        expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits")
    ).toArrow()
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bloom_filter)
