"""Prediction by partial matching (PPM): a pretrained byte-level model with escape method C and exclusion (Moffat, 1990).

Each byte is predicted from the longest context seen in training. If it never followed that context, the model emits
an escape, whose count is the number of candidate bytes in that context, and backs off to the next shorter context with
those bytes excluded. After the empty context, it falls back to a uniform distribution over the remaining bytes.

The context trie is stored as two Spark tables, so it scales with the corpus and is never pruned. A byte string is
encoded as an integer with a leading 1 bit, so an edge key is its node key with one more byte appended.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log10,
    shiftright,
    sort_array,
    struct,
    when,
)

from forecourt.llm.likelihood import Model, count_keys
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize

ORDER = 5

# Neither byte occurs in UTF-8. _START pads the context before a text, and _END terminates the text.
_START, _END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 256
_MAX_ORDER = 6


def train(docs: DataFrame, order: int = ORDER) -> Model:
    """Train a model for `likelihood.score` on all texts, using contexts of up to `order` bytes.

    Each text is normalised by lowercasing A to Z, joining its words with single spaces and appending an end marker. Its
    code length in bits is -log10p / log10(2). Null texts are treated as empty. An empty corpus gives a uniform model.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}")
    extract_keys = partial(_longest_edges, order)
    leaves = count_keys(docs, extract_keys)
    edges = _build_trie_edges(leaves, order)
    nodes = materialize(_build_trie_nodes(edges))

    seen_log10p = log10(col("count") / (col("total") + col("distinct")))
    seen = leaves.withColumn("node", shiftright("key", 8)).join(nodes, "node")
    seen = materialize(seen.select("key", "count", seen_log10p.alias("log10p")))

    def score_keys(df: DataFrame) -> DataFrame:
        unseen = df.select("key").distinct().join(seen, "key", "left_anti")
        backoff_scores = _score_with_backoff(unseen, edges, nodes, order).withColumn(
            "seen", lit(False)
        )
        return lookup(
            df,
            seen.select("key", "log10p", lit(True).alias("seen")).unionByName(
                backoff_scores
            ),
            ["key"],
        )

    return Model(
        extract_keys, seen, leaves.agg(F.sum("count")).first()[0] or 0, score_keys
    )


def _longest_edges(order: int, text: bytes) -> np.ndarray:
    """Encode each byte of the text and its full-length context as an edge key."""
    padded = _START * 7 + b" ".join(text.lower().split()) + _END
    last_eight_bytes = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    leading_one = 1 << 8 * (order + 1)
    return last_eight_bytes & (leading_one - 1) | leading_one


def _last_bytes(edge: Column, num_bytes: int) -> Column:
    leading_one = 1 << 8 * num_bytes
    return edge.bitwiseAND(leading_one - 1).bitwiseOR(leading_one)


def _build_trie_edges(leaves: DataFrame, order: int) -> DataFrame:
    """Return each trie `edge` with its `count` and the `shorter` edge for the same byte (null at the root).

    With update exclusion, a byte is counted in a shorter context only when it is new in the longer one, so that count
    is the number of distinct longer contexts the byte has followed.
    """

    def edge_at(depth: int) -> Column:
        shorter = _last_bytes(col("key"), depth) if depth else lit(None).cast("long")
        return struct(
            _last_bytes(col("key"), depth + 1).alias("edge"), shorter.alias("shorter")
        )

    leaf_edges = leaves.select(inline(array(edge_at(order))), "count")
    if not order:
        return leaf_edges
    suffixes = (
        edge_at(depth).withField("longer", _last_bytes(col("key"), depth + 2))
        for depth in range(order)
    )
    internal_edges = (
        leaves.select(inline(array(*suffixes)))
        .distinct()
        .groupBy("edge", "shorter")
        .count()
    )
    return leaf_edges.unionByName(materialize(internal_edges))


def _build_trie_nodes(edges: DataFrame) -> DataFrame:
    """Return each context `node` with its `total` count, its number of `distinct` bytes, and the count of those
    bytes in the next shorter context, where they are `excluded` after an escape."""
    shorter_counts = edges.select(
        col("edge").alias("shorter"), col("count").alias("count_below")
    )
    non_root_edges = edges.filter(col("shorter").isNotNull())
    root_edges = edges.filter(col("shorter").isNull())
    return (
        non_root_edges.join(shorter_counts, "shorter")
        .unionByName(root_edges.withColumn("count_below", lit(0)))
        .groupBy(shiftright("edge", 8).alias("node"))
        .agg(
            F.sum("count").alias("total"),
            count("*").alias("distinct"),
            F.sum("count_below").alias("excluded"),
        )
    )


def _score_with_backoff(
    keys: DataFrame, edges: DataFrame, nodes: DataFrame, order: int
) -> DataFrame:
    """Compute the `log10p` of each `key` by backing off through its known contexts, longest first."""
    suffixes = array(
        *(_last_bytes(col("key"), depth + 1) for depth in range(order + 1))
    )
    steps = keys.select("key", explode(suffixes).alias("edge")).withColumn(
        "node", shiftright("edge", 8)
    )
    steps = lookup(lookup(steps, nodes, ["node"]), edges.drop("shorter"), ["edge"])
    known_context = when(
        col("total").isNotNull(),
        struct("node", "total", "distinct", "excluded", "count"),
    )
    paths = steps.groupBy("key").agg(
        sort_array(collect_list(known_context), asc=False).alias("path")
    )

    def make_state(
        probability: Column,
        found: Column,
        excluded_bytes: Column,
        excluded_count: Column,
    ) -> Column:
        fields = {
            "probability": probability,
            "found": found,
            "bytes_out": excluded_bytes,
            "count_out": excluded_count,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def update_state(acc: Column, context: Column) -> Column:
        escape_count = context["distinct"] - acc["bytes_out"]
        step_prob = coalesce(context["count"], escape_count) / (
            context["total"] - acc["count_out"] + escape_count
        )
        probability = acc["probability"] * when(escape_count > 0, step_prob).otherwise(
            1.0
        )
        next_state = make_state(
            probability,
            context["count"].isNotNull(),
            context["distinct"],
            context["excluded"],
        )
        return when(acc["found"], acc).otherwise(next_state)

    def finish(acc: Column) -> Column:
        return log10(
            acc["probability"]
            / when(acc["found"], 1).otherwise(_ALPHABET_SIZE - acc["bytes_out"])
        )

    zero = lit(0).cast("long")
    log10p = aggregate(
        "path", make_state(lit(1.0), lit(False), zero, zero), update_state, finish
    )
    return paths.select("key", log10p.alias("log10p"))
