"""Pack tokenized documents densely into fixed-capacity training sequences, splitting only oversized documents.

Spark tokenizes and chunks the documents, then counts the chunks by length. `packing_plan` converts that histogram,
which has at most `capacity` rows, into slot ranges, whose number also depends only on the capacity. Spark then ranks
the chunks within each length and joins them to their slots, so packing is global even though each task or process
only holds a subset of the chunks.
"""

from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from forecourt.llm import packing_plan, tokens
from forecourt.llm.batches import map_texts
from forecourt.operators.ordered import SlicedOrderedWindow
from forecourt.sources.scratch import materialize

CAPACITY = 2048
SMALL_CHUNK_RATIO = 1 / 3
NUM_GROUPS = 512


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into chunks of `capacity` tokens (the last may be shorter).

    Each chunk has the `doc_id`, a zero-based `piece` index, its `start` token offset in the document, its `length` and
    its `ids` as little-endian uint32 values. A null or empty text yields one chunk containing only `eos_id`. Duplicate
    rows and null ids are chunked normally, other columns are ignored, and empty input produces empty output.

    The tokenizer file (a few megabytes) is read on the driver and broadcast to the executors.
    """
    tokenizer_config = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        docs.select("doc_id", "text"),
        _DocumentChunker(tokenizer_config, eos_id, capacity),
        schema,
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    small_chunk_ratio: float = SMALL_CHUNK_RATIO,
    num_groups: int = NUM_GROUPS,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, preserving all other columns.

    Sequences are numbered from 0 and filled contiguously. Chunks of equal length are assigned in `doc_id` and `piece`
    order, so the result is independent of partitioning. Existing `sequence_id` and `offset` columns are overwritten.
    """
    chunks = chunks.drop("sequence_id", "offset")
    materialized = materialize(
        chunks.select("length", "doc_id", "piece", struct("*").alias("row"))
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    plan = np.array(
        packing_plan.plan_packing(histogram, capacity, small_chunk_ratio, num_groups),
        np.int64,
    )
    fields = packing_plan.Slots._fields
    slots = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(fields, plan.reshape(-1, len(fields)).T)))
    )

    window = SlicedOrderedWindow(["length"], ["doc_id", "piece"])
    ranked = window.running_sum(window.arrange(materialized), number=lit(1))
    slot_idx = col("number") - 1 - col("first_rank")
    candidates = ranked.join(broadcast(slots), "length").withColumn("index", slot_idx)
    return candidates.filter(
        (col("index") >= 0) & (col("index") < col("sequences") * col("per_sequence"))
    ).select(
        "row.*",
        (col("first_sequence") + expr("index div per_sequence")).alias("sequence_id"),
        (col("offset") + col("index") % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def sequences(
    docs: DataFrame, tokenizer_file: str, eos_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per packed sequence: its `sequence_id`, token `ids`, and its chunks' `doc_ids` and `lengths` in order.

    Packing uses only chunk metadata. The token ids are joined back afterwards to assemble the sequences.
    """
    chunks = chunk_documents(docs, tokenizer_file, eos_id, capacity)
    chunks = materialize(chunks.withColumn("key", monotonically_increasing_id()))
    packed = pack_chunks(
        chunks.select("key", "doc_id", "piece", "length"), capacity
    ).join(chunks.select("key", "ids"), "key")
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


class _DocumentChunker:
    """Tokenizes and chunks slices of documents, building the tokenizer once per task."""

    def __init__(self, tokenizer_config: Broadcast, eos_id: int, capacity: int):
        self._definition = tokenizer_config
        self._end = tokens.pack_ids([eos_id])
        self._capacity = capacity

    @cached_property
    def _encode(self) -> Callable[[bytes], bytes]:
        return tokens.build_encoder(self._definition.value)

    def __call__(self, texts: list[bytes], batch: pa.RecordBatch) -> dict:
        chunk_bytes = self._capacity * tokens.ID_BYTES
        text_indices, chunk_indices, chunks = [], [], []
        for text_idx, text in enumerate(texts):
            ids = self._encode(text) + self._end
            for chunk_idx, start in enumerate(range(0, len(ids), chunk_bytes)):
                text_indices.append(text_idx)
                chunk_indices.append(chunk_idx)
                chunks.append(ids[start : start + chunk_bytes])
        return {
            "doc_id": batch["doc_id"].take(text_indices),
            "piece": chunk_indices,
            "start": [chunk_idx * self._capacity for chunk_idx in chunk_indices],
            "length": [len(chunk) // tokens.ID_BYTES for chunk in chunks],
            "ids": chunks,
        }
