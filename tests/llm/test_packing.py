"""Test that sequence packing is lossless and leaves little unused capacity. The texts are synthetic."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import packing, packing_plan, queries, tokens
from tests.llm.corpus import (
    make_document,
    edge_case_documents,
    random_text,
    write_corpus,
)
from tests.support import MANY_PARTITIONS, assert_same_rows
from tests.support import settings as spark_settings


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), capacity):
            yield doc_id, start // capacity, start, ids[start : start + capacity]


def validate_and_count_sequences(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous and fit `capacity`; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_planned_sequences(histogram, capacity, small_share, groups):
    ranks, placements = Counter(), []
    for slots in packing_plan.plan_packing(histogram, capacity, small_share, groups):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] += slots.sequences * slots.per_sequence
        for index in range(slots.sequences * slots.per_sequence):
            sequence, position = divmod(index, slots.per_sequence)
            placements.append(
                (
                    slots.first_sequence + sequence,
                    slots.offset + position * slots.length,
                    slots.length,
                )
            )
    assert ranks == Counter(histogram)
    return validate_and_count_sequences(placements, capacity)


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.sampled_from([0, 0.1, 1 / 3]),
    st.integers(1, 30),
)
def test_plan_assigns_each_chunk_exactly_once(histogram, small_share, groups):
    count_planned_sequences(histogram, 60, small_share, groups)


def test_configuration_packing_beats_best_fit_on_adversarial_input():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_planned_sequences(histogram, 100, small_share=1, groups=5) == 1100
    assert count_planned_sequences(histogram, 100, small_share=0.2, groups=5) == 900


def test_groups_have_equal_cardinality_and_round_up():
    groups = packing_plan.linear_groups({9: 1, 8: 4, 7: 1, 6: 2}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 2), (7, 1)],
        6: [(6, 2)],
    }


def test_plan_for_billions_of_chunks_is_near_optimal():
    histogram = {
        length: round(1e8 * math.exp(-length / 700)) for length in range(1, 2049)
    }
    plan = packing_plan.plan_packing(
        histogram, 2048, packing.SMALL_CHUNK_RATIO, packing.NUM_GROUPS
    )
    lower_bound = sum(length * count for length, count in histogram.items()) / 2048
    assert len(plan) < 20_000
    assert (
        max(slots.first_sequence + slots.sequences for slots in plan)
        < 1.001 * lower_bound
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encode = tokens.build_encoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8")
    )
    rng = random.Random(0)
    fragments = [
        *"aAsSÉéßÿİΣσ7.,!?'\"-<|> \t\n\x0b\x1c\x85 ́漢🙂",
        " ",
        "the",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        assert encode(text.encode()) == tokens.pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text)


def test_packs_all_chunks_with_high_utilization(spark, tmp_path):
    rng = random.Random(0)
    rows = edge_case_documents() + [
        make_document(n, random_text(rng, int(rng.lognormvariate(5, 1.2))))
        for n in range(400)
    ]
    rows += [
        make_document(500 + n, "a " * num_words)
        for n, num_words in enumerate([2046, 2047, 2048, *[100] * 200])
    ]
    with spark_settings(spark, MANY_PARTITIONS):
        chunks = queries.packed_pieces(spark, write_corpus(tmp_path, rows)).collect()

    expected = [
        (*metadata, len(ids), zlib.crc32(tokens.pack_ids(ids)))
        for *metadata, ids in reference_chunks(rows, 2048)
    ]
    assert_same_rows([row[:5] for row in chunks], expected)
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in chunks], 2048
    )
    assert num_sequences <= 1.01 * sum(row.length for row in chunks) / 2048 + 1


def test_sequences_unpack_to_original_chunks(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        make_document(i // 2, random_text(rng, rng.randrange(40))) for i in range(60)
    ]
    docs = queries.read_table(spark, write_corpus(tmp_path, rows), "documents")
    unpacked = []
    for sequence in packing.sequences(docs, tokenizer_file(), capacity=32).collect():
        ids = bytes(sequence.ids)
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths):
            unpacked.append((doc_id, ids[: 4 * length]))
            ids = ids[4 * length :]
        assert not ids
    assert_same_rows(
        unpacked,
        [
            (doc_id, tokens.pack_ids(ids))
            for doc_id, _, _, ids in reference_chunks(rows, 32)
        ],
    )
