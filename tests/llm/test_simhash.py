"""Tests for SimHash grouping against a brute-force pairwise comparison. Texts are synthetic."""

import random
from itertools import combinations

import pytest
import xxhash

from forecourt.llm import queries, simhash
from tests.llm.corpus import (
    make_document,
    lower_ascii,
    edge_case_documents,
    random_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, settings


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - position
        for position, bits in enumerate(zip(*hash_bits))
        if 2 * bits.count("1") > len(bits)
    )


def test_groups_match_brute_force_comparison(spark, tmp_path):
    rng = random.Random(0)
    rows = (
        edge_case_documents()
        + [make_document(8000, "a row that is there three times")] * 3
    )
    for cluster in range(6):
        words = random_text(rng, 400).split()
        for step in range(25):
            words[rng.randrange(400)] = "changed"
            rows.append(make_document(100 * cluster + 25 - step, " ".join(words)))

    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    assert max(map(len, groups.values())) > 3

    def get_component_id(fingerprint):
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in groups[fingerprint] and row[0] is not None
        ]
        return min(ids, default=None)

    data_dir = write_corpus(tmp_path, rows)
    expected = [
        (row[0], f"{fingerprint:016x}", get_component_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)

    docs = queries.read_table(spark, data_dir, "documents")
    deduplicated = simhash.deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), {row[2:] for row in expected})


@pytest.mark.parametrize(
    "most_bits, segment_bits", [(0, 2), (1, 2), (2, 2), (3, 4), (4, 8)]
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, most_bits, segment_bits
):
    rng = random.Random(most_bits)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for centre in [*fingerprints, *(rng.getrandbits(64) for _ in range(10))]:
        for _ in range(20):
            flipped = centre ^ sum(
                1 << bit
                for bit in rng.sample([0, 1, 2, 3, 30, 31, 62, 63], rng.randrange(4))
            )
            fingerprints.add((flipped + 2**63) % 2**64 - 2**63)
    expected = [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= most_bits
    ]
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    assert_same_rows(
        simhash.find_near_pairs(fingerprints_df, most_bits, segment_bits), expected
    )


def test_grid_cells_are_never_broadcast(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        pairs = simhash.find_near_pairs(spark.range(4).toDF("fingerprint"))
        assert_same_rows(pairs, combinations(range(4), 2))
        pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_group_assignment_does_not_broadcast_all_fingerprints(spark, capsys):
    docs = spark.range(6).selectExpr("id AS doc_id", "concat('text ', id % 3) AS text")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        groups = simhash.find_near_duplicates(docs).select("doc_id", "component_id")
        assert_same_rows(groups, [(doc_id, doc_id % 3) for doc_id in range(6)])
        groups.explain()
    assert "BroadcastHashJoin [coalesce(fingerprint" not in capsys.readouterr().out
