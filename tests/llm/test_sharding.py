"""Tests that shards are balanced, reproducibly shuffled and contain each row exactly once. Texts are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from forecourt.llm import queries, sharding
from tests.llm.corpus import make_document, edge_case_documents, write_corpus
from tests.support import assert_same_rows


def test_fisher_yates_permutations_are_uniform():
    counts = Counter(
        tuple(sharding.fisher_yates(3, random.Random(seed))) for seed in range(6000)
    )
    assert len(counts) == 6 and all(900 < count < 1100 for count in counts.values())


def test_rows_are_written_once_to_balanced_shards_with_contiguous_slots(
    spark, tmp_path
):
    rows = edge_case_documents() + [
        make_document(doc_id, "a copy") for doc_id in range(100)
    ]
    sharded = queries.shuffled_shards(spark, write_corpus(tmp_path, rows)).collect()
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    assert_same_rows(
        [row[:4] for row in sharded],
        [(doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in encoded],
    )
    sizes = Counter(row.shard for row in sharded)
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) - min(sizes.values()) == 1
    )
    assert_same_rows(
        [(row.shard, row.slot) for row in sharded],
        [(shard, slot) for shard in sizes for slot in range(sizes[shard])],
    )


def test_shuffle_order_is_random_and_determined_by_seed(spark, tmp_path):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id AS position"
    )
    options = {"shards": 3, "bucket_bytes": 60_000}
    written = sharding.write_shards(docs, str(tmp_path / "shards"), seed=1, **options)
    assert_same_rows(written, sharding.shuffle(docs.repartition(5), seed=1, **options))
    assert_same_rows(written.select(docs.columns), docs)
    assert written.intersect(sharding.shuffle(docs, seed=2, **options)).count() < 20

    files = sorted((tmp_path / "shards").glob("shard=*/part-*"))
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert (
        len(files) > 10
        and [row["slot"] for row in stored_rows] == list(range(1000)) * 3
    )
    shuffled_ids = np.array([row["doc_id"] for row in stored_rows])
    assert abs(np.corrcoef(shuffled_ids, np.arange(3000))[0, 1]) < 0.06
    assert 0.47 < (np.diff(shuffled_ids) > 0).mean() < 0.53


def test_duplicate_rows_do_not_skew_buckets(spark):
    docs = spark.range(36_000).selectExpr(
        "if(id < 13000, NULL, id) AS doc_id",
        "if(id < 13000, 'a copy', string(id)) AS text",
        "map('visit', if(id < 12000, 0, id)) AS copy",
    )
    options = {"shards": 4, "bucket_bytes": 800_000}
    sharded = sharding.shuffle(docs, **options).selectExpr(
        "doc_id", "text", "copy.visit", "shard", "slot"
    )
    rows = sharded.selectExpr("*", "spark_partition_id() AS bucket").collect()
    assert_same_rows(
        [row[:3] for row in rows], docs.select("doc_id", "text", "copy.visit")
    )
    assert sorted(row[3:5] for row in rows) == [
        (shard, slot) for shard in range(4) for slot in range(9000)
    ]
    duplicates_per_bucket = Counter(row.bucket for row in rows if row.doc_id is None)
    assert (
        len(duplicates_per_bucket) == 10 and max(duplicates_per_bucket.values()) < 1500
    )

    resharded = sharding.shuffle(docs.repartition(5), **options).select(
        "doc_id", "text", "copy.visit", "shard", "slot"
    )
    assert set(map(tuple, resharded.collect())) == {row[:5] for row in rows}


def test_bucket_size_accounts_for_columns_other_than_text(spark):
    docs = spark.range(100).selectExpr(
        "id AS doc_id", "'' AS text", "repeat('x', 9800) AS `raw.html`"
    )
    buckets = sharding.shuffle(docs, shards=1, bucket_bytes=200_000).selectExpr(
        "spark_partition_id()"
    )
    assert len(set(buckets.collect())) == 5
