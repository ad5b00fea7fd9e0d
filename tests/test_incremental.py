"""Test that incremental jobs converge to the batch result regardless of arrival order, replays and restarts."""

from collections import Counter
from datetime import date, datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.sources.keyed_table import PARTITIONS, KeyedTable, VersionedTable
from forecourt.sources.table import Table
from forecourt.streaming.addresses import IncrementalCustomerAddresses
from forecourt.streaming.sales import IncrementalMonthlySales
from forecourt.streaming.state import DerivedTable, DeduplicationState
from forecourt.streaming.visits import IncrementalEpisodes
from tests.support import assert_same_rows, settings, count_shuffled_rows

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)


def test_dedup_changelog_omits_no_op_updates(spark, tmp_path):
    state = DeduplicationState(
        spark, str(tmp_path), "key int, value int", ["key"], ["value"]
    )
    for batch in (
        [(1, 5), (1, 6), (None, 5)],
        [(1, 3), (None, 5), (2, 9)],
        [(1, 4), (None, 1)],
        [(1, 2)],
    ):
        state.merge(spark.createDataFrame(batch, "key int, value int"))
    retracted = [(1, 5), (1, 3), (None, 5)]
    inserted = [*retracted, (2, 9), (None, 1), (1, 2)]
    assert_same_rows(
        state.changes.read(),
        [(*row, 1) for row in inserted] + [(*row, -1) for row in retracted],
    )


def test_compaction_drops_retracted_rows_without_affecting_consumers(spark, tmp_path):
    state = DeduplicationState(
        spark, str(tmp_path), "key int, value int", ["key"], ["value"], most_commits=1
    )
    total = last_read_version = 0
    for batch in ([(1, 5), (2, 7)], [(1, 3)], [(1, 4), (2, 1)]):
        state.merge(spark.createDataFrame(batch, "key int, value int"))
        total += sum(
            row.sign * row.value
            for row in state.changes.read(after=last_read_version).collect()
        )
        last_read_version = state.changes.version
        state.compact()
    assert total == 4
    assert_same_rows(state.changes.read(), [(1, 3, 1), (2, 1, 1)])


def test_derived_table_drops_empty_groups_and_stays_correct_after_compaction(
    spark, tmp_path
):
    source = Table(spark, str(tmp_path / "source"), "key int, value int")
    balances = DerivedTable(
        source,
        str(tmp_path / "balances"),
        "key int, total bigint",
        ["key"],
        most_commits=2,
    )

    def compute_nonzero_balances(df):
        return df.groupBy("key").agg(F.sum("value").alias("total")).filter("total <> 0")

    for batch in (
        [(1, 5), (None, 2), (3, 1)],
        [(1, -5)],
        [(None, 1)],
        [(1, 7), (None, -3)],
    ):
        source.append(spark.createDataFrame(batch, source.schema))
        balances.refresh(compute_nonzero_balances)
        assert_same_rows(balances.read(), compute_nonzero_balances(source.read()))


def test_single_row_update_reads_one_partition_writes_one_row_and_expires_old_commits(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], most_commits=2
    )
    table.replace(spark.range(1000).selectExpr("id AS key", "0 AS value"))
    assert len(list(tmp_path.glob("v000001-*/part=*"))) == PARTITIONS
    for value in range(1, 8):
        update_df = spark.range(1).selectExpr("7 AS key", f"{value} AS value")
        existing_df = table.rows_of(update_df)
        input_row_counts = [
            pq.read_metadata(urlparse(file).path).num_rows
            for file in existing_df.inputFiles()
        ]
        assert sum(input_row_counts) < 1.5 * 1000 / PARTITIONS
        assert_same_rows(existing_df, [(7, value - 1)])
        table.revise(update_df, value)
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in tmp_path.glob(f"v{value + 1:06d}-append*/part-*")
            )
            == 1
        )
        assert len(list(Table(spark, str(tmp_path), "key bigint").live_commits())) <= 3
        assert len(list(tmp_path.glob("v*"))) <= 6
    assert_same_rows(table.read(), [(key, 7 * (key == 7)) for key in range(1000)])


def test_large_batch_and_dedup_state_are_shuffled_once(spark, tmp_path):
    state = DeduplicationState(
        spark, str(tmp_path), "key bigint, value int", ["key"], ["value"]
    )
    state.merge(spark.range(1000).selectExpr("id AS key", "5 AS value"))
    batch_df = spark.range(500, 9000, numPartitions=1).selectExpr(
        "least(id, 1499) AS key", "3 AS value"
    )
    partial_agg_rows = 2 * spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            2000
            <= count_shuffled_rows(spark, lambda: state.merge(batch_df))
            <= 2001 + partial_agg_rows
        )
    expected_changes = [(key, 3, 1) for key in range(500, 1500)] + [
        (key, 5, -1) for key in range(500, 1000)
    ]
    assert_same_rows(state.changes.read(after=1), expected_changes)


def test_derived_table_overwrites_on_large_batch_and_upserts_on_small_batch(
    spark, tmp_path
):
    state = DeduplicationState(
        spark, str(tmp_path / "kept"), "key int, value int", ["key"], ["value"]
    )
    counts = DerivedTable(
        state.changes,
        str(tmp_path / "counts"),
        "value int, held bigint",
        ["value"],
        most_commits=1,
    )
    first_batch, last_batch = (
        [(key, key) for key in range(start, start + 100)] for start in (0, 100)
    )
    steps = [
        ([*first_batch, (None, 9)], True),
        ([(7, 2), (7, 3)], False),
        ([(7, 1), (None, None)], False),
        (last_batch, True),
    ]
    expected_state = {}
    for batch, expect_overwrite in steps:
        state.merge(spark.createDataFrame(batch, "key int, value int"))
        counts.refresh(
            lambda df: df.groupBy("value")
            .agg(F.sum("sign").alias("held"))
            .filter("held > 0")
        )
        expected_state.update(reversed(batch))
        assert_same_rows(counts.read(), Counter(expected_state.values()).items())
        assert (
            next(
                Table(spark, str(tmp_path / "counts"), "value int").live_commits()
            ).replaces
            == expect_overwrite
        )


def test_replayed_batch_does_not_grow_state(spark, tmp_path):
    episodes = IncrementalEpisodes(spark, str(tmp_path))
    tickets = [
        (f"T{day}", "V1", 1, "M", date(2025, 1, day), "FIX", LATE) for day in (1, 2)
    ]
    for _ in range(2):
        episodes.add(spark.createDataFrame(tickets, schemas.TICKETS_SCHEMA))
    assert Table(spark, str(tmp_path / "visits"), "day date").read().count() == 2


def test_new_rows_in_large_batch_are_found_in_one_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    df = spark.range(1500).selectExpr("id AS key", "nullif(id % 3, 0) AS value")
    existing_df = df.filter("key < 1000")
    batch_df = df.filter("key >= 500")
    table.append_unseen(existing_df)
    partial_agg_rows = 2 * spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            2000
            <= count_shuffled_rows(spark, lambda: table.append_unseen(batch_df))
            <= 2000 + partial_agg_rows
        )
    assert_same_rows(table.read(), [(key, key % 3 or None) for key in range(1500)])


def test_earlier_duplicate_sale_updates_model_spelling_but_not_total(spark, tmp_path):
    report = IncrementalMonthlySales(spark, str(tmp_path))
    for model, created_at, expected_model in [
        ("ARENA", LATE, "ARENA"),
        ("arena", EARLY, "arena"),
        ("arena", EARLY, "arena"),
    ]:
        report.add(
            spark.createDataFrame(
                [("V1", 1, model, date(2025, 1, 1), "150.000.000", created_at)],
                schemas.SALES_SCHEMA,
            )
        )
        assert_same_rows(
            report.read(), [("2025-01", "LOW", expected_model, 150_000_000)]
        )


def test_address_reassignment_falls_back_to_remaining_address_then_removes_customer(
    spark, tmp_path
):
    addresses = IncrementalCustomerAddresses(spark, str(tmp_path))
    steps = [
        ([(1, 10, EARLY), (2, 10, EARLY)], [(10, 2)]),
        ([(2, 20, LATE)], [(10, 1), (20, 2)]),
        ([(1, 20, LATE)], [(20, 2)]),
    ]
    for batch, expected in steps:
        versions = [
            (address_id, customer_id, "a", "b", "c", created_at, "file", LATE)
            for address_id, customer_id, created_at in batch
        ]
        addresses.add(spark.createDataFrame(versions, schemas.ADDRESS_HISTORY_SCHEMA))
        assert_same_rows(addresses.read().select("customer_id", "address_id"), expected)


def test_late_arriving_ticket_merges_two_episodes(spark, tmp_path):
    episodes = IncrementalEpisodes(spark, str(tmp_path))
    for days, expected in [
        ((1, 2, 30, 31), [(1, 2, 2), (30, 31, 2)]),
        ((16,), [(1, 31, 5)]),
    ]:
        tickets = [
            (f"T{day}", "V1", 1, "M", date(2025, 1, day), "FIX", LATE) for day in days
        ]
        episodes.add(spark.createDataFrame(tickets, schemas.TICKETS_SCHEMA))
        assert_same_rows(
            episodes.read().selectExpr(
                "day(first_date)", "day(last_date)", "visit_days"
            ),
            expected,
        )
