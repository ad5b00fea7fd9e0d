"""Test that query plans suit large, skewed inputs and that hot-key handling does not change results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from forecourt.dealer import Dealer
from forecourt.operators.joins import having_key_in, lookup
from forecourt.operators.similarity import group_by_text, edit_distance_join
from forecourt.plans import addresses
from forecourt.ready_made import QUERIES
from tests.support import (
    MANY_PARTITIONS,
    assert_matches_plain_sql,
    assert_same_rows,
    settings,
    count_shuffled_rows,
)

# Disable broadcast joins and lower the AQE skew join thresholds to suit the small test data.
NO_BROADCAST_AND_EARLY_SPLITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    **MANY_PARTITIONS,
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("join", [lookup, having_key_in])
def test_skew_join_applies_between_aggregations_on_the_join_key(spark, join):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(1000).selectExpr("id % 500 AS key").groupBy("key").count()
    with settings(spark, NO_BROADCAST_AND_EARLY_SPLITS):
        aggregated_df = (
            join(skewed_df, lookup_df, ["key"]).groupBy("key").agg(F.max(struct("*")))
        )
        assert "skew=true" in get_final_plan(aggregated_df)


@pytest.mark.parametrize(
    "name",
    [
        "sales_clean",
        "after_sales_clean",
        "customer_addresses_latest",
        "latest_address_version",
    ],
)
def test_deduplication_applies_window_group_limit_around_a_single_shuffle(
    spark, awkward_dir, name
):
    post_shuffle_plan, pre_shuffle_plan = get_executed_plan(
        QUERIES[name](spark, awkward_dir)
    ).split("Exchange ")
    assert (
        "WindowGroupLimit" in post_shuffle_plan
        and "WindowGroupLimit" in pre_shuffle_plan
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if ".plans." in query.__module__]
)
def test_analyses_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, empty_dir, name
):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        get_executed_plan(QUERIES[name](spark, empty_dir)),
    )


@pytest.mark.parametrize("name, columns", [("price_text_audit", "price:string")])
def test_scans_prune_unused_columns(spark, awkward_dir, name, columns):
    assert f"ReadSchema: struct<{columns}>" in get_executed_plan(
        QUERIES[name](spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "name, analysis",
    [
        ("address_validity_periods", addresses.validity_periods),
        ("province_moves", addresses.province_moves),
        ("late_address_versions", addresses.delivery_lateness),
    ],
)
def test_sliced_address_history_matches_plain_sql(spark, awkward_dir, name, analysis):
    with settings(spark, MANY_PARTITIONS):
        actual_df = analysis(
            Dealer(spark, awkward_dir).address_history, longest_unsliced=8
        )
        assert_matches_plain_sql(actual_df, awkward_dir, name)


def test_late_address_versions_scans_once_without_coalescing_window_input(
    spark, awkward_dir
):
    plan = get_final_plan(QUERIES["late_address_versions"](spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "coalesced" not in plan.partition("Window")[2]


def test_ranking_across_many_partitions_matches_plain_sql(spark, awkward_dir):
    with settings(spark, MANY_PARTITIONS):
        ranking_df = QUERIES["revenue_concentration"](spark, awkward_dir)
        assert_matches_plain_sql(ranking_df, awkward_dir, "revenue_concentration")


def test_small_block_signatures_are_not_shuffled(spark):
    records_df = spark.range(2000).selectExpr(
        "id", "id % 40 AS block", "md5(string(id)) AS text"
    )
    groups = group_by_text(records_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            0
            < count_shuffled_rows(
                spark, lambda: edit_distance_join(groups, 2).collect()
            )
            < 4 * 2000
        )


@pytest.mark.parametrize("common_segment", [2, 1000])
def test_edit_distance_join_matches_brute_force_for_mixed_block_sizes(
    spark, common_segment
):
    records_df = spark.range(1, 150).selectExpr(
        "id", "least(id % 5, 2) AS block", "bin(id * 7) AS text"
    )
    join_condition = expr(
        "a.block = b.block AND a.id < b.id AND levenshtein(a.text, b.text) <= 2"
    )
    expected_df = (
        records_df.alias("a")
        .join(records_df.alias("b"), join_condition)
        .select("a.id", "b.id")
    )
    actual_df = edit_distance_join(
        group_by_text(records_df), 2, common_segment, small_block=50
    )
    assert_same_rows(
        actual_df.selectExpr("a.group AS one", "b.group AS other"), expected_df
    )
