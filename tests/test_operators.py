"""Test the generic operators against brute-force results, with thresholds low enough to cover every code path."""

import itertools
import random
import statistics
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from forecourt.operators import similarity
from forecourt.operators.components import connected_components, build_star_edges
from forecourt.operators.intervals import join_max_covering_value
from forecourt.operators.joins import having_key_in, null_safe_anti_join, lookup
from forecourt.operators.ordered import (
    SLICE_COLUMN,
    OrderedWindow,
    SlicedOrderedWindow,
    apply_ordered_window,
)
from forecourt.operators.quantiles import lower_median
from forecourt.operators.skew import repartition_across_cluster
from tests.support import MANY_PARTITIONS, assert_same_rows, settings


@pytest.fixture
def chance():
    return random.Random(0)


def test_null_keys_match_in_semi_and_anti_joins_but_not_in_lookup(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (1,)], "key int")
    lookup_df = spark.createDataFrame(
        [(None, "null"), (1, "one")], "key int, label string"
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"]),
        [(None, None), (0, None), (1, "one"), (1, "one")],
    )
    assert_same_rows(having_key_in(df, lookup_df, ["key"]), [(None,), (1,), (1,)])
    assert_same_rows(null_safe_anti_join(df, lookup_df, ["key"]), [(0,)])


def test_repartition_respects_large_shuffle_partition_count(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 20_000}):
        assert (
            ", 20000)"
            in repartition_across_cluster(spark.range(9), "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


def test_jaccard_join_prunes_dissimilar_short_texts_within_a_block(spark, monkeypatch):
    candidate_counts = []
    original_group_pairs = similarity._group_pairs

    def spy_group_pairs(candidates, groups):
        candidate_counts.append(candidates.count())
        return original_group_pairs(candidates, groups)

    monkeypatch.setattr(similarity, "_group_pairs", spy_group_pairs)
    for num_rows in (2_000, 32_000):
        records_df = spark.range(num_rows).selectExpr(
            "id", "1 AS block", "right(conv(xxhash64(id), 10, 36), 6) AS text"
        )
        similarity.ngram_jaccard_join(
            similarity.group_by_text(records_df), Fraction(4, 5)
        )
        assert candidate_counts.pop() < num_rows / 100


class TestOrdered:
    @pytest.fixture
    def rows(self, spark, chance):
        keys = [chance.choice([1, 1, 2, chance.randrange(40)]) for _ in range(400)]
        data = [(key, time, chance.randrange(-9, 99)) for time, key in enumerate(keys)]
        with settings(spark, MANY_PARTITIONS):
            yield spark.createDataFrame(data, "key int, time int, value int")

    @staticmethod
    def calculate(df, window):
        value = col("value")
        filtered_df = window.previous(window.arrange(df), "before", value).filter(
            "time NOT BETWEEN 100 AND 300"
        )
        summed_df = window.running_sum(filtered_df, total=value, place=lit(1))
        return window.following(
            window.running_max(summed_df, "highest", value), "after", value
        )

    def test_hot_key_is_split_into_multiple_slices(self, rows):
        sliced_df = (
            SlicedOrderedWindow(["key"], ["time"]).arrange(rows).filter("key = 1")
        )
        assert sliced_df.select(SLICE_COLUMN).distinct().count() >= 3

    def test_sliced_window_matches_unsliced_window(self, rows):
        sliced_df = apply_ordered_window(
            rows, ["key"], ["time"], self.calculate, longest_unsliced=20
        )
        assert_same_rows(
            sliced_df, self.calculate(rows, OrderedWindow(["key"], ["time"]))
        )

    def test_global_window_supports_descending_order(self, rows):
        order_by = [-col("value"), "time"]
        sliced_df = self.calculate(rows, SlicedOrderedWindow([], order_by)).drop(
            SLICE_COLUMN
        )
        assert_same_rows(sliced_df, self.calculate(rows, OrderedWindow([], order_by)))


@pytest.mark.parametrize("longest_list", [0, 5, 1000])
def test_interval_join_returns_max_covering_value(spark, chance, longest_list):
    def random_key():
        return chance.choice([None, 1, 1, chance.randrange(30)])

    def random_date(start=date(1969, 10, 1), span_days=200):
        return (
            None
            if chance.random() < 0.03
            else start + timedelta(chance.randrange(-1, span_days))
        )

    start_dates = [random_date() for _ in range(300)]
    intervals = [
        (
            random_key(),
            start,
            random_date(start or date(1969, 10, 1), chance.choice([2, 9, 70])),
            chance.randrange(1000),
        )
        for start in start_dates
    ]
    points = [(random_key(), random_date()) for _ in range(1500)] + [
        (1, date.min),
        (1, date.max),
    ]

    def get_expected_max(key, day):
        key_intervals = [
            interval[1:]
            for interval in intervals
            if key is not None and day and interval[0] == key
        ]
        return max(
            (
                value
                for start, end, value in key_intervals
                if (start or day) <= day <= (end or day)
            ),
            default=None,
        )

    actual_df = join_max_covering_value(
        spark.createDataFrame(points, "key int, day date"),
        spark.createDataFrame(
            intervals, "key int, first_day date, last_day date, value int"
        ),
        "key",
        "day",
        longest_list,
    )
    assert_same_rows(
        actual_df, [(*point, get_expected_max(*point)) for point in points]
    )


def test_lower_median(spark, chance):
    groups = [[0], [0, 1], [5, 5, 5, 9], [2**63 - 1, 2**63 - 2, 2**63 - 3]]
    for base, digits in itertools.product((0, 10**9), range(12)):
        groups.append([base + chance.randrange(10**digits) for _ in range(50 + digits)])
    df = spark.createDataFrame(
        [(key, x) for key, group in enumerate(groups) for x in group], "key int, x long"
    )
    medians_df = lower_median(df.groupBy("key", "x").count(), ["key"], "x", "median")
    assert_same_rows(medians_df, enumerate(map(statistics.median_low, groups)))


class TestComponents:
    @pytest.mark.parametrize("small_graph_edges", [0, 10_000])
    def test_labels_chains_cycles_stars_and_isolated_nodes(
        self, spark, chance, small_graph_edges
    ):
        chain = list(range(-60, 60))
        cycle = chance.sample(range(100, 160), 60)
        star = list(range(2**62, 2**62 + 50))
        edges = [
            *itertools.pairwise(chain),
            *itertools.pairwise(cycle * 2),
            *((star[7], leaf) for leaf in star),
        ]
        components = [chain, cycle, star, [500], [501]]
        actual_df = connected_components(
            spark.createDataFrame(
                [(node,) for component in components for node in component], "node long"
            ),
            spark.createDataFrame([*edges, (500, 500)], "a long, b long"),
            small_graph_edges,
        )
        assert_same_rows(
            actual_df,
            [
                (node, min(component), len(component))
                for component in components
                for node in component
            ],
        )

    def test_shared_value_produces_one_edge_per_node(self, spark):
        links_df = spark.range(1000).withColumn("shared", lit("same"))
        assert build_star_edges(links_df, "id", ["shared"]).count() == 1000


class TestSimilarity:
    @pytest.fixture
    def records(self, chance):
        """Generate clusters of near-duplicate texts of varying length, each text a few random edits from the last."""
        texts = []
        for length in [*range(1, 9), *range(9, 100, 4)]:
            chars = chance.choices("abcdeé🏠", k=length)
            for _ in range(8):
                texts += ["".join(chars)] * chance.choice([1, 1, 1, 5])
                for _ in range(chance.choice([1, 1, 2])):
                    pos = chance.choice([0, len(chars), chance.randint(0, len(chars))])
                    chars[pos : pos + chance.randint(0, 1)] = chance.choices(
                        "abé", k=chance.randint(0, 1)
                    )
        texts += ["abab", "baba", "ababa", "aaa", "aaaa"]
        return [
            (record_id, int(chance.random() < 0.1), text)
            for record_id, text in enumerate(texts)
        ]

    @staticmethod
    def pairs(spark, records, join_fn):
        df = spark.createDataFrame(records, "id long, block int, text string")
        groups = similarity.group_by_text(df)
        return similarity.expand_to_record_pairs(
            df, groups, join_fn(groups), tile_records=2
        )

    @pytest.mark.parametrize(
        "most_edits, common_segment", [(2, 0), (2, 3), (2, 10_000), (1, 3), (3, 10_000)]
    )
    def test_edit_distance_join_returns_each_matching_pair_once(
        self, spark, records, most_edits, common_segment
    ):
        df = spark.createDataFrame(records, "id long, block int, text string")
        all_pairs_df = df.toDF("id_a", "block", "one").join(
            df.toDF("id_b", "block", "other"), "block"
        )
        distances_df = all_pairs_df.selectExpr(
            "id_a", "id_b", "levenshtein(one, other) AS edits"
        ).filter("id_a < id_b")
        actual_df = self.pairs(
            spark,
            records,
            lambda groups: similarity.edit_distance_join(
                groups, most_edits, common_segment
            ),
        )
        assert_same_rows(actual_df, distances_df.filter(col("edits") <= most_edits))

    @pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
    def test_jaccard_join_returns_each_matching_pair_once(
        self, spark, records, threshold
    ):
        records = [record for record in records if len(record[2]) >= 3]
        trigram_sets = [
            (record_id, block, set(zip(text, text[1:], text[2:])))
            for record_id, block, text in records
        ]
        expected = [
            (id_a, id_b, len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b))
            for (id_a, block_a, trigrams_a), (
                id_b,
                block_b,
                trigrams_b,
            ) in itertools.combinations(trigram_sets, 2)
            if block_a == block_b
            and len(trigrams_a & trigrams_b) >= threshold * len(trigrams_a | trigrams_b)
        ]
        actual_df = self.pairs(
            spark,
            records,
            lambda groups: similarity.ngram_jaccard_join(groups, threshold),
        )
        assert_same_rows(actual_df, expected)
