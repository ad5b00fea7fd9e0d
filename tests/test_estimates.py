"""Test that approximate aggregates stay within their error bounds and models beat simple baselines on held-out data."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, when

from forecourt.dealer import Dealer
from forecourt.models.demand import forecast_tickets
from forecourt.models.prices import estimate_prices
from forecourt.models.recommendations import recommend_models
from forecourt.models.returns import predict_return_probabilities
from forecourt.plans.sketches import find_frequent_customers
from forecourt.ready_made import QUERIES
from tests.support import assert_same_rows, run_sql, fetch_sql_rows

VEHICLE_RECORDS_SQL = """
    SELECT min(vin) FILTER (year(service_date) < 2025) AS vin, bool_or(year(service_date) = 2025) AS returned,
           max(service_date) FILTER (year(service_date) < 2025) AS last_visit
    FROM tickets_kept WHERE vin_key IS NOT NULL GROUP BY vin_key HAVING last_visit IS NOT NULL
"""
PURCHASES_SQL = (
    "SELECT * FROM sales_kept WHERE customer_id IS NOT NULL AND model IS NOT NULL"
)


@pytest.fixture
def large_dir(sample_root):
    """Return the path to a dataset large enough for meaningful accuracy metrics."""
    return f"{sample_root}/sf0.1"


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT periode, count(*), count(DISTINCT vin_key), count(DISTINCT customer_id)
           FROM (SELECT *, unnest([strftime(service_date, '%Y-%m'), strftime(service_date, '%Y'), 'ALL']) AS periode
                 FROM tickets_kept WHERE service_date IS NOT NULL)
           GROUP BY periode""",
        "tickets_kept",
    )
    approx_rows = QUERIES["approx_active_vehicles"](spark, data_dir).collect()
    for approx_row, exact_row in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        """SELECT year(invoice_date), min(model), list_sort(list(price_amount))
           FROM sales_kept WHERE price_amount > 0 GROUP BY 1, model_key""",
        "sales_kept",
    )
    approx_rows = QUERIES["approx_price_quantiles"](spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in approx_rows],
        [(year, model, len(prices)) for year, model, prices in groups],
    )
    prices_by_group = {(year, model): prices for year, model, prices in groups}
    for row in approx_rows:
        prices, tolerance = (
            prices_by_group[row.sale_year, row.model],
            0.01 * row.units + 1,
        )
        for quantile, price in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert price in prices
            assert (
                bisect_left(prices, price) + 1 - tolerance
                <= quantile * row.units
                <= bisect_right(prices, price) + tolerance
            )


def test_all_heavy_hitters_are_found_with_bounded_count_error(spark, data_dir):
    exact_counts = dict(
        fetch_sql_rows(
            data_dir,
            "SELECT customer_id, count(customer_id) FROM after_sales_raw GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())
    heavy_hitters = QUERIES["approx_heavy_customers"](spark, data_dir).collect()
    assert {row.customer_id for row in heavy_hitters} >= {
        customer for customer, count in exact_counts.items() if count >= total / 1000
    }
    for row in heavy_hitters:
        assert row.total_rows == total
        assert (
            abs(row.estimated_rows - exact_counts[row.customer_id])
            <= total / 2000
            <= exact_counts[row.customer_id]
        )


def test_borderline_heavy_hitters_are_identified_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    total = 2_000_000
    frequent_case = "id % 1000 < 100 THEN -1 - id % 1000"
    infrequent_case = "id % 2000 < 200 AND id > 2000 THEN -1 - id % 2000"
    customer_id_expr = (
        f"CASE WHEN {frequent_case} WHEN {infrequent_case} ELSE id END AS customer_id"
    )
    heavy_hitters = find_frequent_customers(
        spark.range(total, numPartitions=8).selectExpr(customer_id_expr)
    ).collect()
    assert sorted(row.customer_id for row in heavy_hitters) == list(range(-100, 0))
    assert all(
        abs(row.estimated_rows - total / 1000) <= total / 2000 for row in heavy_hitters
    )


def test_every_unpriced_and_test_sale_gets_a_positive_estimate(spark, data_dir):
    expected = fetch_sql_rows(
        data_dir,
        """SELECT if(price_amount > 0, 'test', 'unpriced') AS role, vin, model, invoice_date, price_amount
           FROM sales_kept
           WHERE model IS NOT NULL AND invoice_date IS NOT NULL AND (role = 'unpriced' OR day(invoice_date) % 5 = 0)""",
        "sales_kept",
    )
    estimates = QUERIES["price_estimate_model"](spark, data_dir).collect()
    assert_same_rows([row[:5] for row in estimates], expected)
    assert all(0 < row.estimate < math.inf for row in estimates)


def test_price_estimates_beat_per_model_median_baseline(spark, large_dir):
    [(baseline_error,)] = fetch_sql_rows(
        large_dir,
        """SELECT median(abs(usual - price_amount) / price_amount) FILTER (day(invoice_date) % 5 = 0)
           FROM (SELECT *,
                        median(price_amount) FILTER (day(invoice_date) % 5 > 0) OVER (PARTITION BY model_key) usual
                 FROM sales_kept WHERE price_amount > 0 AND model IS NOT NULL)""",
        "sales_kept",
    )
    test_pdf = (
        QUERIES["price_estimate_model"](spark, large_dir)
        .where("role = 'test'")
        .toPandas()
    )
    error = (
        (test_pdf.estimate - test_pdf.price_amount).abs() / test_pdf.price_amount
    ).median()
    assert error <= 0.9 * baseline_error


def test_every_previously_serviced_vehicle_gets_a_return_probability(spark, data_dir):
    predictions = QUERIES["service_return_model"](spark, data_dir).collect()
    expected = fetch_sql_rows(data_dir, VEHICLE_RECORDS_SQL, "tickets_kept")
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in expected])
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_return_probabilities_match_recency_auc_and_beat_constant_brier_score(
    spark, large_dir
):
    predictions_pdf = QUERIES["service_return_model"](spark, large_dir).toPandas()
    vehicles_pdf = run_sql(large_dir, VEHICLE_RECORDS_SQL, "tickets_kept").to_pandas()
    recency_auc = area_under_roc(
        vehicles_pdf.returned, pd.to_datetime(vehicles_pdf.last_visit)
    )
    assert (
        area_under_roc(predictions_pdf.returned, predictions_pdf.probability)
        >= recency_auc - 0.01
    )
    assert (
        (predictions_pdf.probability - predictions_pdf.returned) ** 2
    ).mean() < predictions_pdf.returned.var(ddof=0)


def test_every_active_service_type_gets_twelve_monthly_forecasts(spark, data_dir):
    expected = fetch_sql_rows(
        data_dir,
        """SELECT service_type, printf('2025-%02d', number),
                  count(*) FILTER (year(service_date) = 2025 AND month(service_date) = number),
                  count(*) FILTER (year(service_date) = 2024 AND month(service_date) = number)
           FROM tickets_kept, range(1, 13) months (number)
           WHERE service_type IS NOT NULL GROUP BY service_type, number HAVING bool_or(year(service_date) = 2024)""",
        "tickets_kept",
    )
    forecasts = QUERIES["service_demand_forecast"](spark, data_dir).collect()
    assert_same_rows([row[:4] for row in forecasts], expected)
    assert all(0 <= row.forecast < math.inf for row in forecasts)


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    pdf = QUERIES["service_demand_forecast"](spark, large_dir).toPandas()
    assert (pdf.forecast - pdf.actual).abs().sum() <= 0.9 * (
        pdf.year_before - pdf.actual
    ).abs().sum()


def test_oldest_tickets_affect_forecast(spark, sample_root):
    tickets_df = Dealer(spark, f"{sample_root}/sf0.01").tickets
    inputs = tickets_df, tickets_df.where(
        "year(service_date) > 2021 OR day(service_date) > 15"
    )
    full_total, filtered_total = (
        forecast_tickets(df, 2025).agg({"forecast": "sum"}).first()[0] for df in inputs
    )
    assert full_total != pytest.approx(filtered_total, rel=1e-4)


def test_every_past_buyer_is_recommended_three_distinct_known_models(spark, data_dir):
    train_sql = f"({PURCHASES_SQL} AND year(invoice_date) < 2025)"
    buyers = fetch_sql_rows(
        data_dir, f"SELECT DISTINCT customer_id FROM {train_sql}", "sales_kept"
    )
    models = fetch_sql_rows(
        data_dir, f"SELECT min(model) FROM {train_sql} GROUP BY model_key", "sales_kept"
    )
    recommendations = QUERIES["next_model_recommendation"](spark, data_dir).collect()
    ranks = (1, 2, 3)[: len(models)]
    assert_same_rows(
        [row[:2] for row in recommendations],
        [(buyer, rank) for (buyer,) in buyers for rank in ranks],
    )
    assert len({(row.customer_id, row.model) for row in recommendations}) == len(
        recommendations
    )
    assert {(row.model,) for row in recommendations} <= set(models)


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    purchases_pdf = run_sql(
        large_dir,
        f"SELECT *, year(invoice_date) AS sold FROM ({PURCHASES_SQL}) WHERE sold <= 2025",
        "sales_kept",
    ).to_pandas()
    train_pdf = purchases_pdf[purchases_pdf.sold < 2025]
    test_pdf = purchases_pdf[
        (purchases_pdf.sold == 2025)
        & purchases_pdf.customer_id.isin(train_pdf.customer_id)
    ]
    best_sellers = train_pdf.model_key.value_counts().index[:3]
    recommendations_pdf = QUERIES["next_model_recommendation"](
        spark, large_dir
    ).toPandas()
    recommendations_pdf = recommendations_pdf.merge(
        train_pdf[["model", "model_key"]].drop_duplicates()
    )
    hits = test_pdf.merge(
        recommendations_pdf, on=["customer_id", "model_key"]
    ).customer_id.nunique()
    assert (
        hits
        >= 1.2 * test_pdf[test_pdf.model_key.isin(best_sellers)].customer_id.nunique()
    )


def test_every_paying_buyer_has_features_and_a_segment(spark, data_dir):
    expected_features = fetch_sql_rows(
        data_dir,
        """SELECT customer_id, DATE '2026-01-01' - max(invoice_date), count(*), sum(price_amount),
                  (SELECT count(*) FROM tickets_kept ticket WHERE ticket.customer_id = sale.customer_id)
           FROM sales_kept sale
           WHERE customer_id IS NOT NULL AND year(invoice_date) < 2026 AND price_amount > 0 GROUP BY customer_id""",
        "sales_kept",
        "tickets_kept",
    )
    buyers = QUERIES["customer_segments"](spark, data_dir).collect()
    assert_same_rows([row[:5] for row in buyers], expected_features)
    assert {row.segment for row in buyers} <= set(range(5))


def test_segment_clusters_are_compact_and_converged(spark, large_dir):
    buyers_pdf = QUERIES["customer_segments"](spark, large_dir).toPandas()
    log_features = np.log1p(
        buyers_pdf[
            ["recency_days", "sale_count", "total_spent", "ticket_count"]
        ].to_numpy(float)
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(buyers_pdf.segment) == set(range(5))
    centroids = np.stack(
        [
            scaled_features[buyers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.97
    assert ((scaled_features - centroids[buyers_pdf.segment]) ** 2).sum() <= 0.55 * (
        scaled_features**2
    ).sum()


class TestHeldOutDataHasNoInfluence:
    @pytest.fixture
    def dealer(self, spark, sample_root):
        return Dealer(spark, f"{sample_root}/sf0.001")

    def test_no_leakage_into_price_estimates(self, dealer):
        price = col("price_amount")
        is_test = (day("invoice_date") % 5 == 0) & (price > 0)
        altered_df = dealer.sales.withColumn(
            "price_amount", when(is_test, 1).otherwise(price)
        )
        assert_same_rows(
            *(
                estimate_prices(df).drop("price_amount")
                for df in (altered_df, dealer.sales)
            )
        )

    def test_no_leakage_into_return_probabilities(self, dealer):
        inputs = dealer.tickets, dealer.tickets.where("year(service_date) < 2025")
        predictions = (
            predict_return_probabilities(tickets_df, 2025) for tickets_df in inputs
        )
        assert_same_rows(
            *(df.select("vin", F.round("probability", 6)) for df in predictions)
        )

    def test_no_leakage_into_forecasts(self, dealer):
        inputs = dealer.tickets, dealer.tickets.where("year(service_date) < 2025")
        assert_same_rows(
            *(
                forecast_tickets(tickets_df, 2025).drop("actual")
                for tickets_df in inputs
            )
        )

    def test_no_leakage_into_recommendations(self, dealer):
        inputs = dealer.sales, dealer.sales.where("year(invoice_date) < 2025")
        assert_same_rows(*(recommend_models(sales_df, 2025) for sales_df in inputs))
