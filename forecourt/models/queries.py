"""Entry points that train and apply the models on the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.dealer import BOOKS_CLOSED_AT, Dealer
from forecourt.models.demand import forecast_tickets
from forecourt.models.prices import estimate_prices
from forecourt.models.recommendations import recommend_models
from forecourt.models.returns import predict_return_probabilities
from forecourt.models.segments import segment_buyers

# The last full year is held out by default so that predictions can be evaluated against it.
HELD_OUT_YEAR = BOOKS_CLOSED_AT.year - 1


def price_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices for unpriced sales and for a held-out test set."""
    return estimate_prices(Dealer(spark, data_dir).sales)


def service_return_model(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Return each vehicle's predicted probability of a workshop visit in `year`, with the actual outcome."""
    return predict_return_probabilities(Dealer(spark, data_dir).tickets, year)


def service_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Return forecast and actual monthly ticket counts per service type for `year`."""
    return forecast_tickets(Dealer(spark, data_dir).tickets, year)


def next_model_recommendation(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Recommend three vehicle models to each customer with a purchase before `year`."""
    return recommend_models(Dealer(spark, data_dir).sales, year)


def customer_segments(
    spark: SparkSession, data_dir: str, now: datetime = BOOKS_CLOSED_AT
) -> DataFrame:
    """Cluster buyers into five segments by recency, purchase count, spend and workshop usage."""
    dealer = Dealer(spark, data_dir)
    return segment_buyers(dealer.sales, dealer.tickets, now.date())
