"""Forecast monthly workshop ticket volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    greatest,
    lag,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

# Half-lives in months for exponentially weighting the full history: slow decay for seasonality, fast for the trend.
_SEASON_HALF_LIFE = 12
_TREND_HALF_LIFE = 6
# Pseudo-count, in tickets, that shrinks each seasonal factor towards 1.
_SEASON_PRIOR_TICKETS = 30


def forecast_tickets(tickets: DataFrame, year: int) -> DataFrame:
    """Return the monthly `forecast` and actual ticket counts in `year` for each service type active the year before.

    The forecast is the service type's linear trend multiplied by a seasonal factor shared by all types. It is fitted
    only on tickets dated before `year`, with recent tickets weighted more heavily.
    """
    month, count = col("month"), col("tickets")
    series = _build_monthly_series(tickets, year).withColumn(
        "calendar_month", pmod(month, lit(12)) + 1
    )

    fitted = series.filter(month < 0).withColumn(
        "expected", _fit_trend(count, _SEASON_HALF_LIFE)
    )
    observed, expected = (
        F.sum(_recency_weight(_SEASON_HALF_LIFE) * col(name))
        for name in ("tickets", "expected")
    )
    factor = (observed + _SEASON_PRIOR_TICKETS) / (expected + _SEASON_PRIOR_TICKETS)
    seasonal_factors = fitted.groupBy("calendar_month").agg(factor.alias("season"))

    trend = _fit_trend(when(month < 0, count / col("season")), _TREND_HALF_LIFE)
    prior_year_count = lag(count, 12, 0).over(
        Window.partitionBy("service_type").orderBy(month)
    )
    return (
        series.join(seasonal_factors, "calendar_month", "left")
        .fillna({"season": 1.0})
        .withColumns(
            {"forecast": trend * col("season"), "year_before": prior_year_count}
        )
        .filter(month >= 0)
        .withColumn("periode", format_string(f"{year}-%02d", "calendar_month"))
        .select(
            "service_type", "periode", count.alias("actual"), "year_before", "forecast"
        )
    )


def _build_monthly_series(tickets: DataFrame, year: int) -> DataFrame:
    """Count `tickets` per service type and `month` (0 is January of `year`), zero-filled from each type's first month."""
    month_offset = (F.year("service_date") - year) * 12 + F.month("service_date") - 1
    return (
        tickets.select("service_type", month_offset.alias("month"))
        .filter(col("service_type").isNotNull() & (col("month") <= 11))
        .groupBy("service_type", "month")
        .count()
        .groupBy("service_type")
        .agg(
            map_from_entries(collect_list(struct("month", "count"))).alias("counts"),
            F.min("month").alias("first_month"),
            F.max(col("month").between(-12, -1)).alias("is_in_use"),
        )
        .filter("is_in_use")
        .withColumn("month", explode(sequence("first_month", lit(11))))
        .select(
            "service_type",
            "month",
            coalesce(try_element_at("counts", "month"), lit(0)).alias("tickets"),
        )
    )


def _recency_weight(half_life: int) -> Column:
    return F.pow(2, col("month") / half_life)


def _fit_trend(value: Column, half_life: int) -> Column:
    """Fit a weighted least-squares line to each service type's non-null values and evaluate it at the row's month.

    The slope is zero if there are fewer than 12 monthly values.
    """
    window = Window.partitionBy("service_type")
    month = col("month").cast("double")
    weight = when(value.isNotNull(), _recency_weight(half_life))

    def mean(term: Column) -> Column:
        return F.sum(weight * term).over(window) / F.sum(weight).over(window)

    slope = (mean(month * value) - mean(month) * mean(value)) / (
        mean(month * month) - mean(month) ** 2
    )
    trend_offset = when(
        F.count(value).over(window) >= 12, slope * (month - mean(month))
    ).otherwise(0.0)
    return greatest(mean(value) + trend_offset, lit(0.0))
