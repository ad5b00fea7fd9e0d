"""Approximate aggregations using sketches whose size is bounded regardless of data volume."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
    year,
)

from forecourt.functions.text import match_key
from forecourt.functions.times import month_label, year_label

MONTHLY_ACTIVITY_SCHEMA = (
    "month date, tickets bigint, vehicles binary, customers binary"
)

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
_HYPERLOGLOG_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000
# Frequent-items sketches are merged in this many tasks before the final merge, so no single task reads them all.
_MERGE_FAN_IN = 256


def build_monthly_activity_sketches(tickets: DataFrame) -> DataFrame:
    """Build monthly ticket counts and mergeable HyperLogLog sketches of distinct vehicles and customers."""

    def hll_sketch(column: Column) -> Column:
        # Hash first because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _HYPERLOGLOG_BITS
        )

    return (
        tickets.dropna(subset=["service_date"])
        .withColumn("vin_key", match_key("vin"))
        .groupBy(trunc("service_date", "month").alias("month"))
        .agg(
            count("*").alias("tickets"),
            hll_sketch(col("vin_key")).alias("vehicles"),
            hll_sketch(col("customer_id")).alias("customers"),
        )
    )


def estimate_activity_per_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up `build_monthly_activity_sketches` to tickets and estimated distinct vehicles and customers per month, year and ALL."""
    periods = explode(array(month_label("month"), year_label("month"), lit("ALL")))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("vehicles", "customers")
    ]
    return (
        monthly_sketches.withColumn("periode", periods)
        .groupBy("periode")
        .agg(F.sum("tickets").alias("tickets"), *estimates)
    )


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per model and year."""
    percents = (10, 50, 90)
    quantiles = percentile_approx(
        "price_amount", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    quantile_columns = [
        col("quantiles")[i].alias(f"p{percent}") for i, percent in enumerate(percents)
    ]
    return (
        sales.filter(col("price_amount") > 0)
        .groupBy(
            year("invoice_date").alias("sale_year"),
            match_key("model").alias("model_key"),
        )
        .agg(
            F.min("model").alias("model"),
            count("*").alias("units"),
            quantiles.alias("quantiles"),
        )
        .select("sale_year", "model", "units", *quantile_columns)
    )


def find_frequent_customers(
    tickets_raw: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return all customers with at least `min_share` of the raw ticket rows, and none with less than half that share.

    A frequent-items sketch that tracks m items overcounts by less than 3.5 / m of all rows. The sketch is sized to
    keep this error below 25% of `min_share`, and estimates are filtered at 75% of `min_share`.
    """
    tracked = math.ceil(3.5 * 4 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = (
        tickets_raw.dropna(subset=["customer_id"])
        .select("customer_id", (spark_partition_id() % _MERGE_FAN_IN).alias("part"))
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(customer_id, {tracked})").alias("items"),
            count("*").alias("rows"),
        )
        # Group by a constant; otherwise Spark fails when merging the sketches of an empty partition.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(items, {tracked})").alias("items"),
            F.sum("rows").alias("total_rows"),
        )
    )
    estimates = inline(expr(f"approx_top_k_estimate(items, {top_k})")).alias(
        "customer_id", "estimated_rows"
    )
    return sketch.select(estimates, "total_rows").filter(
        col("estimated_rows") >= col("total_rows") * min_share * 0.75
    )
