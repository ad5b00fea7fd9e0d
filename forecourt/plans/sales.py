"""Sales analyses over the clean sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
    year,
)

from forecourt.functions.classes import price_class
from forecourt.functions.money import MONEY_TYPE, exact_sum, zero_if_null
from forecourt.functions.text import match_key, null_if_in
from forecourt.functions.times import age_in_years, month_label
from forecourt.operators.joins import lookup, union_by_name
from forecourt.operators.ordered import SlicedOrderedWindow
from forecourt.plans.reports import NO_ADDRESS

MAX_PLAUSIBLE_AGE = 110


def rollup(sales: DataFrame) -> DataFrame:
    """Aggregate units, revenue and distinct buyers by year, price class and model, with all subtotals.

    `rolled_up` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for year, 2 for class and 1 for model.
    """
    classified_sales = sales.withColumns(
        {"sale_year": year("invoice_date"), "class": price_class(col("price_amount"))}
    )
    dimensions = ["sale_year", "class", "model_key"]
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")

    # Sums roll up from a small pre-aggregate; only the distinct buyer count needs every sale at every level.
    sums = (
        _aggregate_by_spelling(classified_sales, "sale_year", "class")
        .cube(*dimensions)
        .agg(grouping_id, *_spelling_merge_aggregates())
    )
    buyer_counts = (
        classified_sales.withColumn("model_key", match_key("model"))
        .cube(*dimensions)
        .agg(grouping_id, count_distinct("customer_id").alias("buyers"))
    )
    measures = [
        F.max(name).alias(name) for name in ("model", "units", "total", "buyers")
    ]
    return (
        union_by_name(sums, buyer_counts)
        .groupBy("rolled_up", *dimensions)
        .agg(*measures)
        .withColumn("model", when(col("model_key").isNotNull(), col("model")))
        .drop("model_key")
    )


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Return each model's monthly sales, gap-filled from first to last sale, with YTD revenue, MoM change and YoY growth."""
    dated_sales = sales.dropna(subset=["model", "invoice_date"]).withColumn(
        "sold_in", trunc("invoice_date", "month")
    )
    monthly = (
        _aggregate_by_spelling(dated_sales, "sold_in")
        .groupBy("model_key", "sold_in")
        .agg(*_spelling_merge_aggregates())
    )

    model_window = Window.partitionBy("model_key")
    fill_end_month = coalesce(
        add_months(lead("sold_in").over(model_window.orderBy("sold_in")), -1), "sold_in"
    )
    has_sales = col("month") == col("sold_in")
    series = (
        monthly.withColumns(
            {"model": F.min("model").over(model_window), "until": fill_end_month}
        )
        .withColumn(
            "month", explode(sequence("sold_in", "until", expr("interval 1 month")))
        )
        .withColumn("units", when(has_sales, col("units")).otherwise(0))
        .withColumn("total", zero_if_null(when(has_sales, col("total"))))
    )

    total = col("total")
    trend_window = model_window.orderBy("month")
    prior_year_total = lag(total, 12).over(trend_window)
    ytd_window = Window.partitionBy("model_key", year("month")).orderBy("month")
    return series.select(
        "model",
        month_label("month").alias("periode"),
        "units",
        "total",
        F.sum(total).over(ytd_window).cast(MONEY_TYPE).alias("year_to_date"),
        (total - lag(total).over(trend_window)).cast(MONEY_TYPE).alias("month_change"),
        try_divide(
            (total - prior_year_total).cast("double"), prior_year_total.cast("double")
        ).alias("year_growth"),
    )


def get_top_models(sales: DataFrame, addresses: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` best-selling models per year and province, based on each buyer's latest address."""
    provinces = addresses.select(
        "customer_id", null_if_in(col("province"), "").alias("province")
    )
    sales_with_province = (
        lookup(
            sales.dropna(subset=["model", "invoice_date"]), provinces, ["customer_id"]
        )
        .fillna({"province": NO_ADDRESS})
        .withColumn("sale_year", year("invoice_date"))
    )
    rank_window = Window.partitionBy("sale_year", "province").orderBy(
        desc("units"), desc("total"), "model"
    )
    return (
        _aggregate_by_spelling(sales_with_province, "sale_year", "province")
        .groupBy("sale_year", "province", "model_key")
        .agg(*_spelling_merge_aggregates())
        .withColumn("total", zero_if_null("total"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("sale_year", "province", "place", "model", "units", "total")
    )


def aggregate_by_buyer_group(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate yearly revenue and units per price class for companies and for individuals by age at purchase."""
    buyers = customers.select(col("id").alias("customer_id"), "dob", "customer_type")
    age = age_in_years("dob", "invoice_date")
    buyer_group = (
        when(col("customer_type").isNull(), "NO_CUSTOMER")
        .when(col("customer_type") == "CORPORATE", "CORPORATE")
        .when(age.between(0, 29), "UNDER_30")
        .when(age.between(30, 44), "30_TO_44")
        .when(age.between(45, 59), "45_TO_59")
        .when(age.between(60, MAX_PLAUSIBLE_AGE), "60_PLUS")
        .otherwise("AGE_UNKNOWN")
    )
    unit_counts = [
        count_if(col("class") == name).alias(f"{name.lower()}_units")
        for name in ("LOW", "MEDIUM", "HIGH", "UNCLASSIFIED")
    ]
    return (
        lookup(sales, buyers, ["customer_id"])
        .withColumn("class", price_class(col("price_amount")))
        .groupBy(
            year("invoice_date").alias("sale_year"), buyer_group.alias("buyer_group")
        )
        .agg(*unit_counts, zero_if_null(exact_sum("price_amount")).alias("total"))
    )


def compute_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank paying customers by revenue and compute the cumulative revenue share at each rank."""
    paid_sales = sales.filter(
        col("customer_id").isNotNull() & (col("price_amount") > 0)
    )
    per_customer = paid_sales.groupBy("customer_id").agg(
        exact_sum("price_amount").alias("total")
    )
    rank_window = SlicedOrderedWindow(["league"], [-col("total"), "customer_id"])
    totals = rank_window.arrange(
        per_customer.withColumn("league", lit("all customers"))
    )
    total_revenue = totals.select(F.sum("total").cast("double")).scalar()
    return rank_window.running_sum(
        totals, place=lit(1), running_total=col("total")
    ).select(
        "customer_id",
        "total",
        "place",
        col("running_total").cast(MONEY_TYPE).alias("running_total"),
        (col("running_total").cast("double") / total_revenue).alias("running_share"),
    )


def compute_repurchase_flows(sales: DataFrame) -> DataFrame:
    """Compute repurchases, distinct customers and mean days between purchases for each model-to-model transition."""
    return (
        aggregate_purchase_days(get_purchases(sales))
        .dropna(subset=["previous_model"])
        .groupBy(
            col("previous_model").alias("from_model"),
            col("first_model").alias("to_model"),
        )
        .agg(
            count("*").alias("repurchases"),
            count_distinct("customer_id").alias("customers"),
            avg("days_since_previous").alias("mean_days"),
        )
    )


def get_purchases(sales: DataFrame) -> DataFrame:
    """Return the customer, invoice date and canonical model name of each sale that has all three."""
    purchases = sales.select("customer_id", "invoice_date", "model").dropna()
    canonical_model = F.min("model").over(Window.partitionBy(match_key("model")))
    model_mapping = (
        purchases.select("model").distinct().withColumn("standard", canonical_model)
    )
    return lookup(purchases, model_mapping, ["model"]).select(
        "customer_id", "invoice_date", col("standard").alias("model")
    )


def aggregate_purchase_days(purchases: DataFrame) -> DataFrame:
    """Aggregate `get_purchases` output by customer and date, linking each row to the customer's previous purchase date.

    Same-day purchases are ordered by model name. Keeping only the first and last model limits each window
    partition to one row per day, even for fleet customers.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("invoice_date")
    return (
        purchases.groupBy("customer_id", "invoice_date")
        .agg(F.min("model").alias("first_model"), F.max("model").alias("last_model"))
        .withColumn("previous_model", lag("last_model").over(customer_window))
        .withColumn(
            "days_since_previous",
            datediff("invoice_date", lag("invoice_date").over(customer_window)),
        )
    )


def _aggregate_by_spelling(sales: DataFrame, *dimensions: str) -> DataFrame:
    """Pre-aggregate units and revenue by exact model spelling, using a hash aggregation that leaves few rows to merge."""
    return (
        sales.groupBy(*dimensions, "model")
        .agg(count("*").alias("units"), exact_sum("price_amount").alias("total"))
        .withColumn("model_key", match_key("model"))
    )


def _spelling_merge_aggregates() -> list[Column]:
    return [
        F.min("model").alias("model"),
        F.sum("units").alias("units"),
        F.sum("total").cast(MONEY_TYPE).alias("total"),
    ]
