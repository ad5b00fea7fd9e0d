"""Data quality checks that profile the raw tables and audit what cleaning changes, drops or misses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    day,
    explode,
    grouping,
    inline,
    isnotnull,
    last_day,
    length,
    lit,
    month,
    struct,
    trim,
    trunc,
    when,
    year,
)

from forecourt.functions.classes import customer_type
from forecourt.functions.money import MONEY_TYPE, exact_sum, zero_if_null
from forecourt.functions.parsing import DAY_FIRST_DATE, price_amount, typed_date
from forecourt.functions.text import match_key, standard_code
from forecourt.functions.times import month_label
from forecourt.operators.joins import lookup, union_by_name
from forecourt.operators.quantiles import lower_median
from forecourt.plans.views import (
    PLACEHOLDER_BIRTH_DATE,
    TICKET_DEDUP_ORDER,
    sale_dedup_keys,
)
from forecourt.sources.scratch import materialize

_GROUPED_DIGITS = r"\d{1,3}(\.\d{3})+"

# Price format regexes, evaluated in order; the first match applies.
PRICE_FORMAT_PATTERNS = {
    "missing": r"^\z",
    "plain": r"^\d+\z",
    "dotted": rf"^{_GROUPED_DIGITS}\z",
    "cents": rf"^(\d+|{_GROUPED_DIGITS})\.\d\d?\z",
    "negative": "^-",
    "comma": ",",
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact null, distinct, top-value and blank counts and the maximum length for every column."""
    return union_by_name(
        *(
            _profile_table(df).select(lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        )
    )


def _profile_table(df: DataFrame) -> DataFrame:
    """Profile all columns in a single scan, using one grouping set per column."""
    columns = df.columns
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    column_name = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    frequencies = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(column_name.alias("column_name"), count("*").alias("_rows"))
        .select(
            "column_name",
            "_rows",
            array_contains(array(*map(isnotnull, columns)), True).alias("filled"),
            coalesce(*string_columns, lit(None).cast("string")).alias("text"),
        )
    )
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(columns)).alias("column_name")
    )

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("_rows")).otherwise(0)

    has_value = col("filled")
    return (
        union_by_name(frequencies, column_names_df)
        .groupBy("column_name")
        .agg(
            F.sum(row_count_if(has_value.isNotNull())).alias("row_count"),
            F.sum(row_count_if(~has_value)).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.max(row_count_if(has_value)).alias("top_count"),
            when(
                col("column_name").isin(string_columns),
                F.sum(row_count_if(trim("text") == "")),
            ).alias("blank_count"),
            F.max(length("text")).alias("max_length"),
        )
    )


def reconcile_sales(sales_raw: DataFrame) -> DataFrame:
    """Return monthly row counts and totals for raw sales, clean sales and removed duplicates."""
    dedup_keys = [expr.alias(name) for name, expr in sale_dedup_keys().items()]
    amount = coalesce(price_amount("price_key"), lit(0)).cast("decimal(19,0)")
    per_sale = (
        sales_raw.groupBy(*dedup_keys)
        .agg(count("*").alias("copies"))
        .withColumn("amount", amount)
    )

    def stage_aggregates(stage: str, row_count: Column) -> list[Column]:
        return [
            F.sum(row_count).alias(f"{stage}_rows"),
            F.sum(row_count * col("amount")).cast(MONEY_TYPE).alias(f"{stage}_total"),
        ]

    return per_sale.groupBy(month_label("invoice_date").alias("periode")).agg(
        *stage_aggregates("raw", col("copies")),
        *stage_aggregates("clean", lit(1)),
        *stage_aggregates("removed", col("copies") - 1),
        count_if(col("amount") == 0).alias("unpriced_rows"),
    )


def find_remaining_duplicates(sales: DataFrame) -> DataFrame:
    """Find clean sales that share a VIN, customer and invoice date, and compute the excess revenue."""
    amounts = (
        sales.dropna(subset=["vin", "customer_id", "invoice_date"])
        .groupBy(
            match_key("vin").alias("vin_key"),
            "customer_id",
            "invoice_date",
            "price_amount",
        )
        .agg(
            F.min("vin").alias("vin"),
            count("*").alias("copies"),
            exact_sum("price_amount").alias("total"),
        )
    )
    return (
        amounts.groupBy("vin_key", "customer_id", "invoice_date")
        .agg(
            F.min("vin").alias("vin"),
            F.sum("copies").alias("copies"),
            count("price_amount").alias("distinct_amounts"),
            zero_if_null(F.sum("total") - F.max("price_amount")).alias("excess_amount"),
        )
        .filter(col("copies") > 1)
        .select(
            "vin",
            "customer_id",
            "invoice_date",
            "copies",
            "distinct_amounts",
            "excess_amount",
        )
    )


def profile_price_formats(sales_raw: DataFrame) -> DataFrame:
    """Return the raw row count and parsed amount statistics for each price format."""
    price_text = coalesce(trim("price"), lit(""))
    price_format = coalesce(
        *(
            when(price_text.rlike(pattern), name)
            for name, pattern in PRICE_FORMAT_PATTERNS.items()
        ),
        lit("other"),
    )
    return (
        sales_raw.select(
            price_format.alias("shape"), price_amount("price").alias("amount")
        )
        .groupBy("shape")
        .agg(
            count("*").alias("row_count"),
            count_if(col("amount").isNull()).alias("null_amounts"),
            count_if(col("amount") == 0).alias("zero_amounts"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def audit_birth_dates(customers_raw: DataFrame) -> DataFrame:
    """Count customers by customer type and birth date validation status."""
    dob_text = trim("dob")
    parsed_dob = col("born")
    could_be_month_first = (
        dob_text.rlike(DAY_FIRST_DATE)
        & (day(parsed_dob) <= 12)
        & (day(parsed_dob) != month(parsed_dob))
    )
    status = (
        when(dob_text.isNull() | (dob_text == ""), "missing")
        .when(parsed_dob == PLACEHOLDER_BIRTH_DATE, "placeholder")
        .when(parsed_dob.isNull(), "unreadable")
        .when(parsed_dob > col("created_at").cast("date"), "after_registration")
        .when(could_be_month_first, "ambiguous")
        .otherwise("ok")
    )
    return (
        customers_raw.withColumn("born", typed_date(dob_text))
        .groupBy(customer_type("name").alias("customer_type"), status.alias("verdict"))
        .agg(count("*").alias("customers"))
    )


def find_discarded_corrections(tickets_raw: DataFrame) -> DataFrame:
    """Find fields that differ between a ticket's latest row and its earliest row, which deduplication keeps."""
    record = struct(*TICKET_DEDUP_ORDER)
    changed_tickets = (
        tickets_raw.dropna(subset=["service_ticket"])
        .groupBy(match_key("service_ticket").alias("ticket_key"))
        .agg(F.min(record).alias("kept"), F.max(record).alias("latest"))
        .filter(col("kept") != col("latest"))
    )

    def compare_field(field: str) -> Column:
        earliest, latest = (
            col(version)[field].cast("string") for version in ("kept", "latest")
        )
        if field == "service_type":
            earliest = standard_code(earliest)
            latest = standard_code(latest)
        is_equal = (
            match_key(earliest).eqNullSafe(match_key(latest))
            if field in ("vin", "model")
            else earliest.eqNullSafe(latest)
        )
        return struct(
            lit(field).alias("field"),
            earliest.alias("kept_value"),
            latest.alias("latest_value"),
            is_equal.alias("same"),
        )

    comparisons = array(
        *map(
            compare_field,
            ("vin", "customer_id", "model", "service_date", "service_type"),
        )
    )
    return (
        changed_tickets.select("kept.service_ticket", inline(comparisons))
        .filter(~col("same"))
        .drop("same")
    )


def compute_recording_delay(sales: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum recording delay in days for each month's sales and tickets.

    Percentiles come from a histogram of whole-day delays, which stays small regardless of the monthly row count.
    """

    def get_delays(df: DataFrame, source: str, date_col: str) -> DataFrame:
        recorded_date = col("created_at").cast("date")
        return df.dropna(subset=[date_col, "created_at"]).select(
            lit(source).alias("source"),
            trunc(date_col, "month").alias("month"),
            datediff(recorded_date, date_col).alias("delay"),
            (recorded_date > last_day(date_col)).alias("is_late"),
        )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("reached") * 100 >= col("all_rows") * percent, col("delay"))
        )

    month_window = Window.partitionBy("source", "periode")
    return (
        union_by_name(
            get_delays(sales, "sale", "invoice_date"),
            get_delays(tickets, "ticket", "service_date"),
        )
        .groupBy("source", "month", "delay")
        .agg(count("*").alias("rows"), count_if("is_late").alias("late_rows"))
        .withColumn("periode", month_label("month"))
        .withColumns(
            {
                "reached": F.sum("rows").over(month_window.orderBy("delay")),
                "all_rows": F.sum("rows").over(month_window),
            }
        )
        .groupBy("source", "periode")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("late_rows").alias("after_month_end"),
            percentile(50).alias("median_days"),
            percentile(95).alias("p95_days"),
            F.max("delay").alias("max_days"),
        )
    )


def find_price_outliers(sales: DataFrame) -> DataFrame:
    """Find sales priced over 5 median absolute deviations (MAD) and over 20% from the median for their model and year."""
    group_keys = ["model_key", "sale_year"]
    priced_sales = materialize(
        sales.dropna(subset=["model", "invoice_date"])
        .filter(col("price_amount") > 0)
        .drop("created_at")
        .withColumns(
            {"model_key": match_key("model"), "sale_year": year("invoice_date")}
        )
    )
    price_counts = priced_sales.groupBy(*group_keys, "price_amount").count()
    medians = materialize(
        lower_median(price_counts, group_keys, "price_amount", "median_amount")
    )

    deviation = F.abs(col("price_amount") - col("median_amount"))
    deviations = lookup(price_counts, medians, group_keys).withColumn(
        "deviation", deviation
    )
    median_deviations = materialize(
        lower_median(
            deviations, [*group_keys, "median_amount"], "deviation", "median_deviation"
        )
    )

    exceeds_mad_threshold = deviation > col("median_deviation").cast(MONEY_TYPE) * 5
    is_material = deviation.cast(MONEY_TYPE) * 5 > col("median_amount")
    return (
        lookup(priced_sales, median_deviations, group_keys)
        .filter(exceeds_mad_threshold & is_material)
        .drop(*group_keys)
    )
