"""Vehicle-level analyses of sales and service history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    first,
    floor,
    lit,
    struct,
    trunc,
    when,
)

from forecourt.functions.text import match_key
from forecourt.functions.times import month_label
from forecourt.operators.intervals import join_max_covering_value
from forecourt.plans.reports import contact_details, with_contact_details

# Placeholder values entered when the VIN is unavailable.
PLACEHOLDER_VINS = ("", "0", "TANPA-NOMOR")


def has_valid_vin(placeholders: Sequence[str] = PLACEHOLDER_VINS) -> Column:
    """Return a predicate that is true when `vin_key` is neither null nor a placeholder."""
    return ~col("vin_key").isin(
        [match_key(lit(placeholder)) for placeholder in placeholders]
    )


def get_vehicle_events(sales: DataFrame, tickets: DataFrame) -> DataFrame:
    """Union sales and tickets with a non-null VIN, returning `vin`, `vin_key`, `customer_id`, `day` and `is_sale`."""
    sale_events = sales.select(
        "vin",
        "customer_id",
        col("invoice_date").alias("day"),
        lit(True).alias("is_sale"),
    )
    service_events = tickets.select(
        "vin",
        "customer_id",
        col("service_date").alias("day"),
        lit(False).alias("is_sale"),
    )
    return (
        sale_events.unionByName(service_events)
        .dropna(subset=["vin"])
        .withColumn("vin_key", match_key("vin"))
    )


def build_service_summary(sales: DataFrame, tickets: DataFrame) -> DataFrame:
    """Summarize each vehicle's sales, tickets, days to first service and longest gap between services."""
    daily = (
        get_vehicle_events(sales, tickets)
        .groupBy("vin_key", "day")
        .agg(
            F.min("vin").alias("vin"),
            count_if("is_sale").alias("sales"),
            count_if(~col("is_sale")).alias("tickets"),
        )
    )
    sale_date = when(col("sales") > 0, col("day"))
    service_date = when(col("tickets") > 0, col("day"))
    vehicle_window = Window.partitionBy("vin_key").orderBy("day")
    preceding_window = vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily.withColumns(
            {
                "sold_on": F.min(sale_date).over(vehicle_window),
                "came_on": F.max(service_date).over(preceding_window),
            }
        )
        .groupBy("vin_key")
        .agg(
            F.min("vin").alias("vin"),
            F.sum("sales").alias("sale_count"),
            F.sum("tickets").alias("ticket_count"),
            F.min(sale_date).alias("first_sale_date"),
            F.max(service_date).alias("last_service_date"),
            F.min(datediff(service_date, "sold_on")).alias("days_to_first_service"),
            F.max(datediff(service_date, "came_on")).alias("longest_gap_days"),
        )
        .drop("vin_key")
    )


def check_ticket_owners(sales: DataFrame, tickets: DataFrame) -> DataFrame:
    """Join each ticket to the vehicle's latest sale as of the service date and check whether the customer is the buyer."""
    sale = struct(
        col("invoice_date").alias("sale_date"),
        "created_at",
        col("customer_id").alias("buyer_id"),
    )
    dated_sales = sales.dropna(subset=["vin", "invoice_date"]).select(
        match_key("vin").alias("vin_key"), sale.alias("sale")
    )

    # A sale is valid from its date onward. An all-null sentinel is always valid and sorts below any real sale,
    # which distinguishes a vehicle sold after the service date from one that was never sold.
    sentinel = struct(
        *(lit(None).alias(name) for name in ("sale_date", "created_at", "buyer_id"))
    )
    ownership_intervals = dated_sales.select(
        "vin_key", explode(array("sale", sentinel)).alias("value")
    ).withColumns(
        {"first_day": col("value.sale_date"), "last_day": lit(None).cast("date")}
    )
    keyed_tickets = tickets.select(
        "service_ticket",
        "customer_id",
        "service_date",
        match_key("vin").alias("vin_key"),
    )
    status = (
        when(col("vin_key").isNull() | col("service_date").isNull(), "incomplete")
        .when(col("value").isNull(), "never_sold")
        .when(col("value.sale_date").isNull(), "before_sale")
        .when(col("customer_id") == col("value.buyer_id"), "buyer")
        .when(col("customer_id") != col("value.buyer_id"), "other_customer")
        .otherwise("unknown")
    )
    joined = join_max_covering_value(
        keyed_tickets, ownership_intervals, "vin_key", "service_date"
    ).withColumn("verdict", status)
    return joined.select(
        "service_ticket", "customer_id", "value.buyer_id", "value.sale_date", "verdict"
    )


def compute_retention_cohorts(sales: DataFrame, tickets: DataFrame) -> DataFrame:
    """Group vehicles into cohorts by month of first sale and compute the share serviced in each year since that sale."""
    daily = (
        get_vehicle_events(sales, tickets)
        .dropna(subset=["day"])
        .groupBy("vin_key", "day")
        .agg(
            F.max("is_sale").alias("is_sale"),
            count_if(~col("is_sale")).alias("tickets"),
        )
    )
    first_sale = F.min(when(col("is_sale"), col("day"))).over(
        Window.partitionBy("vin_key")
    )
    age_year = floor(datediff("day", "first_sale") / 365).cast("int")
    cohort_years = (
        daily.withColumn("first_sale", first_sale)
        .filter(col("day") >= col("first_sale"))
        .groupBy(
            "vin_key",
            trunc("first_sale", "month").alias("month"),
            age_year.alias("age_year"),
        )
        .agg(F.sum("tickets").alias("tickets"))
        .groupBy("month", "age_year")
        .agg(
            count("*").alias("vehicles"),
            count_if(col("tickets") > 0).alias("serviced"),
            F.sum("tickets").alias("tickets"),
        )
    )

    # Year 0 gives the cohort size: every vehicle has a sale event in it, whether serviced or not.
    cohort_size = first("vehicles").over(
        Window.partitionBy("month").orderBy("age_year")
    )
    return (
        cohort_years.withColumn("cohort_size", cohort_size)
        .filter(col("tickets") > 0)
        .select(
            month_label("month").alias("cohort"),
            "age_year",
            "cohort_size",
            "serviced",
            "tickets",
        )
        .withColumn("retention", col("serviced") / col("cohort_size"))
    )


def find_overdue_vehicles(
    sales: DataFrame,
    tickets: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    as_of_date: date,
    threshold_days: int = 180,
) -> DataFrame:
    """Find vehicles last seen over `threshold_days` before `as_of_date`, with the latest customer's contact details."""
    latest_event = F.max(struct("day", "is_sale", "customer_id"))
    overdue_vehicles = (
        get_vehicle_events(sales, tickets)
        .filter(col("day") < as_of_date)
        .groupBy("vin_key")
        .agg(F.min("vin").alias("vin"), latest_event.alias("last"))
        .select("vin", col("last.day").alias("last_seen"), "last.customer_id")
        .withColumn("days_since", datediff(lit(as_of_date), "last_seen"))
        .filter(col("days_since") > threshold_days)
    )
    reminders = with_contact_details(
        overdue_vehicles, contact_details(customers, addresses)
    )
    return reminders.select(
        "vin", "last_seen", "days_since", "customer_id", "customer_name", "address"
    )
