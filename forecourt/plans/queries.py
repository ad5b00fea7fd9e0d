"""Query entry points that run the views, reports and analyses on the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.dealer import BOOKS_CLOSED_AT, Dealer
from forecourt.plans import (
    addresses,
    customers,
    quality,
    sales,
    sketches,
    vehicles,
    workshop,
)
from forecourt.schemas import RAW_TABLES


def customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with trimmed names, parsed birth dates and a customer type."""
    return Dealer(spark, data_dir).customers


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sales with parsed prices."""
    return Dealer(spark, data_dir).sales


def after_sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated workshop tickets with normalized service types."""
    return Dealer(spark, data_dir).tickets


def customer_addresses_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mailing address for each customer."""
    return Dealer(spark, data_dir).latest_addresses


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and buyers by year, price class and model, with all subtotals."""
    return sales.rollup(Dealer(spark, data_dir).sales)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly sales per model, with month-over-month and year-over-year changes."""
    return sales.compute_monthly_trend(Dealer(spark, data_dir).sales)


def top_models_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three models per year and province."""
    dealer = Dealer(spark, data_dir)
    return sales.get_top_models(dealer.sales, dealer.latest_addresses)


def sales_by_buyer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly sales by price class for corporate buyers and each age group."""
    dealer = Dealer(spark, data_dir)
    return sales.aggregate_by_buyer_group(dealer.sales, dealer.customers)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and compute the cumulative revenue share at each rank."""
    return sales.compute_revenue_concentration(Dealer(spark, data_dir).sales)


def repurchase_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model-to-model transitions of repeat buyers, with the mean days between purchases."""
    return sales.compute_repurchase_flows(Dealer(spark, data_dir).sales)


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the location, purchases and workshop activity of each registered customer."""
    dealer = Dealer(spark, data_dir)
    return customers.build_overview(
        dealer.customers, dealer.sales, dealer.tickets, dealer.latest_addresses
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced customer IDs that are missing from the customer table."""
    dealer = Dealer(spark, data_dir)
    pending_customers = dealer.table("customers_load")
    return customers.find_orphan_references(
        dealer.customers,
        pending_customers,
        dealer.sales,
        dealer.tickets,
        dealer.current_addresses,
    )


def vehicle_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales and service history of each vehicle that was sold or serviced."""
    dealer = Dealer(spark, data_dir)
    return vehicles.build_service_summary(dealer.sales, dealer.tickets)


def ticket_owner_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ticket's customer was the vehicle's last known buyer."""
    dealer = Dealer(spark, data_dir)
    return vehicles.check_ticket_owners(dealer.sales, dealer.tickets)


def service_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly service retention for each monthly cohort of sold vehicles."""
    dealer = Dealer(spark, data_dir)
    return vehicles.compute_retention_cohorts(dealer.sales, dealer.tickets)


def overdue_service_list(
    spark: SparkSession, data_dir: str, now: datetime = BOOKS_CLOSED_AT
) -> DataFrame:
    """List vehicles due for a service reminder, with customer contact details."""
    dealer = Dealer(spark, data_dir)
    return vehicles.find_overdue_vehicles(
        dealer.sales,
        dealer.tickets,
        dealer.customers,
        dealer.latest_addresses,
        now.date(),
    )


def repeat_visit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day repeat visit rate per model and service type."""
    return workshop.compute_repeat_visit_rates(Dealer(spark, data_dir).tickets)


def rolling_service_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's priority per service date from its trailing 365-day ticket count."""
    return workshop.compute_rolling_priority(Dealer(spark, data_dir).tickets)


def priority_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year vehicle transitions between service priorities."""
    return workshop.count_priority_transitions(Dealer(spark, data_dir).tickets)


def workshop_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per day and service type, with a 28-day moving average and a 7-day distinct vehicle count."""
    return workshop.compute_daily_load(Dealer(spark, data_dir).tickets)


def latest_address_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each address record and its source batch."""
    return addresses.get_latest_versions(Dealer(spark, data_dir).address_history)


def address_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address records that differ between the current and history tables."""
    dealer = Dealer(spark, data_dir)
    return addresses.detect_drift(dealer.address_history, dealer.current_addresses)


def address_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of each address record over time, with their validity periods."""
    return addresses.validity_periods(Dealer(spark, data_dir).address_history)


def late_address_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, stale and redelivered rows in each past address batch."""
    return addresses.delivery_lateness(Dealer(spark, data_dir).address_history)


def province_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves between provinces per year."""
    return addresses.province_moves(Dealer(spark, data_dir).address_history)


def ticket_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket to the customer's address as of the service date."""
    dealer = Dealer(spark, data_dir)
    return addresses.join_address_as_of_service_date(
        dealer.tickets, addresses.validity_periods(dealer.address_history)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, blanks and lengths for every raw column."""
    dealer = Dealer(spark, data_dir)
    return quality.profile_columns({name: dealer.table(name) for name in RAW_TABLES})


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and totals between raw and reported sales."""
    return quality.reconcile_sales(Dealer(spark, data_dir).table("sales_raw"))


def surviving_sale_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales missed by deduplication, and the excess revenue they add."""
    return quality.find_remaining_duplicates(Dealer(spark, data_dir).sales)


def price_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw price formats and the amounts parsed from each."""
    return quality.profile_price_formats(Dealer(spark, data_dir).table("sales_raw"))


def birth_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by customer type and birth date validation status."""
    return quality.audit_birth_dates(Dealer(spark, data_dir).table("customers_raw"))


def discarded_ticket_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections missing from the reports because deduplication keeps a ticket's earliest row."""
    return quality.find_discarded_corrections(
        Dealer(spark, data_dir).table("after_sales_raw")
    )


def recording_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly recording delay statistics for sales and tickets."""
    dealer = Dealer(spark, data_dir)
    return quality.compute_recording_delay(dealer.sales, dealer.tickets)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose price is an outlier for their model and year."""
    return quality.find_price_outliers(Dealer(spark, data_dir).sales)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per model and year."""
    return sketches.estimate_price_quantiles(Dealer(spark, data_dir).sales)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters (fleet customers) with at least 0.1% of raw ticket rows."""
    return sketches.find_frequent_customers(
        Dealer(spark, data_dir).table("after_sales_raw")
    )
