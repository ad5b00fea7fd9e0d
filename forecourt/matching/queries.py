"""Entry points that run the matching jobs on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.dealer import Dealer
from forecourt.matching import duplicates, linkage, networks, places
from forecourt.plans.customers import get_new_customers
from forecourt.plans.vehicles import PLACEHOLDER_VINS
from forecourt.plans.views import clean_customers
from forecourt.sources.scratch import materialize


def duplicate_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs with the same birth date and names within an edit distance of two."""
    return duplicates.find_duplicate_customers(Dealer(spark, data_dir).customers)


def similar_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate addresses in the same city, which would cause duplicate mailings."""
    return duplicates.find_similar_addresses(Dealer(spark, data_dir).current_addresses)


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each registered customer to a household."""
    dealer = Dealer(spark, data_dir)
    return networks.assign_households(dealer.customers, dealer.current_addresses)


def vehicle_sharing_groups(
    spark: SparkSession, data_dir: str, placeholders: Sequence[str] = PLACEHOLDER_VINS
) -> DataFrame:
    """Group customers linked by shared vehicles, such as fleet or resold vehicles."""
    dealer = Dealer(spark, data_dir)
    return networks.find_vehicle_sharing_groups(
        dealer.sales, dealer.tickets, placeholders
    )


def city_name_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city and province spelling in the address tables to its standard form."""
    dealer = Dealer(spark, data_dir)
    return places.build_standard_names(dealer.address_history, dealer.current_addresses)


def standardized_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current addresses with standardised city and province names."""
    return places.standardize(
        Dealer(spark, data_dir).current_addresses,
        city_name_standardization(spark, data_dir),
    )


def customer_match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored candidate pairs and their field comparisons for manual review of customer merges."""
    dealer = Dealer(spark, data_dir)
    return linkage.score_candidate_pairs(
        _load_stored_and_pending_customers(dealer),
        dealer.current_addresses,
        dealer.sales,
    )


def customer_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each stored or pending customer record to its master record."""
    dealer = Dealer(spark, data_dir)
    customers = _load_stored_and_pending_customers(dealer)
    return linkage.assign_master_records(
        customers,
        linkage.score_candidate_pairs(
            customers, dealer.current_addresses, dealer.sales
        ),
    )


def _load_stored_and_pending_customers(dealer: Dealer) -> DataFrame:
    stored = dealer.table("customers_raw")
    return materialize(
        clean_customers(
            stored.unionByName(
                get_new_customers(dealer.table("customers_load"), stored)
            )
        )
    )
