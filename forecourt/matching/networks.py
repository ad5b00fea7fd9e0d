"""Group customers who are linked directly or transitively."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, replace

from forecourt.functions.text import null_if_in
from forecourt.operators.components import connected_components, build_star_edges
from forecourt.operators.joins import having_key_in
from forecourt.plans.vehicles import PLACEHOLDER_VINS, get_vehicle_events, has_valid_vin
from forecourt.plans.views import PLACEHOLDER_BIRTH_DATE
from forecourt.sources.scratch import materialize


def assign_households(customers: DataFrame, current_addresses: DataFrame) -> DataFrame:
    """Assign registered customers to households, linking them transitively by name and birth date or by address."""

    def normalize(column: str) -> Column:
        return null_if_in(replace(lower(column), lit(" ")), "", "-")

    nodes = customers.select(col("id").alias("node"))
    identities = customers.filter(col("dob") > PLACEHOLDER_BIRTH_DATE).select(
        "id", lit("person"), normalize("customer_name"), col("dob").cast("string")
    )
    addresses = current_addresses.select(
        "customer_id", lit("home"), normalize("address"), normalize("city")
    )

    link_keys = ["kind", "what", "where_or_when"]
    registered_addresses = having_key_in(
        addresses.toDF("node", *link_keys), nodes, ["node"]
    )
    links = (
        identities.toDF("node", *link_keys).unionByName(registered_addresses).dropna()
    )
    return connected_components(nodes, build_star_edges(links, "node", link_keys)).toDF(
        "customer_id", "household_id", "household_size"
    )


def find_vehicle_sharing_groups(
    sales: DataFrame, tickets: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_VINS
) -> DataFrame:
    """Group customers who are transitively linked by sales or service tickets for the same vehicle."""
    events = get_vehicle_events(sales, tickets).select(
        col("customer_id").alias("node"), "vin_key"
    )
    customer_vins = materialize(events.dropna(subset=["node"]).distinct())
    edges = build_star_edges(
        customer_vins.filter(has_valid_vin(placeholders)), "node", ["vin_key"]
    )
    return connected_components(customer_vins.select("node").distinct(), edges).toDF(
        "customer_id", "group_id", "group_size"
    )
