"""Address history queries: latest versions, validity periods and data quality metrics for past deliveries.

The history holds every delivered version of every address record. Versions are dated by event time
(`created_at`), regardless of when they were ingested.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    lit,
    rank,
    struct,
    when,
    year,
)

from forecourt.operators.dedup import first_per_key
from forecourt.operators.intervals import join_max_covering_value
from forecourt.operators.ordered import (
    MAX_UNSLICED_ROWS,
    OrderedWindow,
    apply_ordered_window,
)
from forecourt.schemas import VERSION_COLUMNS

ADDRESS_VALUE_COLUMNS = ("customer_id", "address", "city", "province")
_INGEST_METADATA_COLUMNS = ("source_file", "ingested_at")


def latest_version_order() -> list[Column | str]:
    """Return the latest-first sort order for versions, breaking ties by descending ingestion time, then file name."""
    return [
        desc("created_at"),
        desc("ingested_at"),
        desc("source_file"),
        *ADDRESS_VALUE_COLUMNS,
    ]


def get_latest_versions(history: DataFrame) -> DataFrame:
    """Return the latest version of each record."""
    return first_per_key(history, ["id"], latest_version_order())


def detect_drift(history: DataFrame, current: DataFrame) -> DataFrame:
    """Return records whose current row differs from their latest history version, with the drift type in `status`."""
    version = struct("created_at", struct(*ADDRESS_VALUE_COLUMNS).alias("values"))
    latest_versions = get_latest_versions(history).select(
        "id", version.alias("history")
    )
    current_time = col("current.created_at")
    history_time = col("history.created_at")
    status = (
        when(col("current").isNull(), "missing")
        .when(col("history").isNull(), "no_history")
        .when(current_time.isNull() | (current_time < history_time), "stale")
        .when(current_time > history_time, "ahead")
        .when(col("current.values") != col("history.values"), "edited")
    )
    return (
        current.select("id", version.alias("current"))
        .join(latest_versions, "id", "full")
        .withColumns(
            {
                "status": status,
                "current_created_at": current_time,
                "history_created_at": history_time,
            }
        )
        .dropna(subset=["status"])
        .drop("current", "history")
    )


def compact(history: DataFrame) -> DataFrame:
    """Deduplicate the history to one row per version, with its latest delivery, first ingestion time and copy count."""
    return (
        history.groupBy(*VERSION_COLUMNS)
        .agg(
            F.max(struct("ingested_at", "source_file")).alias("last"),
            F.min("ingested_at").alias("first_ingested_at"),
            count("*").alias("copies"),
        )
        .select(
            *VERSION_COLUMNS,
            "last.source_file",
            "last.ingested_at",
            "first_ingested_at",
            "copies",
        )
    )


def validity_periods(
    history: DataFrame, longest_unsliced: int = MAX_UNSLICED_ROWS
) -> DataFrame:
    """Build numbered SCD Type 2 periods for each record, from `valid_from` (inclusive) to `valid_to` (exclusive)."""

    def build_periods(df: DataFrame, window: OrderedWindow) -> DataFrame:
        values = struct(*ADDRESS_VALUE_COLUMNS)
        versions = window.arrange(_deduplicate_versions(df))
        changes = window.previous(versions, "before", values).filter(
            ~values.eqNullSafe(col("before"))
        )
        numbered = window.running_sum(changes, period_no=lit(1))
        return window.following(numbered, "valid_to", col("created_at")).select(
            "id",
            col("period_no").cast("int"),
            *ADDRESS_VALUE_COLUMNS,
            col("created_at").alias("valid_from"),
            "valid_to",
        )

    return apply_ordered_window(
        history, ["id"], ["created_at"], build_periods, longest_unsliced
    )


def province_moves(
    history: DataFrame, longest_unsliced: int = MAX_UNSLICED_ROWS
) -> DataFrame:
    """Count province changes by year, origin and destination, where the record's customer is unchanged."""

    def add_previous_version(df: DataFrame, window: OrderedWindow) -> DataFrame:
        versions = window.arrange(_deduplicate_versions(df).drop("address", "city"))
        return window.previous(versions, "before", struct("customer_id", "province"))

    origin = col("before.province")
    destination = col("province")
    return (
        apply_ordered_window(
            history, ["id"], ["created_at"], add_previous_version, longest_unsliced
        )
        .filter(col("before.customer_id") == col("customer_id"))
        .filter((origin != destination) & (origin != "") & (destination != ""))
        .groupBy(
            year("created_at").alias("move_year"),
            origin.alias("from_province"),
            destination.alias("to_province"),
        )
        .agg(
            count("*").alias("moves"), count_distinct("customer_id").alias("customers")
        )
    )


def join_address_as_of_service_date(
    tickets: DataFrame, periods: DataFrame
) -> DataFrame:
    """Join each ticket to its customer's latest address that was valid at the end of the service date."""
    address_intervals = periods.select(
        "customer_id",
        col("valid_from").cast("date").alias("first_day"),
        date_sub(col("valid_to").cast("date"), 1).alias("last_day"),
        struct(
            "valid_from", col("id").alias("address_id"), "address", "city", "province"
        ).alias("value"),
    )
    ticket_keys = tickets.select("service_ticket", "customer_id", "service_date")
    matched = join_max_covering_value(
        ticket_keys, address_intervals, "customer_id", "service_date"
    )
    return matched.select(*ticket_keys.columns, "value.*").drop("valid_from")


def delivery_lateness(
    history: DataFrame, longest_unsliced: int = MAX_UNSLICED_ROWS
) -> DataFrame:
    """Count the total rows, new records, late-arriving rows and resent rows in each delivery.

    A row is late if an earlier delivery contained a newer version, and resent if one contained the same version.
    """

    def add_arrival_state(df: DataFrame, window: OrderedWindow) -> DataFrame:
        is_resent = (
            rank().over(Window.partitionBy(*VERSION_COLUMNS).orderBy("ingested_at")) > 1
        )
        version_counts = (
            df.groupBy(*VERSION_COLUMNS, *_INGEST_METADATA_COLUMNS)
            .count()
            .withColumn("is_resent", is_resent)
        )
        arrivals = window.arrange(version_counts.drop(*ADDRESS_VALUE_COLUMNS))
        since_epoch = col("ingested_at") - lit("1970-01-01").cast("timestamp_ntz")
        with_latest = window.running_max(arrivals, "newest", col("created_at"))
        with_earliest = window.running_max(with_latest, "earliness", -since_epoch)
        return with_earliest.withColumn("is_first", col("earliness") == -since_epoch)

    # Rows with the same ingestion time are sorted oldest first, so none counts as late relative to the others.
    order_by = ["ingested_at", "created_at", "source_file"]
    lateness = apply_ordered_window(
        history, ["id"], order_by, add_arrival_state, longest_unsliced
    ).select(
        *_INGEST_METADATA_COLUMNS,
        "count",
        when(col("newest") > col("created_at"), col("count")).alias("late"),
        when(col("is_resent"), col("count")).alias("resent"),
        when(col("is_first"), col("id")).alias("new_id"),
    )
    return (
        lateness.fillna(0, ["count", "late", "resent"])
        .groupBy(*_INGEST_METADATA_COLUMNS)
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("new_id").alias("new_ids"),
            F.sum("late").alias("late_rows"),
            F.sum("resent").alias("resent_rows"),
        )
    )


def _deduplicate_versions(history: DataFrame) -> DataFrame:
    return first_per_key(history, ["id", "created_at"], latest_version_order()).select(
        *VERSION_COLUMNS
    )
