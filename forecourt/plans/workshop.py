"""Workshop analyses over the clean tickets.

Tickets are pre-aggregated by vehicle and day before any window is applied, to limit data skew. Window partition
size then depends on the number of calendar days, even for a placeholder VIN that appears on a third of all tickets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
    year,
)

from forecourt.functions.classes import service_priority
from forecourt.functions.text import match_key
from forecourt.sources.scratch import materialize


def get_visits(tickets: DataFrame) -> DataFrame:
    """Return tickets with a non-null VIN and service date, adding `vin_key`."""
    return tickets.dropna(subset=["vin", "service_date"]).withColumn(
        "vin_key", match_key("vin")
    )


def compute_repeat_visit_rates(
    tickets: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compute the share of tickets repeating a vehicle's service from the prior `lookback_days`, per model and service type."""
    daily_groups = (
        get_visits(tickets)
        .dropna(subset=["service_type"])
        .groupBy("vin_key", "service_type", "service_date", "model")
    )
    preceding_window = (
        Window.partitionBy("vin_key", "service_type")
        .orderBy(unix_date("service_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_repeat = (
        datediff("service_date", F.max("service_date").over(preceding_window))
        <= lookback_days
    )
    sums = [F.sum("tickets").alias("tickets"), F.sum("repeats").alias("repeats")]
    per_spelling = (
        daily_groups.agg(count("*").alias("tickets"))
        .withColumn("repeats", when(is_repeat, col("tickets")).otherwise(0))
        .groupBy("model", "service_type")
        .agg(*sums)
    )
    return (
        per_spelling.groupBy(match_key("model").alias("model_key"), "service_type")
        .agg(F.min("model").alias("model"), *sums)
        .select("model", "service_type", "tickets", "repeats")
        .withColumn("repeat_rate", col("repeats") / col("tickets"))
    )


def compute_rolling_priority(tickets: DataFrame, window_days: int = 365) -> DataFrame:
    """Compute ticket count and priority per vehicle and service date, over a trailing window instead of the calendar year."""
    vehicle_window = Window.partitionBy("vin_key")
    trailing_window = vehicle_window.orderBy(unix_date("service_date")).rangeBetween(
        1 - window_days, 0
    )
    return (
        get_visits(tickets)
        .groupBy("vin_key", "service_date")
        .agg(F.min("vin").alias("vin"), count("*").alias("tickets"))
        .withColumns(
            {
                "count_service": F.sum("tickets").over(trailing_window),
                "vin": F.min("vin").over(vehicle_window),
            }
        )
        .select(
            "vin",
            "service_date",
            "count_service",
            service_priority(col("count_service")).alias("priority"),
        )
    )


def count_priority_transitions(tickets: DataFrame) -> DataFrame:
    """Count vehicles per priority transition between consecutive years; NONE marks a year without tickets."""
    yearly = (
        get_visits(tickets)
        .groupBy("vin_key", year("service_date").alias("year"))
        .count()
    )

    # Each vehicle-year is the target of one transition and the source of the next.
    transition_years = yearly.withColumn(
        "to_year", explode(array("year", col("year") + 1))
    )
    is_target_year = col("year") == col("to_year")
    transitions = materialize(
        transition_years.groupBy("vin_key", "to_year")
        .agg(
            _priority_where(~is_target_year).alias("from_priority"),
            _priority_where(is_target_year).alias("to_priority"),
        )
        .groupBy("to_year", "from_priority", "to_priority")
        .agg(count("*").alias("vehicles"))
    )

    # Exclude transitions into the first year and out of the last, as they extend beyond the data's date range.
    min_year, max_year = (
        transitions.select(agg_func("to_year")).scalar() for agg_func in (F.min, F.max)
    )
    share = col("vehicles") / F.sum("vehicles").over(
        Window.partitionBy("to_year", "from_priority")
    )
    return transitions.withColumn("share", share).filter(
        (col("to_year") > min_year) & (col("to_year") < max_year)
    )


def _priority_where(condition: Column) -> Column:
    ticket_count = F.max(when(condition, col("count")))
    return when(ticket_count.isNull(), "NONE").otherwise(service_priority(ticket_count))


def compute_daily_load(tickets: DataFrame) -> DataFrame:
    """Count tickets per service type and day, with a 28-day moving average and a 7-day distinct vehicle count.

    Each visit emits a +1 event on its date and a -1 event 7 days later or at the vehicle's next visit, whichever is
    first. A running sum of these events gives the exact distinct count without holding a set of vehicles in memory.
    """
    per_vehicle = (
        tickets.dropna(subset=["service_date"])
        .groupBy(
            match_key("vin").alias("vin_key"),
            "service_type",
            unix_date("service_date").alias("day"),
        )
        .count()
    )
    next_visit = lead("day").over(
        Window.partitionBy("vin_key", "service_type").orderBy("day")
    )
    vehicle_delta = col("vin_key").isNotNull().cast("int")
    entry_event = struct(
        "day", col("count").alias("tickets"), vehicle_delta.alias("change")
    )
    exit_event = struct(
        col("leaves_on").alias("day"),
        lit(0).alias("tickets"),
        (-vehicle_delta).alias("change"),
    )
    daily = (
        per_vehicle.withColumn("leaves_on", least(col("day") + 7, next_visit))
        .select("service_type", inline(array(entry_event, exit_event)))
        .groupBy("service_type", "day")
        .agg(F.sum("tickets").alias("tickets"), F.sum("change").alias("change"))
    )
    service_type_window = Window.partitionBy("service_type").orderBy("day")
    return daily.select(
        "service_type",
        date_from_unix_date("day").alias("service_date"),
        "tickets",
        (F.sum("tickets").over(service_type_window.rangeBetween(-27, 0)) / 28).alias(
            "mean_28_days"
        ),
        F.sum("change").over(service_type_window).alias("vehicles_7_days"),
    ).filter(col("tickets") > 0)
