"""Incrementally detect patterns in each vehicle's workshop visits. Ticket corrections also count as visits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt import schemas
from forecourt.functions.text import match_key
from forecourt.operators.joins import having_key_in, lookup, union_by_name
from forecourt.sources.keyed_table import KeyedTable
from forecourt.streaming.runner import (
    IncrementalResult,
    create_file_stream_reader,
    start,
)
from forecourt.streaming.state import DerivedTable

_VISITS_SCHEMA = "vin_key string, vin string, day date, ticket_key string"


class IncrementalEpisodes(IncrementalResult):
    """Materialized repair episodes: a vehicle's sessions of two or more visit days with gaps of at most `gap_days`.

    A late-arriving row can merge two episodes, so a new visit triggers a recompute of all the vehicle's episodes.
    """

    input_schema = schemas.TICKETS_SCHEMA

    def __init__(self, spark: SparkSession, path: str, gap_days: int = 14):
        super().__init__(spark, path)
        result_schema = "vin_key string, vin string, first_date date, last_date date, visit_days bigint, tickets bigint"
        self._gap_days = gap_days
        self._visits = KeyedTable(spark, f"{path}/visits", _VISITS_SCHEMA, ["vin_key"])
        self._episodes = DerivedTable(
            self._visits, f"{path}/episodes", result_schema, ["vin_key"]
        )

    def add(self, batch: DataFrame) -> None:
        self._visits.append_unseen(_visits(batch))
        self._episodes.refresh(self._find_episodes)

    def read(self) -> DataFrame:
        return self._episodes.read().drop("vin_key")

    def _find_episodes(self, visits: DataFrame) -> DataFrame:
        """Sessionize each vehicle's distinct visit days into episodes before joining the tickets for those days."""
        window = Window.partitionBy("vin_key").orderBy("day")
        previous_within_gap = coalesce(
            datediff("day", lag("day").over(window)) <= self._gap_days, lit(False)
        )
        next_within_gap = datediff(lead("day").over(window), "day") <= self._gap_days
        episode_days = (
            visits.select("vin_key", "day")
            .distinct()
            .withColumns(
                {"continues": previous_within_gap, "is_continued": next_within_gap}
            )
            .filter(col("continues") | col("is_continued"))
            .select(
                "vin_key",
                "day",
                F.max(when(~col("continues"), col("day")))
                .over(window)
                .alias("first_date"),
            )
            .withColumn(
                "day_number",
                row_number().over(
                    Window.partitionBy("vin_key", "first_date").orderBy("day")
                ),
            )
        )
        return (
            lookup(visits, episode_days, ["vin_key", "day"], "inner")
            .groupBy("vin_key", "first_date")
            .agg(
                F.min("vin").alias("vin"),
                F.max("day").alias("last_date"),
                F.max("day_number").alias("visit_days"),
                count_distinct("ticket_key").alias("tickets"),
            )
        )


class IncrementalEarlyService:
    """A materialized table of sales followed by a workshop visit within `within_days`. Either side may arrive first.

    Sales are keyed by vehicle and date bucket, and each visit is replicated to every bucket that could hold a matching
    sale. A batch therefore reprocesses only those buckets rather than each vehicle's full history.
    """

    _GROUP = ("block", "vin_key")

    def __init__(self, spark: SparkSession, path: str, within_days: int = 30):
        result_schema = "vin_key string, block date, vin string, invoice_date date, tickets bigint, first_service_date date"
        self._spark = spark
        self._path = path
        self._within_days = within_days
        # Buckets are wide enough that most visits map to one bucket, and none to more than two.
        self._block_days = 4 * (within_days + 1)
        self._events = KeyedTable(
            spark,
            f"{path}/events",
            f"{_VISITS_SCHEMA}, block date, is_sale boolean",
            self._GROUP,
        )
        self._flagged = DerivedTable(
            self._events, f"{path}/flagged", result_schema, self._GROUP
        )

    def follow(
        self, sales_dir: str, tickets_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that ingests Parquet files from the sales and tickets directories."""
        sales = (
            create_file_stream_reader(self._spark)
            .load(sales_dir, "parquet", schemas.SALES_SCHEMA)
            .dropna(subset=["vin", "invoice_date"])
            .select(
                match_key("vin").alias("vin_key"),
                "vin",
                col("invoice_date").alias("day"),
            )
            .withColumns({"block": self._block("day"), "is_sale": lit(True)})
        )
        buckets = array(
            self._block("day"), self._block(date_sub("day", self._within_days))
        )
        visits = (
            _visits(
                create_file_stream_reader(self._spark).load(
                    tickets_dir, "parquet", schemas.TICKETS_SCHEMA
                )
            )
            .drop("vin")
            .withColumn("block", explode(array_distinct(buckets)))
            .withColumn("is_sale", lit(False))
        )
        return start(
            union_by_name(sales, visits),
            self._add,
            f"{self._path}/checkpoint",
            interval,
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of flagged sales."""
        return self._flagged.read().drop(*self._GROUP)

    def _block(self, day: Column | str) -> Column:
        """Return the start date of the bucket containing `day`."""
        return date_sub(day, pmod(unix_date(day), lit(self._block_days)))

    def _add(self, events: DataFrame) -> None:
        self._events.append_unseen(events)
        self._flagged.refresh(self._flag_sales)

    def _flag_sales(self, events: DataFrame) -> DataFrame:
        """Range-join sale dates to pre-aggregated ticket counts rather than to individual tickets.

        A ticket with several service dates is counted on the earliest one on or after the sale. Each of its dates thus
        covers a disjoint range of sale dates, so summing over the matching ranges gives the distinct ticket count.
        """
        sales_by_date = events.filter("is_sale").groupBy(
            *self._GROUP, col("day").alias("invoice_date")
        )
        sales = sales_by_date.agg(F.min("vin").alias("vin"))
        previous_date = lag("day").over(
            Window.partitionBy(*self._GROUP, "ticket_key").orderBy("day")
        )
        ticket_days = events.filter(~col("is_sale")).select(
            *self._GROUP, "ticket_key", "day"
        )
        range_counts = (
            having_key_in(
                ticket_days, sales.select(*self._GROUP).distinct(), self._GROUP
            )
            .distinct()
            .withColumn(
                "since",
                greatest(
                    date_sub("day", self._within_days), date_add(previous_date, 1)
                ),
            )
            .groupBy(*self._GROUP, "since", "day")
            .count()
        )
        return (
            sales.join(range_counts, list(self._GROUP))
            .filter(col("invoice_date").between(col("since"), col("day")))
            .groupBy(*self._GROUP, "vin", "invoice_date")
            .agg(
                F.sum("count").alias("tickets"),
                F.min("day").alias("first_service_date"),
            )
        )


def _visits(tickets_raw: DataFrame) -> DataFrame:
    return tickets_raw.dropna(subset=["service_ticket", "vin", "service_date"]).select(
        match_key("vin").alias("vin_key"),
        "vin",
        col("service_date").alias("day"),
        match_key("service_ticket").alias("ticket_key"),
    )
