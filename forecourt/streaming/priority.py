"""Incremental updates to the service priority report from raw ticket rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from forecourt import schemas
from forecourt.functions.text import match_key
from forecourt.plans.reports import (
    SERVICE_PRIORITY_SCHEMA,
    contact_details,
    describe_service_counts,
)
from forecourt.plans.views import TICKET_DEDUP_ORDER
from forecourt.sources.scratch import materialize
from forecourt.streaming.runner import IncrementalResult
from forecourt.streaming.state import DerivedTable, DeduplicationState

_REPORT_KEYS = ("vin_key", "year", "customer_id")


class IncrementalServicePriority(IncrementalResult):
    """A persisted service priority report, updated from batches of raw tickets.

    If a ticket's earliest row arrives after a correction, the ticket is reassigned to the earliest row's report key.
    Names and addresses come from a snapshot of the clean views taken when the job is created.
    """

    input_schema = schemas.TICKETS_SCHEMA

    def __init__(
        self, spark: SparkSession, path: str, customers: DataFrame, addresses: DataFrame
    ):
        super().__init__(spark, path)
        tickets_schema = f"{schemas.TICKETS_SCHEMA}, ticket_key string"
        report_schema = (
            f"{SERVICE_PRIORITY_SCHEMA}, vin_key string, year date, customer_id bigint"
        )
        input_columns = [
            match_key("vin").alias("vin_key"),
            trunc("service_date", "year").alias("year"),
        ]
        input_columns += ["customer_id", "vin", "sign"]
        self._contacts = materialize(contact_details(customers, addresses))
        self._tickets = DeduplicationState(
            spark, f"{path}/tickets", tickets_schema, ["ticket_key"], TICKET_DEDUP_ORDER
        )
        self._report = DerivedTable(
            self._tickets.changes,
            f"{path}/report",
            report_schema,
            _REPORT_KEYS,
            input_columns,
        )

    def add(self, batch_df: DataFrame) -> None:
        self._tickets.merge(
            batch_df.withColumn("ticket_key", match_key("service_ticket"))
        )
        self._report.refresh(self._lines)
        self._tickets.compact()

    def read(self) -> DataFrame:
        return self._report.read().drop(*_REPORT_KEYS)

    def _lines(self, changes_df: DataFrame) -> DataFrame:
        counts_df = (
            changes_df.groupBy(*_REPORT_KEYS, "vin")
            .agg(F.sum("sign").alias("tickets"))
            .filter(col("tickets") > 0)
            .groupBy(*_REPORT_KEYS)
            .agg(F.min("vin").alias("vin"), F.sum("tickets").alias("count_service"))
        )
        return describe_service_counts(counts_df, self._contacts)
