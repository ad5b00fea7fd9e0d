"""Incrementally maintain the monthly sales report as raw sales rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from forecourt import schemas
from forecourt.functions.classes import price_class
from forecourt.functions.money import MONEY_TYPE
from forecourt.functions.parsing import price_amount
from forecourt.functions.text import match_key
from forecourt.functions.times import month_label
from forecourt.plans.reports import MONTHLY_SALES_SCHEMA, merge_model_spellings
from forecourt.plans.views import SALE_DEDUP_ORDER, sale_dedup_keys
from forecourt.sources.table import Table
from forecourt.streaming.runner import IncrementalResult
from forecourt.streaming.state import DeduplicationState


class IncrementalMonthlySales(IncrementalResult):
    """A materialized monthly sales report, updated from batches of raw sales.

    Totals are stored per model spelling, because a late-arriving duplicate with an earlier entry time replaces the
    record already counted, which may change the spelling shown in the report.
    """

    input_schema = schemas.SALES_SCHEMA

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        state_schema = f"{schemas.SALES_SCHEMA}, vin_key string, model_key string, price_key string"
        self._sales = DeduplicationState(
            spark,
            f"{path}/sales",
            state_schema,
            list(sale_dedup_keys()),
            SALE_DEDUP_ORDER,
        )
        self._totals = Table(
            spark,
            f"{path}/totals",
            f"{MONTHLY_SALES_SCHEMA}, sales bigint, priced bigint",
        )
        self._report = Table(spark, f"{path}/report", MONTHLY_SALES_SCHEMA)

    def add(self, batch: DataFrame) -> None:
        self._sales.merge(batch.withColumns(sale_dedup_keys()))
        changes = self._sales.changes
        totals = _apply_changes(
            self._totals.read(), changes.read(after=self._totals.source_version)
        )
        self._totals.replace(totals, source_version=changes.version)
        self._report.replace(merge_model_spellings(self._totals.read()))
        self._sales.compact()

    def read(self) -> DataFrame:
        return self._report.read()


def detect_restatements(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the current monthly report with each row's previous total and status: new, same or restated."""
    join_key = struct("periode", "class", match_key("model").alias("model_key")).alias(
        "line"
    )
    published = previous.select(
        join_key, col("total").alias("previous_total"), lit(True).alias("was_published")
    )
    status = (
        when(col("was_published").isNull(), "new")
        .when(col("total").eqNullSafe(col("previous_total")), "same")
        .otherwise("restated")
    )
    joined = current.select("*", join_key).join(published, "line", "left")
    return joined.select(*current.columns, "previous_total", status.alias("status"))


def _apply_changes(totals: DataFrame, changes: DataFrame) -> DataFrame:
    sign, amount = col("sign"), col("amount")
    deltas = changes.withColumn("amount", price_amount("price")).select(
        month_label("invoice_date").alias("periode"),
        price_class(amount).alias("class"),
        "model",
        (sign * amount).cast(MONEY_TYPE).alias("total"),
        sign.alias("sales"),
        (sign * amount.isNotNull().cast("int")).alias("priced"),
    )
    total = when(F.sum("priced") > 0, F.sum("total")).cast(MONEY_TYPE)
    return (
        totals.unionByName(deltas)
        .groupBy("periode", "class", "model")
        .agg(
            total.alias("total"),
            F.sum("sales").alias("sales"),
            F.sum("priced").alias("priced"),
        )
        .filter(col("sales") > 0)
    )
