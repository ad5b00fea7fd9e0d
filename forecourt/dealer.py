"""Access to a dealer's tables and their cleaning views."""

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.plans import views
from forecourt.sources.folders import Folder

# Default as-of timestamp for the predefined queries.
BOOKS_CLOSED_AT = datetime(2026, 1, 1)
HALF_YEAR_CLOSE = datetime(2025, 7, 1)


@dataclass(frozen=True)
class Dealer:
    """Reader for tables stored at `<data_dir>/<name>.parquet`, each a single file or a directory."""

    spark: SparkSession
    data_dir: str
    substitutes: dict[str, DataFrame] = field(default_factory=dict)

    def using(self, **overrides: DataFrame) -> "Dealer":
        """Return a copy with the given tables overridden, for example by DataFrames from a catalog or database."""
        return replace(self, substitutes=self.substitutes | overrides)

    def has(self, name: str) -> bool:
        return name in self.substitutes or Folder(self.spark, self._path(name)).exists()

    def uri(self, name: str) -> str:
        """Return the URI of a table in the data directory."""
        return Folder(self.spark, self._path(name)).uri

    def table(self, name: str) -> DataFrame:
        """Read a table defined in `schemas.TABLE_SCHEMAS` as stored, or return its override."""
        if name in self.substitutes:
            return self.substitutes[name]
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self._path(name)
        )

    @property
    def current_addresses(self) -> DataFrame:
        """The current address table, which is empty until the first ingestion run creates it."""
        if self.has("customer_addresses"):
            return self.table("customer_addresses")
        return self.spark.createDataFrame([], schemas.CURRENT_ADDRESSES_SCHEMA)

    @property
    def address_history(self) -> DataFrame:
        return self.table("customer_addresses_raw")

    @property
    def customers(self) -> DataFrame:
        return views.clean_customers(self.table("customers_raw"))

    @property
    def sales(self) -> DataFrame:
        return views.clean_sales(self.table("sales_raw"))

    @property
    def tickets(self) -> DataFrame:
        return views.clean_tickets(self.table("after_sales_raw"))

    @property
    def latest_addresses(self) -> DataFrame:
        return views.latest_addresses(self.current_addresses)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
