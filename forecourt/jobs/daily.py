"""End-to-end daily batch job."""

from pyspark.sql import DataFrame

from forecourt.dealer import Dealer
from forecourt.ingest.job import IngestTotals, run_ingest
from forecourt.ingest.store import open_store
from forecourt.jobs.datamart import store_report
from forecourt.plans.reports import service_priorities


def run_daily_job(
    dealer: Dealer,
    input_dir: str,
    archive_dir: str,
    target: str,
    report_dir: str,
    **ingest_options
) -> tuple[IngestTotals, DataFrame]:
    """Run ingestion with `ingest_options`, then overwrite the service priority report using the updated addresses."""
    totals = run_ingest(dealer.spark, input_dir, archive_dir, target, **ingest_options)
    updated_dealer = dealer.using(
        customer_addresses=open_store(dealer.spark, target).current()
    )
    report_df = service_priorities(
        updated_dealer.tickets,
        updated_dealer.customers,
        updated_dealer.latest_addresses,
    )
    return totals, store_report(report_df, report_dir, "service_priority")
