"""Run the dealer's data jobs on Spark."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from forecourt import __version__
from forecourt.dealer import Dealer
from forecourt.functions.times import business_now
from forecourt.ingest.feed import FILE_PATTERN
from forecourt.ingest.job import IngestTotals, run_ingest
from forecourt.ingest.store import FolderStore, open_store
from forecourt.jobs import datamart
from forecourt.jobs.daily import run_daily_job
from forecourt.jobs.statements import CLEANING, REPORTS
from forecourt.ready_made import QUERIES
from forecourt.streaming.addresses import watch_inbox
from forecourt.streaming.runner import DAILY_INTERVAL, pooled_file_lookups
from forecourt.streaming.unattended import run_unattended

_OPTIONS = {
    "--input-dir": {
        "required": True,
        "help": "the folder that address files arrive in",
    },
    "--archive-dir": {
        "required": True,
        "help": "the folder that loaded files are moved to",
    },
    "--target": {
        "required": True,
        "help": "the folder or JDBC URL of the address tables",
    },
    "--pattern": {
        "default": FILE_PATTERN,
        "help": "the names of address files (default: %(default)s)",
    },
    "--time-formats": {
        "nargs": "*",
        "default": [],
        "help": "further datetime patterns that files may use",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "validate and count, but write and move nothing",
    },
    "--interval": {
        "default": DAILY_INTERVAL,
        "help": "the time between looks at the folder (default: %(default)s)",
    },
    "--wait-first": {"action": "store_true", "help": "do not ingest at start-up"},
    "--start": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the first ingest time to withdraw",
    },
    "--end": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the first ingest time to keep again",
    },
    "--once": {
        "action": "store_true",
        "help": "stop after the files that are waiting now",
    },
    "--data-dir": {
        "required": True,
        "help": "the folder that holds the tables, each as NAME.parquet",
    },
    "--source-url": {"help": "the JDBC URL of a database that holds the tables"},
    "--warehouse": {"help": "the catalog database that holds the tables"},
    "--database": {
        "help": "the catalog database to publish tables and views in (default: the current one)"
    },
    "--addresses": {
        "help": "take the address tables from this ingest target instead of the data folder"
    },
    "--report-dir": {"required": True, "help": "the folder that results are stored in"},
    "--cleaning": {
        "nargs": "*",
        "default": [],
        "type": Path,
        "help": "files of one cleaning statement each",
    },
    "--reports": {
        "nargs": "+",
        "required": True,
        "type": Path,
        "help": "files of one report statement each",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print its summary as JSON."""
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    logging.basicConfig()
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("forecourt")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    print(json.dumps(command(spark, **options)))


def ingest(spark: SparkSession, **options) -> dict:
    """Load the waiting address files and archive them."""
    return run_ingest(spark, **options)._asdict()


def watch(spark: SparkSession, wait_first: bool, once: bool, **options) -> dict:
    """Keep running the ingest: archive accepted files, retry rejected ones and load resent ones."""
    summary = {}

    def carry_on(totals: IngestTotals) -> bool:
        summary.update(totals._asdict())
        return not once

    run_unattended(spark, at_startup=not wait_first, carry_on=carry_on, **options)
    return summary


def stream(
    spark: SparkSession,
    input_dir: str,
    target: str,
    interval: str,
    once: bool,
    **options,
) -> dict:
    """Keep loading newly named address files into a target folder, leaving the inbox as it is."""
    with pooled_file_lookups(spark):
        running = watch_inbox(
            spark, input_dir, target, interval=None if once else interval, **options
        )
        running.awaitTermination()
    return {
        "batches": sum(progress.numInputRows > 0 for progress in running.recentProgress)
    }


def rollback(spark: SparkSession, target: str, start: datetime, end: datetime) -> dict:
    """Withdraw the deliveries of a time span from a target folder."""
    store = FolderStore(spark, target)
    store.roll_back(start, end, business_now())
    return {"rows_in_quarantine": store.withdrawn().count()}


def refresh(spark: SparkSession, **options) -> dict:
    """Publish the cleaning views, then compute and store the datamart reports."""
    return _run_datamart(spark, CLEANING, REPORTS, **options)


def daily(spark: SparkSession, data_dir: str, **options) -> dict:
    """Ingest, then store the service priority report."""
    totals, _ = run_daily_job(Dealer(spark, data_dir), **options)
    return totals._asdict()


def sql(
    spark: SparkSession, cleaning: list[Path], reports: list[Path], **options
) -> dict:
    """Run your own SQL over the tables and the cleaning views, and store its reports."""
    cleaning, reporting = (
        [path.read_text(encoding="utf-8") for path in paths]
        for paths in (cleaning, reports)
    )
    return _run_datamart(spark, [*CLEANING, *cleaning], reporting, **options) | {
        "cleaning_steps": len(cleaning)
    }


def query(spark: SparkSession, name: str, data_dir: str, report_dir: str) -> dict:
    """Run a ready-made query and store its result."""
    return {
        "rows": datamart.store_report(
            QUERIES[name](spark, data_dir), report_dir, name
        ).count()
    }


def _create_dealer(spark: SparkSession, data_dir: str, addresses: str | None) -> Dealer:
    dealer = Dealer(spark, data_dir)
    if addresses is None:
        return dealer
    store = open_store(spark, addresses)
    return dealer.using(
        customer_addresses=store.current(), customer_addresses_raw=store.history()
    )


def _run_datamart(
    spark: SparkSession,
    cleaning: Sequence[str],
    reporting: datamart.Reporting,
    report_dir: str,
    source_url: str | None,
    warehouse: str | None,
    database: str | None,
    **folders,
) -> dict:
    if warehouse:
        run = datamart.run_statements(spark, cleaning, reporting, report_dir, warehouse)
    elif source_url is not None:
        run = datamart.refresh_from_database(
            spark, source_url, report_dir, cleaning, reporting, database
        )
    else:
        run = datamart.refresh_datamart(
            _create_dealer(spark, **folders), report_dir, cleaning, reporting, database
        )
    return run._asdict() | {"reports": list(run.reports)}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable[..., dict], *options: str, one_of: Sequence[str] = ()
    ) -> None:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if one_of:
            choice = subparser.add_mutually_exclusive_group(required=True)
            for option in one_of:
                choice.add_argument(option, help=_OPTIONS[option]["help"])

    feed = ("--input-dir", "--target", "--pattern", "--time-formats")
    sources = ("--data-dir", "--source-url", "--warehouse")
    add(ingest, *feed, "--archive-dir", "--dry-run")
    add(watch, *feed, "--archive-dir", "--interval", "--wait-first", "--once")
    add(stream, *feed, "--interval", "--once")
    add(rollback, "--target", "--start", "--end")
    add(refresh, "--addresses", "--database", "--report-dir", one_of=sources)
    add(daily, *feed, "--archive-dir", "--data-dir", "--report-dir")
    add(
        sql,
        "--addresses",
        "--database",
        "--report-dir",
        "--cleaning",
        "--reports",
        one_of=sources,
    )
    add(query, "name", "--data-dir", "--report-dir")
    return parser
