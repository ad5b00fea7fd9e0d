"""Tests for the ingest job against real directories. All addresses and malformed files are synthetic."""

import gzip
import json
import os
from datetime import datetime

import pytest
from forecourt.ready_made import QUERIES
from tests.support import assert_same_rows, fetch_sql_rows

HEADER = "id,customer_id,address,city,province,created_at\n"
MONDAY = datetime(2026, 1, 5)
TUESDAY = datetime(2026, 1, 6)


def list_file_labels(directory):
    return sorted(
        name.removeprefix("customer_addresses_").replace(".csv", "")
        for name in os.listdir(directory)
    )


def test_problem_records_account_for_every_dropped_record_and_rejected_file(
    spark, data_dir
):
    problems_df = QUERIES["feed_problem_records"](spark, data_dir)
    rejected_files = fetch_sql_rows(
        data_dir,
        "SELECT source_file FROM file_outcomes WHERE status = 'rejected'",
        "file_outcomes",
    )
    assert_same_rows(
        problems_df.filter("rejects_file").select("source_file").distinct(),
        rejected_files,
    )

    invalid_counts_sql = "SELECT source_file, verdict, count(*) FROM feed_records WHERE verdict <> 'valid' GROUP BY ALL"
    actual_counts = (
        problems_df.groupBy("source_file", "problem").sum("copies").collect()
    )
    actual_and_expected = actual_counts, fetch_sql_rows(
        data_dir, invalid_counts_sql, "feed_records"
    )
    assert_same_rows(
        *(
            [row for row in rows if row[:1] not in rejected_files]
            for rows in actual_and_expected
        )
    )
