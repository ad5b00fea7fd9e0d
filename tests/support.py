"""Test helpers for building input data and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from forecourt import plain_sql, schemas
from forecourt.sources.table import Table

# Disable AQE partition coalescing so small inputs span all shuffle partitions, as large inputs would.
MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": False}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir, **tables):
    """Write every dealer table to Parquet from lists of tuples. Omitted tables are written empty."""
    for name, ddl in schemas.TABLE_SCHEMAS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in map(str.split, ddl.split(", "))
            }
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_sql(data_dir, statement, *dependencies):
    """Run DuckDB SQL over the tables in `data_dir` and the named plain SQL results, returning an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name in dependencies:
            connection.execute(
                f"CREATE TABLE {name} AS {plain_sql.build_statement(name)}"
            )
        return pa.table(connection.sql(statement))


def fetch_sql_rows(data_dir, statement, *dependencies):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, statement, *dependencies).to_pylist()
    ]


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples, rounding floats to ten significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{cell:.10g}") if isinstance(cell, float) else cell for cell in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        actual == expected
    ), f"{len(unexpected)} unexpected: {unexpected[:5]}\n{len(missing)} missing: {missing[:5]}"


def assert_matches_plain_sql(df, data_dir, name):
    """Assert that a DataFrame's column names, types and rows match the result of the named plain SQL statement."""
    actual = df.toArrow()
    expected = run_sql(data_dir, plain_sql.build_statement(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results as a list."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(df["value"])).collect()]


@contextmanager
def settings(spark, changes):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_shuffled_rows(spark, action):
    """Run `action` and return the total number of shuffle records written."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    status_store = context._jsc.sc().statusStore()
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in filter(tracker.getStageInfo, stage_ids)
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table_name):
    """Raise `SimulatedCrash` on any write to the named table, as if the job were killed just before the write."""
    original_write = Table._write

    def write_or_crash(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise SimulatedCrash
        original_write(table, *args)

    with mock.patch.object(Table, "_write", write_or_crash):
        yield
