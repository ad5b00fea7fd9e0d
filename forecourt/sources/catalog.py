"""Identifier quoting and session helpers for the Spark catalog."""

from pyspark.sql import SparkSession


def quoted(name: str) -> str:
    """Quote a name as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def create_isolated_session(
    spark: SparkSession, database: str | None = None
) -> SparkSession:
    """Create a session with the same configuration and catalog as `spark`, but without its temporary views.

    The new session uses `database`, creating it if needed, and defaults to the current database of `spark`.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    database_name = database or spark.catalog.currentDatabase()
    session.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database_name)}")
    session.sql(f"USE {quoted(database_name)}")
    return session
