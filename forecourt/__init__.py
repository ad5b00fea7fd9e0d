"""Ingestion, cleaning, reporting and analytics for vehicle dealer data on Apache Spark."""

__version__ = "0.1.0"
