"""Batch jobs that store their results: warehouse loads, the datamart and the full daily run."""
