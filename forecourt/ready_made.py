"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect

from forecourt.ingest import queries as ingest
from forecourt.jobs import queries as jobs
from forecourt.matching import queries as matching
from forecourt.models import queries as models
from forecourt.plans import queries as plans
from forecourt.streaming import queries as streaming

QUERIES = {
    name: function
    for module in (plans, ingest, jobs, streaming, matching, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
