"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landtally.analysis import queries as analysis
from landtally.jobs import queries as jobs
from landtally.learning import queries as learning
from landtally.plans import queries as plans
from landtally.publishing import queries as publishing
from landtally.quality import queries as quality
from landtally.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, plans, quality, analysis, learning, publishing, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
