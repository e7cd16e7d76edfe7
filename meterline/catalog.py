"""Registry of the queries that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterline.models import queries as models
from meterline.plans import queries as plans
from meterline.profiling import queries as profiling
from meterline.records import queries as records
from meterline.reports import queries as reports
from meterline.streaming import queries as streaming
from meterline.trips import queries as trips

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (records, trips, reports, plans, profiling, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
