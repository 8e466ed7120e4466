"""Registry of built-in queries by name, collected from the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermill.cleaning import queries as cleaning
from ordermill.models import queries as models
from ordermill.plans import queries as plans
from ordermill.quality import queries as quality
from ordermill.reports import queries as reports
from ordermill.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (cleaning, quality, reports, plans, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
