"""Query registry. Each query takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.analytics import queries as analytics
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.profiling import queries as profiling
from tillhouse.quality import queries as quality
from tillhouse.streaming import queries as streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (plans, analytics, quality, profiling, streaming, models)
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }


def summary(query: Callable[..., DataFrame]) -> str:
    """Return the first line of a query's docstring."""
    return query.__doc__.partition("\n")[0]
