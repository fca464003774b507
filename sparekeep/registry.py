"""Every named query, for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sparekeep.analysis import queries as analysis
from sparekeep.forecasting import queries as forecasting
from sparekeep.plans import queries as plans
from sparekeep.quality import queries as quality
from sparekeep.streaming import queries as streaming


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the `queries` modules; each takes a session and a snapshot folder."""
    return {
        name: function
        for module in (plans, analysis, quality, forecasting, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
