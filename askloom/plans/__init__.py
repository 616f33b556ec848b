"""Named queries over a directory of tables, grouped by topic.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Queries that can be expressed in SQL have a ``.sql`` file of the same name alongside them.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every topic's ``queries`` module, keyed by name."""
    topics = [topic.name for topic in pkgutil.iter_modules(__path__) if topic.ispkg]
    return get_module_queries(
        *(importlib.import_module(f"{__name__}.{topic}.queries") for topic in topics)
    )


def get_module_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
