"""Registry of the package's ``query_<name>(spark, data_dir)`` functions, keyed by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart import analytics, models, operators, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_PREFIX = "query_"


def discover_queries() -> dict[str, Query]:
    queries = {}
    for package in (plans, operators, analytics, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            queries |= {
                name.removeprefix(_PREFIX): query
                for name, query in members.items()
                if name.startswith(_PREFIX)
            }
    return queries
