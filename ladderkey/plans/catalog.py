"""Look up built-in queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ladderkey.plans import (
    audits,
    csv_files,
    datasets,
    encoding,
    estimates,
    keys,
    recovery,
    search,
    steps,
    streams,
    tuning,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    csv_files,
    keys,
    encoding,
    datasets,
    search,
    audits,
    tuning,
    upkeep,
    recovery,
    streams,
    estimates,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_query(inspect.signature(function))
    }


def get_reference_sql(query: Query) -> str | None:
    """Look up a query's DuckDB SQL by uppercase name in the sibling ``_sql`` module. Inexact queries have none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def _is_query(signature: inspect.Signature) -> bool:
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
