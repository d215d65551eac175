"""Predefined jobs and reports. Each takes a Spark session and the warehouse data directory.

Queries that write output use a new directory under `spark.checkpoint.dir` and return the written data.
To choose the directory and persist state between runs, call `tablewarden.jobs` or
`tablewarden.streaming` directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewarden.queries import (
    access,
    configure,
    masking,
    mining,
    payroll,
    privileges,
    requests,
    sales,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        access,
        configure,
        masking,
        mining,
        payroll,
        privileges,
        requests,
        sales,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
