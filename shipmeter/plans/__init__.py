"""Entry points that run every job and report on a snapshot (a folder of Parquet source tables).

Each function takes `(spark, folder)` and returns a DataFrame. The snapshot is never modified; a job
that writes gets its own copy of the tables in a sandbox, and its result is read back from there.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shipmeter.plans import analytics, ingest, maintenance, marts, models, streaming


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: function
        for module in (marts, ingest, maintenance, analytics, models, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }
