"""Register the cleaned calls as temporary views, for reports written in Spark SQL.

After ``register_call_views(spark, folder)`` a notebook or a SQL job can query
``calls`` (the cleaned current call versions), ``calls_default`` (the default
view) and ``calls_priced`` (the default view with losses at standard prices),
and combine them with the built-in functions, e.g.
``SELECT manager, sum(lost_total) FROM calls_priced GROUP BY manager``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from callgauge.plans import base

VIEW_NAMES = ("calls", "calls_default", "calls_priced")


def register_call_views(spark: SparkSession, path: str) -> list[str]:
    """Create or replace the temporary views over the data set folder ``path``; returns their names."""
    base.clean_calls(spark, path).createOrReplaceTempView("calls")
    base.default_calls(spark, path).createOrReplaceTempView("calls_default")
    base.priced_default_calls(spark, path).createOrReplaceTempView("calls_priced")
    return list(VIEW_NAMES)
