"""Spark session setup with the recommended configuration for these jobs.

Any other session produces the same results, but should also enable ``cleanCheckpoints``. Otherwise, intermediate
results containing plaintext values remain in the shared directory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Rows have only a few numeric columns, so even a small partition is enough work for a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One job compiles more stages than the default codegen cache holds, and the next job reuses most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    app_name: str = "ladderkey", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
