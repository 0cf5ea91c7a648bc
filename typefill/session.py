"""SparkSession factory with defaults tuned for these jobs. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterations and batches repeat the same plans, so cache their generated code. Disable DataFrame
    # debugging, since capturing each column's Python call site costs more than building the plan.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession, leaving master and resource settings to `spark-submit`."""
    builder = SparkSession.builder.appName("typefill")
    return builder.config(map={**SPARK_CONFIG, **(overrides or {})}).getOrCreate()
