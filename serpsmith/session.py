"""SparkSession configuration tuned for these jobs. Results are the same with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The jobs run many short queries in one application, so these settings reduce per-query overhead.
_SPARK_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """A builder to add the master, memory and ``spark.checkpoint.dir`` to, unless the cluster sets them."""
    return SparkSession.builder.appName("serpsmith").config(map=_SPARK_CONF)
