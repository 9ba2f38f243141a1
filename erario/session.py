"""A Spark session tuned for the audit jobs. Results do not depend on this tuning."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side fits this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The layers and rules generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Java's case mappings handle Portuguese as well as ICU's, whose tables take seconds to load in each JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JSON allows duplicate keys in an object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def start(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with :data:`SPARK_CONFIG` and ``overrides``."""
    config = {**SPARK_CONFIG, **(overrides or {})}
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("erario").config(map=config).getOrCreate()
    )
