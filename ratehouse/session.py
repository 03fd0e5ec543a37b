"""SparkSession builders with the recommended configuration. Jobs do not rely on it for correctness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rates compress to about five bytes a row, so even a small file or shuffle is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A daily run generates several hundred classes; the default cache size of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, every streaming query would also recompile the generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_JVM_THROUGHPUT_OPTIONS = (
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


def open_session(
    app_name: str = "ratehouse", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and the shared directory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_CONF | dict(conf or {}))
        .getOrCreate()
    )


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Set file listing parallelism to one task per core, unless it is already configured.

    By default Spark starts one task per path, and each task result is far larger than the file metadata.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)


def open_local_session(
    cores: int, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        LISTING_PARALLELISM_KEY: str(cores),
        "spark.driver.extraJavaOptions": _JVM_THROUGHPUT_OPTIONS,
    }
    return open_session(conf=local_conf | dict(conf or {}))
