"""Spark session configuration for the CLI and tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Adaptive query execution (AQE) sizes shuffles and output files, chooses broadcast joins from
    # runtime statistics, and splits the skewed joins that the library doesn't salt itself.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark would record only average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Loads repeat a few dozen query plans for every batch. Cache their generated code and share
    # it across streaming queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Initial shuffle partition count on a cluster; AQE coalesces small partitions.
CLUSTER_SHUFFLE_PARTITIONS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "8192",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("aeromart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    partition_settings = (CLUSTER_SHUFFLE_PARTITIONS[0], "spark.sql.shuffle.partitions")
    has_partition_count = any(
        spark.conf.get(setting, None) for setting in partition_settings
    )
    if not has_partition_count and not spark.sparkContext.master.startswith("local"):
        spark.conf.set(*CLUSTER_SHUFFLE_PARTITIONS)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
