"""Spark session configuration for the CLI."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that can't be changed once the session has started.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster or the caller can override.
DEFAULT_SETTINGS = {
    # Let AQE use a shuffled hash join, which avoids sorting the large side, when every build-side
    # partition is at most this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the given ``settings``.

    Master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to ``spark-submit``.
    The jobs give the same results on any other session, regardless of its time zone.
    """
    startup_settings = STARTUP_SETTINGS | (settings or {})
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def unless_set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply settings not already set. Streams started in the block retain them."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
