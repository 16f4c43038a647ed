"""Helpers to start a Spark session, read its configuration and run independent jobs concurrently."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

# These settings only reduce overhead; results do not depend on the session configuration.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and cluster settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName("starcast")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def local_mode_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return local mode settings for ``start_session``, since Spark's defaults are sized for a cluster."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        # Keep the heap compact, with enough metaspace for Spark's many generated classes.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn384m -XX:MetaspaceSize=256m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each action separately so every thread gets its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
