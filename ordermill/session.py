"""SparkSession defaults tuned for these jobs, and execution helpers. The jobs also run on any other session."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Long-running streaming jobs checkpoint in every batch; let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One job generates hundreds of classes. Caching them avoids recompilation and JVM warm-up in later batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression more than doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ordermill").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps that are far more expensive than their input size suggests."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark steps concurrently so that low-parallelism stages do not leave the cluster idle.

    Returns results in argument order. On failure, waits for all steps, then raises the first error in argument order.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
