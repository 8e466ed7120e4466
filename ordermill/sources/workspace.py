"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ordermill.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            filesystem.qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return filesystem.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` with :func:`checkpoint_eagerly` and compute numeric aggregates in the same pass."""
    observation = Observation()
    result_df = checkpoint_eagerly(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result_df, observation.get


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    Suits wide tables that are scanned often: unlike a checkpoint, Parquet is splittable and supports column pruning.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def landing(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize_as_parquet` whose files are deleted when the context exits."""
    with filesystem.temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        yield lambda rows: _write_and_reload(
            rows, filesystem.join(temp_dir, uuid.uuid4().hex)
        )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
