"""Caching and materialization of intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from aeromart.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It is required on a cluster; local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aeromart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    path = f"{shared_folder(spark).rstrip('/')}/aeromart/{label}-{uuid.uuid4().hex}"
    _temporary_paths.get([]).append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this block.

    A DataFrame that reads one of them must be written or collected within the block.
    """
    created_paths: list[str] = []
    token = _temporary_paths.set(created_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for scratch_dir in created_paths:
            file_system, path = filesystem.resolve_path(spark, scratch_dir)
            file_system.delete(path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing ``df`` to a scratch path as Parquet and reading it back.

    Unlike a checkpoint, Parquet files give Spark accurate size statistics for join planning and
    allow column pruning downstream.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("metric")), label
    )
    return materialized_df, observation.get["metric"]
