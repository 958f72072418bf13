"""Parquet sinks. Each counts the rows as it writes them, so no second pass is needed."""

import secrets
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, count, struct

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
CODEC_SETTING = "spark.sql.parquet.compression.codec"
# Hex hash keys dominate fact table size. Zstandard halves them, while Snappy saves nothing.
DEFAULT_CODEC = "zstd"

Partition = int | None


def partition_path(table_path: str, column: str, partition: Partition) -> str:
    """Return the directory of a table partition."""
    return f"{table_path}/{column}={NULL_PARTITION if partition is None else int(partition)}"


def _write(
    df: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
) -> int:
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    codec = df.sparkSession.conf.get(CODEC_SETTING, None) or DEFAULT_CODEC
    options = {"partitionOverwriteMode": overwrite_mode, "compression": codec}
    if mode == "append":
        # Appends share a temporary directory by default, so a commit would also publish files
        # left there by a killed job. A unique attempt ID gives this job its own directory.
        options["mapreduce.job.application.attempt.id"] = str(secrets.randbits(31))
    observed_df.write.mode(mode).options(**options).partitionBy(*partition_by).parquet(
        path
    )
    return observation.get["rows"]


def write_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite the table at ``path``, including its schema. ``df`` must not read from it."""
    return _write(df, path, "overwrite", partition_by, "static")


def write_append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append rows to the table at ``path``, creating it if it does not exist."""
    return _write(df, path, "append", partition_by, "static")


def write_partitions(
    df: DataFrame,
    path: str,
    column: str,
    partitions_to_replace: Collection[Partition] = (),
) -> int:
    """Overwrite the partitions in ``df``, and truncate any others in ``partitions_to_replace``.

    Dynamic partition overwrite stages the new files and commits them once every task succeeds,
    so ``df`` may read the partitions it replaces, and a failed job leaves them unchanged.
    """
    observation = Observation()
    # collect_set drops nulls, so wrap the value in a struct to keep the null partition.
    observed_df = df.observe(
        observation, collect_set(struct(column)).alias("partitions")
    )
    row_count = _write(observed_df, path, "overwrite", [column], "dynamic")
    for partition in set(partitions_to_replace) - {
        row[0] for row in observation.get["partitions"]
    }:
        empty_df = df.sparkSession.createDataFrame([], df.drop(column).schema).limit(0)
        empty_df.write.mode("overwrite").parquet(
            partition_path(path, column, partition)
        )
    return row_count
