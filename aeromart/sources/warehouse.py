"""A warehouse is a directory of plain Parquet tables, each with a declared schema and layout."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from aeromart.functions.dates import date_key
from aeromart.sources import filesystem
from aeromart.sources.readers import create_local_dataframe
from aeromart.sources.schemas import Schema, to_ddl
from aeromart.sources.scratch import scratch_path
from aeromart.sources.writers import (
    NULL_PARTITION,
    Partition,
    partition_path,
    write_append,
    write_overwrite,
    write_partitions,
)

# Partitions are compacted once they average more than this many small files each.
MAX_SMALL_FILES = 8
SMALL_FILE_BYTES = 4 << 20


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and the sort order within its files.

    ``partitions`` maps each partition column to the integer SQL expression that computes it. With
    ``gather``, rows are range-repartitioned before a write, so that each partition gets a few
    well-sized files. Disable it when every write targets a single partition.
    """

    partitions: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    gather: bool = True


UNPARTITIONED = Layout(gather=False)
# A constant partition lets a table with no natural partition key be overwritten from its own rows.
SINGLE_PARTITION = Layout({"part": "0"}, gather=False)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and layout.

    ``generate`` adds derived columns. It runs after all shuffling and sorting, which keeps wide
    columns such as hash keys out of those steps.
    """

    name: str
    columns: Schema
    layout: Layout = UNPARTITIONED
    generate: Callable[[DataFrame], DataFrame] | None = None


class Table:
    """A Parquet table. Writes return their row count and assume a single writer.

    Partition-level methods require a layout with exactly one partition column.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._partitions = spec.layout.partitions

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return filesystem.exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            write_append(self._no_rows(), self.path, list(self._partitions))

    def truncate(self) -> None:
        """Replace the table with an empty one."""
        write_overwrite(self._no_rows(), self.path, list(self._partitions))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions.

        A missing table reads as empty, and columns missing from older files read as null.
        """
        return self._scan(partitions).select(*self.spec.columns)

    def read_days(
        self, date_column: str, start_date: date, end_date: date
    ) -> DataFrame:
        """Read the partitions that overlap an inclusive date range, using partition pruning.

        The partition expression must be based on ``date_column`` or its ``date_key``.
        """
        bounds_df = create_local_dataframe(
            self.spark,
            [{date_column: start_date}, {date_column: end_date}],
            {date_column: "date"},
        )
        bounds_df = bounds_df.withColumn("date_key", date_key(date_column)).select(
            self.partition_value()
        )
        in_range = col(self._partition_column()).between(
            *[row[0] for row in bounds_df.collect()]
        )
        return self._scan(None).filter(in_range).select(*self.spec.columns)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, which must not read from it."""
        return write_overwrite(self._arrange(df), self.path, list(self._partitions))

    def append(self, df: DataFrame) -> int:
        """Append rows, creating the table if it does not exist."""
        return write_append(self._arrange(df), self.path, list(self._partitions))

    def rewrite(self, df: DataFrame, prepartitioned_df: DataFrame | None = None) -> int:
        """Overwrite the table with rows that may be read from it; a failed job changes nothing."""
        return self.replace_partitions(df, self.partitions(), prepartitioned_df)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        prepartitioned_df: DataFrame | None = None,
    ) -> int:
        """Overwrite the given partitions, and any others present in ``df``, with ``df``.

        ``prepartitioned_df`` holds additional rows read from files that already have this layout.
        They skip the shuffle unless the partitions need compaction.
        """
        if self.recover():
            raise RuntimeError(
                f"Table {self.spec.name} has just been recovered; run this again."
            )
        partitions_to_replace = self.partitions().intersection(partitions)
        column = self._partition_column()
        if prepartitioned_df is not None and self._is_fragmented(partitions_to_replace):
            df = df.unionByName(prepartitioned_df)
            prepartitioned_df = None
        return write_partitions(
            self._arrange(df, prepartitioned_df),
            self.path,
            column,
            partitions_to_replace,
        )

    def recover(self) -> bool:
        """Restore partitions that a killed job deleted but had not yet replaced.

        Spark commits partitions one at a time from a staging directory, where they are already
        complete. Only the table's writer may call this. Returns whether any were restored.
        """
        staged_paths = filesystem.glob_paths(
            self.spark, f"{self.path}/.spark-staging-*/*=*"
        )
        missing = [
            n
            for n in staged_paths
            if not filesystem.exists(self.spark, f"{self.path}/{n}")
        ]
        for name in missing:
            filesystem.move(self.spark, staged_paths[name], f"{self.path}/{name}")
        return bool(missing)

    def partitions(self) -> set[Partition]:
        """Return the existing partition values, parsed from their directory names."""
        prefix = f"{self._partition_column()}="
        partition_dirs = filesystem.glob_paths(self.spark, f"{self.path}/*=*")
        if not all(name.startswith(prefix) for name in partition_dirs):
            raise ValueError(f"Table {self.spec.name} is stored in another layout.")
        values = [name.removeprefix(prefix) for name in partition_dirs]
        return {None if value == NULL_PARTITION else int(value) for value in values}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            row[0] for row in df.select(self.partition_value()).distinct().collect()
        }

    def partition_value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return expr(self._partitions[self._partition_column()])

    def _scan(self, partitions: Collection[Partition] | None) -> DataFrame:
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            existing = self.partitions().intersection(partitions)
            paths = [
                partition_path(self.path, self._partition_column(), p) for p in existing
            ]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(to_ddl(self._stored_columns()))
        if partitions is not None:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths)

    def _partition_column(self) -> str:
        if len(self._partitions) != 1:
            raise ValueError(
                f"Table {self.spec.name} doesn't have exactly one partition column."
            )
        return next(iter(self._partitions))

    def _stored_columns(self) -> Schema:
        derived_columns = [
            name for name in self._partitions if name not in self.spec.columns
        ]
        return {**self.spec.columns, **dict.fromkeys(derived_columns, "bigint")}

    def _no_rows(self) -> DataFrame:
        return create_local_dataframe(self.spark, [], self._stored_columns())

    def _is_fragmented(self, partitions: Collection[Partition]) -> bool:
        paths = [
            partition_path(self.path, self._partition_column(), p) for p in partitions
        ]
        file_sizes = [
            size for p in paths for size in filesystem.sizes(self.spark, f"{p}/part-*")
        ]
        return sum(
            size < SMALL_FILE_BYTES for size in file_sizes
        ) > MAX_SMALL_FILES * len(paths)

    def _gather(self, df: DataFrame) -> DataFrame:
        """Repartition by range, so large table partitions span tasks and small ones share one."""
        integer_columns = [
            name
            for name in df.columns
            if self.spec.columns.get(name) in ("int", "bigint")
        ]
        # Break ties on the layout columns by row values, and split duplicates by input partition.
        tie_breaker = xxhash64("_task", *integer_columns)
        tagged_df = df.withColumn("_task", spark_partition_id())
        return tagged_df.repartitionByRange(
            *self._partitions, *self.spec.layout.sort_by, tie_breaker
        )

    def _arrange(
        self, df: DataFrame, prepartitioned_df: DataFrame | None = None
    ) -> DataFrame:
        layout = self.spec.layout
        partition_columns = list(self._partitions)
        partition_exprs = {name: expr(sql) for name, sql in self._partitions.items()}
        output_df = df.withColumns(partition_exprs)
        if layout.gather:
            output_df = self._gather(output_df).drop("_task")
        if prepartitioned_df is not None:
            output_df = output_df.unionByName(
                prepartitioned_df.withColumns(partition_exprs)
            )
        if layout.gather or layout.sort_by:
            output_df = output_df.sortWithinPartitions(
                *partition_columns, *layout.sort_by
            )
        if self.spec.generate:
            output_df = self.spec.generate(output_df)
        cast_exprs = [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.spec.columns.items()
            if name not in partition_columns
        ]
        return output_df.selectExpr(*cast_exprs, *partition_columns)


@dataclass(frozen=True)
class Warehouse:
    """A directory with one subdirectory per table. ``layouts`` overrides layouts by table name."""

    spark: SparkSession
    root: str
    layouts: Mapping[str, Layout] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Spark writes to such a path literally but reads it as a glob, so tables would look empty.
        if any(character in self.root for character in "*?[]{}"):
            raise ValueError(
                f"A warehouse path can't hold wildcard characters: {self.root}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Return a new, empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch_path(spark, label))

    def path(self, name: str) -> str:
        """Return the directory of the named table."""
        return f"{self.root}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Return the table described by ``spec``, whether or not it exists yet."""
        layout = self.layouts.get(spec.name, spec.layout)
        return Table(self.spark, self.path(spec.name), replace(spec, layout=layout))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a table."""
        return self.table(spec).read()

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, alongside the tables it writes to."""
        return f"{self.root}/checkpoints/{stream_name}"
