"""Readers for Parquet, catalog and JDBC tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aeromart.sources.schemas import INPUT_TABLES, Schema, to_ddl


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table read in ``splits`` partitions over a numeric column.

    The bounds only determine the partition stride; rows outside them are still read.
    """

    url: str
    name: str
    split_column: str
    lower_bound: int
    upper_bound: int
    splits: int
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC source."""
        return {
            "url": self.url,
            "dbtable": self.name,
            "partitionColumn": self.split_column,
            "lowerBound": str(self.lower_bound),
            "upperBound": str(self.upper_bound),
            "numPartitions": str(self.splits),
            **self.properties,
        }


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        input_path(data_dir, name)
    )


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    source: str | DatabaseTable,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a catalog, Parquet or JDBC table, optionally selecting ``columns``.

    A string source that contains a slash is treated as a Parquet path.
    """
    if isinstance(source, DatabaseTable):
        df = spark.read.format("jdbc").options(**source.reader_options()).load()
    elif "/" in source:
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return df.select(*columns) if columns else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, filling omitted columns with null.

    Using Arrow produces a local relation of known size that needs no Python workers.
    """
    struct = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
