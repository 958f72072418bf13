"""Load CSV files with varying headers into one all-string table using schema evolution."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit

from aeromart.operators.cleanse import resolve_columns
from aeromart.operators.joins import lookup
from aeromart.operators.merge import missing_rows
from aeromart.operators.run_log import LoadCounts, RunLog
from aeromart.plans.flights import LOADER_SYSTEM
from aeromart.sources import csv_files
from aeromart.sources.readers import create_local_dataframe
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import TableSpec, Warehouse
from aeromart.sources.writers import partition_path, write_overwrite

# One partition per load. All other columns come from the file headers.
EVOLVING_TABLE = TableSpec("delivered_flights", {"source_file": "string"})
LOADED_FILES = TableSpec(
    "delivered_files", {"source_file": "string", "load_no": "bigint"}
)

# Maps table columns to their CSV header names, in order of preference.
HEADER_ALIASES = {
    "carrier_code": ("op_unique_carrier", "carrier"),
    "distance_miles": ("distance",),
}


def field_positions(header: Sequence[str]) -> dict[str, int]:
    """Map table columns to header positions, ignoring case. Duplicates use the first position."""
    reserved = {"source_file", "load_no", *HEADER_ALIASES}
    positions: dict[str, int] = {}
    for position, name in enumerate(name.lower() for name in header):
        if name:
            positions.setdefault(f"csv_{name}" if name in reserved else name, position)
    for column, aliases in HEADER_ALIASES.items():
        if matches := [alias for alias in aliases if alias in positions]:
            positions[column] = positions.pop(matches[0])
    return positions


def read_by_header(
    spark: SparkSession, files: Sequence[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read CSV files as string columns, mapping fields by each file's header.

    Lines are parsed in one scan regardless of the number of layouts: fields are selected using a
    per-file array of positions. Only the distinct headers are collected to the driver.
    """
    headers, body = csv_files.split_headers(
        csv_files.scan_lines(spark, files, encoding)
    )
    distinct_headers = (
        headers.groupBy("line_text")
        .agg(F.min("file_path").alias("first"))
        .orderBy("first")
    )
    parsed_headers = {
        row.line_text: next(csv.reader([row.line_text]))
        for row in distinct_headers.collect()
    }
    layouts = {
        header: field_positions(names) for header, names in parsed_headers.items()
    }
    columns = list(
        dict.fromkeys(column for layout in layouts.values() for column in layout)
    )
    positions = create_local_dataframe(
        spark,
        [
            {
                "line_text": header,
                "positions": [layout.get(column) for column in columns],
            }
            for header, layout in layouts.items()
        ],
        {"line_text": "string", "positions": "array<int>"},
    )
    file_layouts = materialize(
        headers.join(positions, "line_text").drop("line_text"), "csv-layouts"
    )
    fields = [f"field_{i}" for i in range(max([1, *map(len, parsed_headers.values())]))]
    lines = csv_files.parse_fields(csv_files.without_empty_lines(body), fields)
    lines = lookup(
        lines.withColumn("fields", array(*fields)), file_layouts, ["file_path"]
    )
    output_cols = [
        get("fields", col("positions")[i]).alias(name) for i, name in enumerate(columns)
    ]
    return lines.select("source_file", *output_cols)


def append_with_schema_evolution(
    folder: str, warehouse: Warehouse, encoding: str = "UTF-8"
) -> int:
    """Append new files from the folder, adding any new columns to the table.

    Loaded files aren't reread. Files are marked as loaded only after the data is written, so the
    next load overwrites an interrupted one.
    """
    spark = warehouse.spark
    loaded_files = warehouse.table(LOADED_FILES)
    paths = csv_files.list_csv_files(spark, folder)
    listing = [
        {"path": path, "source_file": csv_files.file_name(path)} for path in paths
    ]
    all_files = create_local_dataframe(
        spark, listing, {"path": "string", "source_file": "string"}
    )
    new_files = missing_rows(loaded_files.read(), all_files, ["source_file"])
    if not (new_paths := [row.path for row in new_files.collect()]):
        return 0
    load_no = 1 + (loaded_files.read().agg(F.max("load_no")).first()[0] or 0)
    with RunLog(warehouse).run("load_by_header", LOADER_SYSTEM) as run:
        target_path = partition_path(
            warehouse.path(EVOLVING_TABLE.name), "load_no", load_no
        )
        row_count = write_overwrite(
            read_by_header(spark, new_paths, encoding), target_path
        )
        loaded_files.append(new_files.withColumn("load_no", lit(load_no)))
        run.counts = LoadCounts(row_count, row_count, 0)
    return row_count


def read_evolving_table(
    warehouse: Warehouse, expected_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the table with the merged schema of all loads, adding any missing ``expected_cols``.

    Columns absent from a load are null for that load's rows.
    """
    table = warehouse.table(EVOLVING_TABLE)
    reader = warehouse.spark.read
    df = (
        reader.parquet(table.path, mergeSchema=True) if table.exists() else table.read()
    )
    return resolve_columns(
        df.drop("load_no"), optional=dict.fromkeys(expected_cols, "string")
    )
