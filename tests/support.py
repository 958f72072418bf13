"""Test data builders and assertion helpers. All flights, carriers and airports are fictional."""

import csv
import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from aeromart.session import session_settings
from aeromart.sources.readers import input_path, create_local_dataframe
from aeromart.sources.schemas import FLIGHT, INPUT_TABLES, RAW_NAMES
from aeromart.sources.warehouse import Table

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,6)": pa.decimal128(9, 6),
    "array<string>": pa.list_(pa.string()),
    "array<struct<attribute:string,value:string>>": pa.list_(
        pa.struct({"attribute": pa.string(), "value": pa.string()})
    ),
}
DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

CSV_HEADER = (
    "YEAR,MONTH,FL_DATE,OP_UNIQUE_CARRIER,ORIGIN_AIRPORT_ID,ORIGIN,ORIGIN_CITY_NAME,"
    "DEST_AIRPORT_ID,DEST,DEST_CITY_NAME,DEP_TIME,DEP_DELAY,ARR_TIME,ARR_DELAY,CANCELLED,"
    "CANCELLATION_CODE,DIVERTED,DISTANCE"
)

VALID_FLIGHT = {
    "flight_year": 2024,
    "flight_month": 3,
    "flight_date": date(2024, 3, 5),
    "carrier_code": "AA",
    "origin_airport_id": 1,
    "origin_code": "NYX",
    "origin_city": "Northam, NY",
    "dest_airport_id": 2,
    "dest_code": "CAX",
    "dest_city": "Calder, CA",
    "dep_time": 945,
    "dep_delay": 5,
    "arr_time": 1300,
    "arr_delay": -3,
    "cancelled": 0,
    "cancellation_code": None,
    "diverted": 0,
    "distance_miles": 2400,
}
CARRIERS = [
    {"carrier_code": "AA", "carrier_name": "Alder Air", "carrier_type": "Major"},
    {"carrier_code": "NA", "carrier_name": "North Air", "carrier_type": "Regional"},
]
AIRPORTS = [
    {
        "airport_code": "NYX",
        "airport_name": "Northam",
        "state_code": "NY",
        "hub_listed": True,
    },
    {
        "airport_code": "CAX",
        "airport_name": "Calder",
        "state_code": "CA",
        "hub_listed": False,
    },
]


def _flight_values(overrides):
    day = overrides.get("flight_date")
    period = (
        {"flight_year": day.year, "flight_month": day.month}
        if isinstance(day, date)
        else {}
    )
    return VALID_FLIGHT | period | overrides


def flight(flight_id, **overrides):
    """Build a staging row with valid defaults."""
    return {"flight_id": flight_id, "loaded_at": datetime(2024, 4, 1)} | _flight_values(
        overrides
    )


def cdc_row(start_lsn, op_code, flight_id, **overrides):
    """Build a CDC feed row."""
    metadata = {
        "start_lsn": start_lsn,
        "seq_val": 1,
        "op_code": op_code,
        "flight_id": flight_id,
    }
    source = {"committed_at": datetime(2025, 1, 20), "source_table": "flights_2024"}
    return metadata | source | _flight_values(overrides)


def _flight_strings(overrides):
    values = _flight_values(overrides)
    return {name: "" if values[name] is None else str(values[name]) for name in FLIGHT}


def raw_row(line_no, source_file="a.csv", loaded_at=datetime(2024, 4, 1), **overrides):
    """Build a raw flight row with string fields and ingestion metadata."""
    raw_fields = {
        RAW_NAMES[name]: value for name, value in _flight_strings(overrides).items()
    }
    return {
        "source_file": source_file,
        "loaded_at": loaded_at,
        "line_no": line_no,
        **raw_fields,
    }


def csv_text(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def csv_line(**overrides):
    """Format a flight as a CSV line."""
    return csv_text(_flight_strings(overrides).values())


def write_csv(path, lines, header=CSV_HEADER, encoding="utf-8"):
    """Write a CSV file with CRLF line endings and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\r\n" for line in [header, *lines]).encode(encoding)
    )
    return str(path.parent)


def write_parquet(path, table_name, rows):
    """Write rows to Parquet using the schema of the named input table."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in INPUT_TABLES[table_name].items()
        }
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_inputs(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table_name in INPUT_TABLES:
        write_parquet(
            input_path(data_dir, table_name), table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def make_input_df(spark, table_name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return create_local_dataframe(spark, rows, INPUT_TABLES[table_name])


def make_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL string such as ``"id int, name string"``."""
    schema = dict(column.split() for column in schema_ddl.split(", "))
    return create_local_dataframe(
        spark, [dict(zip(schema, row, strict=True)) for row in rows], schema
    )


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to 12 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_multiset(df, *columns):
    """Collect a DataFrame as a multiset of rows, optionally selecting only ``columns``."""
    return to_multiset((df.select(*columns) if columns else df).collect())


def values(df, column):
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        connection.read_parquet(input_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection


def assert_matches_sql(actual_df, sql, data_dir):
    """Assert that a DataFrame's columns, types and rows match the result of ``sql`` in DuckDB."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    spark_types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    actual_rows = collect_multiset(actual_df)
    expected_rows = to_multiset(expected.fetchall())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        actual_rows == expected_rows
    ), f"On {data_dir}, surplus: {extra[:3]}, missing: {missing[:3]}"


def physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def written_plans():
    """Yield a list that captures the physical plan of every Parquet write in the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        return original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        yield plans


@contextmanager
def shuffled(spark):
    """Measure shuffle writes in the block with automatic broadcast joins disabled.

    Yields a counter whose ``bytes`` entry is set when the block exits.
    """
    metrics = Counter()
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield metrics
    metrics["bytes"] = get_shuffle_write_bytes() - bytes_before


@contextmanager
def partitions_read(spec):
    """Yield a set that captures the table's partitions read in the block ("all" for a full scan)."""
    scanned_partitions = set()
    original_read = Table.read

    def spy_read(table, partitions=None):
        if table.spec.name == spec.name:
            scanned_partitions.update(["all"] if partitions is None else partitions)
        return original_read(table, partitions)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        yield scanned_partitions


def list_data_files(table):
    """Return the relative paths of a table's data files. File names change on every rewrite."""
    return {
        str(path.relative_to(table.path))
        for path in Path(table.path).rglob("part-*.parquet")
    }


def find_untouched_partitions(before, after):
    """Return the partition directories with a file common to both ``list_data_files`` results."""
    return {path.split("/")[0] for path in before & after}


@contextmanager
def crash_at(spec, write_no=1, after=False):
    """Inject a crash just before, or ``after``, a table's nth write and assert that it is raised."""
    writes = []

    def inject_crash(original_write):
        def wrapper(table, *args):
            if table.spec.name == spec.name:
                writes.append(table)
                if len(writes) >= write_no:
                    if after:
                        original_write(table, *args)
                    raise RuntimeError("simulated crash")
            return original_write(table, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("append", "overwrite", "replace_partitions"):
            patch.setattr(Table, method_name, inject_crash(getattr(Table, method_name)))
        with pytest.raises(Exception, match="simulated crash"):
            yield
