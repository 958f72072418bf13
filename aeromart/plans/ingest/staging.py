"""Load monthly CSV files into the typed staging table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from aeromart.functions.dates import timestamp_literal
from aeromart.operators.checks import split_quarantine
from aeromart.operators.cleanse import (
    CONVERSION_ERRORS,
    Conversion,
    blank_to_null,
    clean_flags,
    clean_numeric,
    convert_types,
    fill_defaults,
    null_when,
)
from aeromart.operators.incremental import overwrite_load_partition
from aeromart.operators.run_log import LoadCounts, RunLog
from aeromart.operators.sketches import profile_text
from aeromart.plans.flights import BY_LOAD, LOADER_SYSTEM
from aeromart.sources.csv_files import MISSHAPEN_LINE, parse_fields
from aeromart.sources.readers import read_input
from aeromart.sources.schemas import FLIGHT, RAW_NAMES, STAGING_FLIGHTS
from aeromart.sources.scratch import cached
from aeromart.sources.warehouse import Table, TableSpec, Warehouse
from aeromart.streaming.runner import watch_csv_folder

# Maximum lengths of the staging string columns, in characters.
TEXT_WIDTHS = {
    "carrier_code": 10,
    "origin_code": 10,
    "origin_city": 100,
    "dest_code": 10,
    "dest_city": 100,
    "cancellation_code": 10,
}
NOT_AVAILABLE = "NA"

STAGING = TableSpec(
    "staging_flights", {**STAGING_FLIGHTS, "load_no": "bigint"}, BY_LOAD
)
REJECTED_LINES = TableSpec(
    "staging_rejected_lines",
    {
        "source_file": "string",
        "line_text": "string",
        "reject_reason": "string",
        "loaded_at": "timestamp_ntz",
        "load_no": "bigint",
    },
    BY_LOAD,
)


def _build_conversion(column: str, source_col: str) -> Conversion:
    ignored_chars = ":" if column == "arr_time" else ""
    return Conversion(
        source_col, column, FLIGHT[column], TEXT_WIDTHS.get(column), ignored_chars
    )


def cleanse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines and cast them to staging types. ``reject_reason`` is null for valid lines.

    Arrival fields of cancelled flights and unparseable departure delays are set to null.
    Any other invalid field, or an incorrect field count, rejects the line.
    """
    fields = parse_fields(lines, list(FLIGHT))
    fields = clean_numeric(clean_flags(fields, ["cancelled"]), ["dep_delay"])
    fields = null_when(fields, col("cancelled") == 1, ["arr_time", "arr_delay"])
    fields = blank_to_null(fields, ["arr_delay"], [NOT_AVAILABLE])
    fields = fill_defaults(fields, dict.fromkeys(TEXT_WIDTHS, ""))
    strict_cols = [name for name in FLIGHT if name not in ("cancelled", "dep_delay")]
    typed = convert_types(
        fields, [_build_conversion(name, name) for name in strict_cols]
    )

    first_error = get(CONVERSION_ERRORS, 0)
    reason = when(col(MISSHAPEN_LINE).isNotNull(), "FIELD_COUNT").otherwise(
        concat(first_error["error_kind"], lit(" in "), first_error["field_name"])
    )
    validated = typed.withColumns(
        {"diverted": (col("diverted") != 0).cast("int"), "reject_reason": reason}
    )
    line_text = when(col("reject_reason").isNotNull(), col("line_text")).alias(
        "line_text"
    )
    return validated.select(*FLIGHT, "source_file", "reject_reason", line_text)


def _next_flight_id(staging: Table, load_no: int) -> int:
    """Return the next id. Ids increase across loads, so only the latest prior load is read."""
    for prior_load_no in sorted(
        (n for n in staging.partitions() if n < load_no), reverse=True
    ):
        max_id = staging.read([prior_load_no]).agg(F.max("flight_id")).first()[0]
        if max_id is not None:
            return max_id + 1
    return 1


def stage_lines(warehouse: Warehouse, lines: DataFrame, load_no: int) -> None:
    """Write one load's accepted and rejected lines. A rerun overwrites that load's partitions."""
    staging = warehouse.table(STAGING)
    quarantine = warehouse.table(REJECTED_LINES)
    flight_id = monotonically_increasing_id() + _next_flight_id(staging, load_no)
    with RunLog(warehouse).run("staging_load", LOADER_SYSTEM) as run:
        cleansed = cleanse_lines(lines).withColumn(
            "loaded_at", timestamp_literal(run.started_at)
        )
        with cached(cleansed) as df:
            accepted, rejected = split_quarantine(df, col("reject_reason").isNull())
            rejected_count = overwrite_load_partition(quarantine, rejected, load_no)
            staged_count = overwrite_load_partition(
                staging, accepted.withColumn("flight_id", flight_id), load_no
            )
        run.counts = LoadCounts(
            staged_count + rejected_count, staged_count, rejected_count
        )


def load_staging(folder: str, warehouse: Warehouse, encoding: str = "cp1252") -> None:
    """Append new CSV files from the folder to staging.

    Runs as a streaming query that stops once all available files are processed. The checkpoint
    tracks which files belong to each load, and each load is published as one partition, so a
    restart never duplicates or partially loads a file.
    """
    process_batch = partial(stage_lines, warehouse)
    checkpoint = warehouse.checkpoint(STAGING.name)
    watch_csv_folder(
        warehouse.spark, folder, encoding, process_batch, checkpoint
    ).awaitTermination()


def conversion_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw fields that fail conversion to staging types, so they can be fixed at source."""
    raw = read_input(spark, data_dir, "raw_flights")
    raw = blank_to_null(raw, ["dep_delay", "arr_delay"], [NOT_AVAILABLE])
    conversions = [
        _build_conversion(name, RAW_NAMES[name])
        for name in FLIGHT
        if name != "cancelled"
    ]
    converted = convert_types(raw, conversions)
    return converted.select(
        "source_file", "loaded_at", "line_no", inline(CONVERSION_ERRORS)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw column completeness, length and cardinality to size staging and choose rules."""
    return profile_text(
        read_input(spark, data_dir, "raw_flights"), list(RAW_NAMES.values())
    )
