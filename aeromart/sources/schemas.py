"""Declared schemas of the input tables, as column names mapped to Spark types."""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, names: Iterable[str]) -> dict[str, str]:
    """Return the named fields of a schema, in the order of ``names``."""
    return {name: schema[name] for name in names}


# Flight record columns, in source file order.
FLIGHT = {
    "flight_year": "int",
    "flight_month": "int",
    "flight_date": "date",
    "carrier_code": "string",
    "origin_airport_id": "bigint",
    "origin_code": "string",
    "origin_city": "string",
    "dest_airport_id": "bigint",
    "dest_code": "string",
    "dest_city": "string",
    "dep_time": "int",
    "dep_delay": "int",
    "arr_time": "int",
    "arr_delay": "int",
    "cancelled": "int",
    "cancellation_code": "string",
    "diverted": "int",
    "distance_miles": "int",
}

# Maps each flight column to its name in the raw, untyped source data.
RAW_NAMES = {name: name for name in FLIGHT} | {
    "flight_year": "fl_year",
    "flight_month": "fl_month",
    "flight_date": "fl_date",
    "carrier_code": "op_unique_carrier",
    "origin_code": "origin",
    "origin_city": "origin_city_name",
    "dest_code": "dest",
    "dest_city": "dest_city_name",
}

FLIGHT_CSV_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

RAW_FLIGHTS = {
    "source_file": "string",
    "loaded_at": "timestamp_ntz",
    "line_no": "bigint",
    **dict.fromkeys(RAW_NAMES.values(), "string"),
}

STAGING_FLIGHTS = {
    "flight_id": "bigint",
    **FLIGHT,
    "loaded_at": "timestamp_ntz",
    "source_file": "string",
}

# Flight columns stored in the legacy warehouse's fact table.
LEGACY_VALUES = {
    "carrier_code": "string",
    "origin_code": "string",
    "dest_code": "string",
    "dep_time": "int",
    "arr_time": "int",
    "dep_delay": "int",
    "arr_delay": "int",
    "cancelled": "int",
    "diverted": "int",
    "distance_miles": "int",
}

LEGACY_FLIGHTS = {
    "fact_flight_id": "bigint",
    "flight_id": "bigint",
    "date_key": "int",
    **LEGACY_VALUES,
    "run_id": "string",
}

FLIGHT_CHANGES = {
    "start_lsn": "bigint",
    "seq_val": "bigint",
    "op_code": "int",
    "committed_at": "timestamp_ntz",
    "source_table": "string",
    "flight_id": "bigint",
    **FLIGHT,
}

CDC_WATERMARKS = {
    "source_table": "string",
    "last_lsn": "bigint",
    "last_run_at": "timestamp_ntz",
    "last_row_count": "bigint",
}

CARRIERS = {
    "carrier_code": "string",
    "carrier_name": "string",
    "carrier_type": "string",
    "country": "string",
}

CARRIER_UPDATES = {"update_id": "bigint", **CARRIERS, "effective_at": "timestamp_ntz"}

AIRPORTS = {
    "airport_code": "string",
    "airport_name": "string",
    "city_name": "string",
    "state_code": "string",
    "country": "string",
    "latitude": "decimal(9,6)",
    "longitude": "decimal(9,6)",
    "time_zone": "string",
    "hub_listed": "boolean",
}

DQ_RULES = {
    "rule_id": "bigint",
    "target_table": "string",
    "target_column": "string",
    "rule_type": "string",
    "rule_definition": "string",
    "severity": "string",
    "is_active": "boolean",
}

DQ_RESULTS = {
    "result_id": "bigint",
    "run_id": "string",
    "rule_id": "bigint",
    "evaluated_at": "timestamp_ntz",
    "failing_rows": "bigint",
    "passed": "boolean",
}

RUN_LOG = {
    "run_id": "string",
    "job_name": "string",
    "system_name": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "run_status": "string",
    "rows_in": "bigint",
    "rows_out": "bigint",
    "rows_rejected": "bigint",
    "error_message": "string",
    "source_file": "string",
}

MEASURE_REQUESTS = {
    "request_id": "bigint",
    "security_role": "string",
    "airport_role": "string",
    "grain": "string",
    "first_day": "date",
    "last_day": "date",
    "group_by": "array<string>",
    "slicers": "array<struct<attribute:string,value:string>>",
    "measures": "array<string>",
}

INPUT_TABLES = {
    "flight_csv_lines": FLIGHT_CSV_LINES,
    "cutover_csv_lines": FLIGHT_CSV_LINES,
    "raw_flights": RAW_FLIGHTS,
    "staging_flights": STAGING_FLIGHTS,
    "legacy_flights": LEGACY_FLIGHTS,
    "flight_changes": FLIGHT_CHANGES,
    "cdc_watermarks": CDC_WATERMARKS,
    "carriers": CARRIERS,
    "carrier_updates": CARRIER_UPDATES,
    "airports": AIRPORTS,
    "dq_rules": DQ_RULES,
    "dq_results": DQ_RESULTS,
    "run_log": RUN_LOG,
    "measure_requests": MEASURE_REQUESTS,
}
