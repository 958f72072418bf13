"""Small input tables sampled from edge-case values to produce frequent ties, gaps and collisions.

All values, including the deliberately corrupted text, are synthetic test data.
"""

import csv
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from aeromart.sources.schemas import FLIGHT, RAW_NAMES
from tests.support import CSV_HEADER, csv_text

DAYS = [
    *[date(2024, 7, 1), date(2024, 7, 31), date(2024, 2, 29), date(2024, 7, 6)] * 3,
    *[date(2023, 2, 28), date(2024, 2, 28), date(2023, 12, 31), date(2024, 1, 7)],
    *[date(2024, 6, 30), date(2024, 8, 1), date(2020, 1, 1), date(2030, 12, 31)],
    *[date(2019, 12, 31), date(2031, 1, 1), date(1900, 1, 1), date(9999, 12, 31), None],
]
CARRIER_CODES = ["AA"] * 5 + [
    "NA",
    "NA",
    " aa ",
    "AA\t",
    "LC",
    "ZZ",
    "RG",
    "",
    " ",
    "é",
    None,
]
AIRPORT_CODES = ["NYX", "CAX"] * 5 + ["nyx ", "AA", "NYX|CAX", "TWO", "FAR", "", None]
CITIES = ["Northam, NY", "northam", 'The "Big" One', "Peña’s Landing", " ", "", None]
TIMES = [945] * 6 + [0, 5, 2359, 2400, 1275, -5, None, None]
DELAYS = [-130, -3, 0, 14, 15, 90, 1500, 2**31 - 1, None]
FLAGS = [0] * 8 + [1, 1, 2, -1, None]
POOLS = {
    "flight_year": [2024, 2024, 2024, 2023, 24, None],
    "flight_month": [7, 7, 2, 13, None],
    "flight_date": DAYS,
    "carrier_code": CARRIER_CODES,
    "origin_airport_id": [1, 2**40, None],
    "origin_code": AIRPORT_CODES,
    "origin_city": CITIES,
    "dest_airport_id": [2, None],
    "dest_code": [*AIRPORT_CODES, "END"],
    "dest_city": CITIES,
    "dep_time": TIMES,
    "dep_delay": DELAYS,
    "arr_time": TIMES,
    "arr_delay": DELAYS,
    "cancelled": FLAGS,
    "cancellation_code": [None, None, "A", ""],
    "diverted": FLAGS,
    "distance_miles": [300, 2400, 6000, -1, 2**31 - 1, None],
}
BAD_TEXT = {
    "string": ["x" * 10, "x" * 11, " " + "é" * 100, "y" * 101, "#", "\\", "NA", '"'],
    "date": [
        "2024-02-30",
        "2024-7-1",
        " 2024-07-02 ",
        "7/4/2024 12:00:00 AM",
        "2024-07-01T",
        "x",
    ],
    "int": "0945|-5.00|+12|7.9|-0.9|09:45|:|na|1,234|1e3|1-2|12.|.5| 1 |1\t|2147483648".split(
        "|"
    ),
    "bigint": ["2147483648", "9223372036854775807.9", "9223372036854775808", "x", " "],
}
TIMESTAMPS = [
    datetime(2024, 6, 30, 23, 59, 59),
    datetime(2024, 7, 1),
    datetime(2024, 8, 5, 3),
]
HEADERS = [
    CSV_HEADER,
    CSV_HEADER.lower().replace("op_unique_carrier", "carrier"),
    CSV_HEADER.replace("CANCELLATION_CODE,", ""),
    CSV_HEADER + ",TAIL_NUM",
    CSV_HEADER.replace("YEAR,MONTH", "CARRIER,dest").replace(
        "DEP_DELAY", "SOURCE_FILE"
    ),
    CSV_HEADER.replace("YEAR,MONTH", "a.b `c`,").replace("DISTANCE", "DISTANCE_MILES"),
]
RULES = [
    ("staging_flights", "dep_delay BETWEEN -120 AND 1440", "WARN"),
    ("staging_flights", "origin_code IS NOT NULL", "ERROR"),
    ("staging_flights", "carrier_code IN (SELECT carrier_code FROM carriers)", "ERROR"),
    ("staging_flights", "origin_code IN (SELECT carrier_name FROM carriers)", "WARN"),
    (
        "staging_flights",
        "diverted = 1 OR dest_code IN (SELECT carrier_code FROM carriers)",
        "WARN",
    ),
    ("staging_flights", "taxi_minutes < 240", "ERROR"),
    ("staging_flights", "cancelled IN (0, 1", "ERROR"),
    ("staging_flights", "CAST(carrier_code AS INT) > 0", "ERROR"),
    ("staging_flights", "origin_city <> '{northam}'", "INFO"),
    ("staging_flights", "cancelled IN (0, 1)", "ERROR"),
    ("legacy_flights", "run_id IN (SELECT run_id FROM run_log)", "WARN"),
    ("run_log", "ended_at >= started_at", "WARN"),
    ("gates", "gate_code IS NOT NULL", "ERROR"),
]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    staging_rows = [
        {
            "flight_id": 2**33 + i,
            "loaded_at": rng.choice(TIMESTAMPS),
            **_random_flight(rng),
        }
        | {"source_file": rng.choice(["a.csv", "A.csv", "", None])}
        for i in range(600)
    ]
    return {
        "staging_flights": staging_rows,
        "legacy_flights": _legacy_rows(rng, staging_rows),
        "raw_flights": _raw_rows(rng),
        "flight_csv_lines": _csv_lines(rng),
        "flight_changes": _cdc_rows(rng),
        "cdc_watermarks": [
            {"source_table": name, "last_lsn": lsn, "last_row_count": lsn and 7}
            for name, lsn in {
                "a": None,
                "b": 130,
                "c": 185,
                "d": 999,
                "e": 5,
                "f": None,
            }.items()
        ],
        **_dimension_tables(rng),
        **_control_tables(rng),
        "cutover_csv_lines": _csv_lines(rng),
        "measure_requests": _report_requests(rng),
    }


def _random_flight(rng):
    return {name: rng.choice(pool) for name, pool in POOLS.items()}


def _random_flight_strings(rng):
    return {
        name: (
            rng.choice(BAD_TEXT[FLIGHT[name]])
            if rng.random() < 0.08
            else str(value or "")
        )
        for name, value in _random_flight(rng).items()
    } | {"cancelled": rng.choice(["0", "0", "0", "1", "1.00", " 10", "2", "x", ""])}


def _legacy_rows(rng, staging_rows):
    rows = []
    for row in staging_rows:
        day = row["flight_date"]
        vary_row_count = day is None or day.month == 7
        for _ in range(rng.choice([0, 1, 1, 2]) if vary_row_count else 1):
            date_key = (
                int(day.strftime("%Y%m%d"))
                if day
                else rng.choice([20240700, 20240800, 0])
            )
            overrides = rng.choice(
                [{}, {}, {"flight_id": None}, {"flight_id": 5}, _random_flight(rng)]
            )
            run_fields = {"run_id": rng.choice(["run-1", "RUN-1", "run-2", None])}
            rows.append(
                row
                | overrides
                | run_fields
                | {"fact_flight_id": len(rows), "date_key": date_key}
            )
    return rows


def _raw_rows(rng):
    file_loads = [
        (name, loaded_at)
        for name in ("a.csv", "A.csv", "x/y=1", "")
        for loaded_at in TIMESTAMPS
    ]
    return [
        {"source_file": name, "loaded_at": loaded_at, "line_no": line_no}
        | {
            RAW_NAMES[column]: text
            for column, text in _random_flight_strings(rng).items()
            if rng.random() > 0.03
        }
        for name, loaded_at in rng.sample(file_loads, 8)
        for line_no in range(rng.randint(40, 80))
    ]


def _csv_lines(rng):
    file_names = [
        "a.csv",
        "b 1+%41.csv",
        "_c.csv",
        ".d.csv",
        "e.csv",
        "[f].csv",
        "old/a.csv",
        "n.txt",
    ]
    rows = []
    for name, header in zip(
        file_names, [*HEADERS, CSV_HEADER, CSV_HEADER], strict=True
    ):
        lines = [header]
        for _ in range(90):
            fields = [*_random_flight_strings(rng).values(), "N123"][
                : rng.choice([18] * 8 + [3, 17, 19])
            ]
            line = csv_text(fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
            lines.append(rng.choice([line] * 12 + ["", ",", lines[-1], header]))
        rows += [
            {"file_name": name, "line_no": i, "line_text": t}
            for i, t in enumerate(lines, 1)
        ]
    short_files = {
        "header_only.csv": [CSV_HEADER],
        "blank_start.csv": ["", rows[1]["line_text"], "  ", "\t", rows[2]["line_text"]],
        "readme.txt": ["Ω is outside code page 1252"],
    }
    for name, lines in short_files.items():
        rows += [
            {"file_name": name, "line_no": i, "line_text": t}
            for i, t in enumerate(lines, 1)
        ]
    return rows


def _report_requests(rng):
    slicers = [("state_code", "NY"), ("state_code", None), ("carrier_type", "Major")]
    return [
        {
            "request_id": i,
            "security_role": rng.choice(
                ["analyst"] * 5 + ["east_coast"] * 3 + ["guest"]
            ),
            "airport_role": rng.choice(["origin", "dest"]),
            "grain": rng.choice(["year", "quarter", "month", "day", "total"]),
            "first_day": rng.choice(
                [date(1, 1, 1), date(2024, 2, 29), date(2024, 7, 1)]
            ),
            "last_day": rng.choice(
                [date(2024, 6, 30), date(2024, 8, 6), date(9999, 12, 31)]
            ),
            "group_by": rng.sample(["carrier_type", "state_code"], rng.randint(0, 2)),
            "slicers": rng.sample(slicers, rng.randint(0, 3)),
            "measures": ["flights", "yoy_change", "mom_change", "flights"],
        }
        for i in range(16)
    ]


def _cdc_rows(rng):
    rows = []
    for lsn in range(100, 200):
        committed_at = datetime(2025, 1, 20) + timedelta(
            hours=6 * (lsn - 100 + rng.randint(-1, 1))
        )
        for seq_val in range(rng.randint(1, 4)):
            common_fields = {
                "start_lsn": lsn,
                "seq_val": seq_val,
                "committed_at": committed_at,
                "source_table": rng.choice("abcdz"),
                "flight_id": 2**33
                + rng.choice([7, rng.randint(540, 630), rng.randint(540, 630)]),
            }
            late_arriving_codes = rng.choice(
                [{}] * 9 + [{"origin_code": "new"}, {"dest_code": "NEW "}]
            )
            late_arriving_codes = rng.choice(
                [late_arriving_codes] * 19 + [{"dest_code": "LATE"}]
            )
            op_codes = rng.choice([[1], [2], [3, 4], [3, 4], [1, 2], [3], [4], [5]])
            rows += [
                common_fields
                | _random_flight(rng)
                | late_arriving_codes
                | {"op_code": code}
                for code in op_codes
            ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _dimension_tables(rng):
    carriers = [
        ("AA", "Alder Aéro", "Major", "USA"),
        ("aa", "NYX", "Major", "USA"),
        ("NA", None, "Regional", None),
        ("LC", "Low Air", "Low-Cost", "USA"),
        ("", "Blank Air", None, "USA"),
    ]
    airports = [
        ("NYX", "Northam", "Northam", "NY", "USA", True),
        ("nyx", "Other", None, "ny", "USA", False),
        ("CAX", "Shared", None, "CA", "USA", False),
        ("TWO", "Shared", "Twoville", "CA", "USA", False),
        ("AA", None, None, None, None, True),
        ("IDLE", "Idle", "Idle", "ME", "USA", True),
    ]
    airport_columns = (
        "airport_code airport_name city_name state_code country hub_listed".split()
    )
    effective_times = [
        datetime(2019, 6, 1),
        datetime(2020, 1, 1),
        datetime(2024, 7, 6, 0, 0, 1),
        *TIMESTAMPS,
    ]
    return {
        "carriers": [
            dict(
                zip(
                    ["carrier_code", "carrier_name", "carrier_type", "country"],
                    row,
                    strict=True,
                )
            )
            for row in carriers
        ],
        "airports": [
            dict(zip(airport_columns, row, strict=True), latitude=Decimal("40.500001"))
            for row in airports
        ],
        "carrier_updates": [
            {
                "update_id": i,
                "carrier_code": rng.choice(
                    [code for code in CARRIER_CODES if code != "ZZ"]
                ),
                "carrier_name": rng.choice(
                    ["Alder Aéro", "Alder Aéro", "ALDER AÉRO", None]
                ),
                "carrier_type": rng.choice(["Major", "Major", None]),
                "country": "USA",
                "effective_at": rng.choice(effective_times),
            }
            for i in range(-5, 60)
        ],
    }


def _control_tables(rng):
    failure_counts = [rng.choice([0, 0, 3, 9, -1]) for _ in range(200)]
    return {
        "dq_rules": [
            {
                "rule_id": i,
                "target_table": table,
                "rule_definition": definition,
                "severity": severity,
            }
            | {"rule_type": "row", "is_active": i <= len(RULES)}
            for i, (table, definition, severity) in enumerate([*RULES, RULES[1]], 1)
        ],
        "dq_results": [
            {"result_id": i, "run_id": "run-1", "rule_id": rng.choice([1, 1, 2, 99])}
            | {
                "evaluated_at": rng.choice(TIMESTAMPS),
                "failing_rows": count,
                "passed": count == 0,
            }
            for i, count in enumerate(failure_counts)
        ],
        "run_log": [
            {"run_id": f"run-{i}", "job_name": "load", "system_name": "LAKE"}
            | {
                "started_at": rng.choice(TIMESTAMPS),
                "ended_at": rng.choice([*TIMESTAMPS, None]),
            }
            | {
                "run_status": rng.choice(
                    ["SUCCESS", " success", "Failed ", "RUNNING", ""]
                )
            }
            | {
                "error_message": rng.choice([None, "two\nlines"]),
                "source_file": "run.csv",
            }
            for i in range(30)
        ],
    }
