"""Flight keys, business rules and partition layouts shared by all loads and reports."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from aeromart.functions.columns import any_of
from aeromart.operators import dimensions
from aeromart.operators.cleanse import normalize_text
from aeromart.sources.readers import read_input
from aeromart.sources.warehouse import Layout

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)
CARRIER_LIST_DATE = datetime(2020, 1, 1)
# A flight is late if its arrival delay is at least this many minutes.
LATE_MINUTES = 15

CODES = ("carrier_code", "origin_code", "dest_code")
CARRIER_ATTRIBUTES = ("carrier_name", "carrier_type", "country")
# Source files have no flight number, so this is the best available approximation of a unique key.
NATURAL_KEY = ("flight_date", *CODES, "dep_time")
FLAG_DEFAULTS = {"cancelled": 0, "diverted": 0}

CLOCKS = {"dep_clock": "dep_time", "arr_clock": "arr_time"}
DIMENSION_KEYS = {
    "carrier_hk": "carrier_code",
    "origin_hk": "origin_code",
    "dest_hk": "dest_code",
}
AIRPORT_ROLE_COLUMNS = {
    "origin": {"airport_code": "origin_code", "city_name": "origin_city"},
    "dest": {"airport_code": "dest_code", "city_name": "dest_city"},
}

CALENDAR_COLUMNS = {
    "date_key": "int",
    "date_value": "date",
    "year_no": "int",
    "quarter_no": "int",
    "month_no": "int",
    "month_name": "string",
    "day_no": "int",
    "day_of_week": "int",
    "day_name": "string",
    "is_weekend": "boolean",
    "is_holiday": "boolean",
    "fiscal_year": "int",
    "fiscal_quarter": "int",
}

# Columns shared by the hash-keyed fact tables in the star schema and the lake.
HASHED_FACT_COLUMNS = {
    "date_key": "int",
    **dict.fromkeys([*DIMENSION_KEYS, *CLOCKS], "string"),
    "dep_delay": "int",
    "arr_delay": "int",
    "cancelled": "int",
    "cancellation_code": "string",
    "diverted": "int",
    "distance_miles": "int",
    "is_on_time": "int",
}

# Partition by month and sort by date: readers skip other days using Parquet statistics,
# without the small files that daily partitions would create.
BY_DATE_KEY = Layout({"month_key": "date_key div 100"}, ("date_key",))
BY_FLIGHT_DATE = Layout(
    {"month_key": "year(flight_date) * 100 + month(flight_date)"}, ("flight_date",)
)
# Daily partitions for tables where a day fills whole files, so merges rewrite days, not months.
BY_FLIGHT_DAY = Layout(
    {
        "day_key": "year(flight_date) * 10000 + month(flight_date) * 100 + day(flight_date)"
    }
)
BY_REPORTING_PERIOD = Layout(
    {"flight_year": "flight_year", "flight_month": "flight_month"}
)
# For source replicas. Flight ids are immutable, and changes mostly affect recent ids. Ranges of
# 16 million ids wrap around, so sparse ids can't create more than 4,096 partitions.
BY_ID_RANGE = Layout({"id_range": "pmod(flight_id div 16777216, 4096)"}, ("flight_id",))
BY_LOAD = Layout({"load_no": "load_no"}, gather=False)

STAR_SYSTEM = "WAREHOUSE"
LAKE_SYSTEM = "LAKE"
LOADER_SYSTEM = "LOADER"


def calendar(spark: SparkSession) -> DataFrame:
    """Build the warehouse's date dimension."""
    return dimensions.date_dimension(spark, CALENDAR_START, CALENDAR_END)


def in_calendar() -> Column:
    """Check that ``flight_date`` is within the date dimension's range."""
    return col("flight_date").between(CALENDAR_START, CALENDAR_END)


def hard_rule_failures() -> dict[str, Column]:
    """Return the lake's rejection conditions by column. They never evaluate to null."""
    cancelled = col("cancelled")
    return {
        "flight_date": col("flight_date").isNull(),
        "origin_code": col("origin_code").isNull(),
        "dest_code": col("dest_code").isNull(),
        "cancelled": cancelled.isNotNull() & ~cancelled.isin(0, 1),
    }


def passes_hard_rules() -> Column:
    """Check that a flight has a date, both airports and a cancellation flag of 0, 1 or null."""
    return ~any_of(hard_rule_failures().values())


def with_clean_codes(flights: DataFrame) -> DataFrame:
    """Normalize carrier and airport codes."""
    return normalize_text(flights, code_cols=CODES)


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged flights and normalize their codes."""
    return with_clean_codes(read_input(spark, data_dir, "staging_flights"))
