"""Hierarchy rollups and period comparisons, computed from partial sums at the finest grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date, trunc

from aeromart.functions.dates import calendar_attributes, month_start
from aeromart.operators.derive import with_calendar, with_fiscal_period
from aeromart.operators.measures import (
    combine_partials,
    combine_rollup,
    month_over_month,
    partial_sums,
    summarize,
    year_over_year,
)
from aeromart.operators.star import join_dimension
from aeromart.plans.flights import in_calendar, read_flights
from aeromart.plans.reporting.measures import flight_measures, with_on_time_kpi
from aeromart.plans.reporting.model import airport_link, carrier_link
from aeromart.sources.readers import read_input

CALENDAR_LEVELS = {
    "year": "year_no",
    "quarter": "quarter_no",
    "month": "month_no",
    "day": "day_no",
}
GEOGRAPHY_LEVELS = {
    "country": "country",
    "state": "state_code",
    "airport": "airport_name",
}
FLIGHT_COUNT = flight_measures("flights")


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up measures by year, quarter, month and day, including a grand total."""
    measures = flight_measures(
        "flights",
        "cancelled_flights",
        "on_time_rate",
        "avg_arr_delay",
        "total_distance",
    )
    flights = read_flights(spark, data_dir).filter(in_calendar())
    daily_sums = partial_sums(flights, ["flight_date"], measures)
    rollup = combine_rollup(
        with_calendar(daily_sums, "flight_date"), CALENDAR_LEVELS, measures
    )
    month = calendar_attributes(make_date("year_no", "month_no", lit(1)))
    return rollup.select(
        "level_name",
        *CALENDAR_LEVELS.values(),
        month["month_name"].alias("month_name"),
        *measures
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up measures by origin country, state and airport, including a grand total."""
    flights = read_flights(spark, data_dir)
    origin = airport_link(read_input(spark, data_dir, "airports"))
    measures = flight_measures(
        "flights", "cancelled_flights", "on_time_rate", "avg_dep_delay"
    )
    origin_sums = partial_sums(flights, ["origin_code"], measures)
    return combine_rollup(
        join_dimension(origin_sums, origin), GEOGRAPHY_LEVELS, measures
    )


def fiscal_quarter_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights, distance and on-time KPI by July-based fiscal quarter and carrier type."""
    flights = read_flights(spark, data_dir)
    carrier = carrier_link(read_input(spark, data_dir, "carriers"))
    measures = flight_measures("flights", "total_distance", "on_time_rate")
    month = month_start("flight_date").alias("month_start")
    monthly_sums = partial_sums(
        flights.filter(in_calendar()), [month, "carrier_code"], measures
    )
    enriched = join_dimension(with_fiscal_period(monthly_sums, "month_start"), carrier)
    quarterly = combine_partials(
        enriched, ["fiscal_year", "fiscal_quarter", "carrier_type"], measures
    )
    return with_on_time_kpi(quarterly)


def flights_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's flight count year over year, at every calendar level."""
    flights = read_flights(spark, data_dir).filter(in_calendar())
    daily_sums = partial_sums(flights, ["carrier_code", "flight_date"], FLIGHT_COUNT)
    starts = [
        trunc("flight_date", grain).alias(grain)
        for grain in ("year", "quarter", "month")
    ]
    starts.append(col("flight_date").alias("day"))
    unpivoted = daily_sums.unpivot(daily_sums.columns, starts, "grain", "period_start")
    totals = combine_partials(
        unpivoted, ["carrier_code", "grain", "period_start"], FLIGHT_COUNT
    )
    return year_over_year(totals, ["carrier_code", "grain"], "period_start", "flights")


def flights_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each origin's monthly flight count with the previous calendar month."""
    flights = read_flights(spark, data_dir).filter(in_calendar())
    month = month_start("flight_date").alias("month_start")
    monthly_counts = summarize(flights, ["origin_code", month], FLIGHT_COUNT)
    return month_over_month(monthly_counts, ["origin_code"], "month_start", "flights")
