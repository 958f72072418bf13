"""Datasets for the standard report pages.

Flights are pre-aggregated by foreign key, so dimensions are joined to only a few rows and a
high-volume carrier or airport can't skew the join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, trunc, zeroifnull

from aeromart.functions.columns import all_of, is_true
from aeromart.functions.dates import hour_from_hhmm, is_valid_hhmm
from aeromart.operators.cleanse import drop_rows_with_nulls
from aeromart.operators.derive import with_calendar
from aeromart.operators.joins import lookup, union_all
from aeromart.operators.measures import (
    combine_partials,
    partial_sums,
    summarize,
    year_over_year,
)
from aeromart.operators.ordering import top_k_rows
from aeromart.operators.star import join_dimension
from aeromart.plans.flights import in_calendar, read_flights
from aeromart.plans.reporting.measures import flight_measures, with_on_time_kpi
from aeromart.plans.reporting.model import (
    AIRPORT_ROLE_KEYS,
    SECURITY_ROLES,
    airport_link,
    carrier_link,
    visible_flights,
)
from aeromart.sources.readers import read_input
from aeromart.sources.scratch import materialize

DELAY_MEASURES = flight_measures("flights", "avg_dep_delay", "avg_arr_delay")


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly flight count, cancellation rate, on-time KPI and year-over-year change."""
    flights = read_flights(spark, data_dir).filter(in_calendar())
    measures = flight_measures("flights", "cancelled_rate", "on_time_rate")
    yearly = summarize(
        flights, [trunc("flight_date", "year").alias("year_start")], measures
    )
    with_yoy = year_over_year(with_on_time_kpi(yearly), [], "year_start", "flights")
    year = F.year("year_start").alias("year_no")
    return with_yoy.select(year, *measures, "kpi_status", "yoy_change")


def carrier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the carriers in the carrier dimension by on-time rate, with their KPI status."""
    flights = read_flights(spark, data_dir)
    carrier = carrier_link(read_input(spark, data_dir, "carriers"))
    measures = flight_measures(
        "flights", "cancelled_rate", "on_time_rate", "avg_dep_delay", "avg_arr_delay"
    )
    by_carrier = with_on_time_kpi(summarize(flights, ["carrier_code"], measures))
    # The unpartitioned window is safe because its input has only one row per known carrier.
    rank = F.rank().over(Window.orderBy(desc("on_time_rate"))).alias("on_time_rank")
    return join_dimension(by_carrier, carrier, "inner").select(
        "carrier_code", "carrier_name", "carrier_type", *measures, "kpi_status", rank
    )


def role_secured_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier measures for each security role, with row-level security applied."""
    airports = read_input(spark, data_dir, "airports")
    measures = flight_measures(
        "flights", "cancelled_flights", "on_time_rate", "avg_arr_delay"
    )
    sums = partial_sums(
        read_flights(spark, data_dir), ["carrier_code", "origin_code"], measures
    )
    # Access is filtered by origin, so all roles reuse these sums and flights are scanned only once.
    sums = materialize(sums, "origin-sums")
    role_sums = [
        visible_flights(sums, airports, role).withColumn("role_name", lit(role))
        for role in SECURITY_ROLES
    ]
    return combine_partials(
        union_all(role_sums), ["role_name", "carrier_code"], measures
    )


def airport_activity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location, traffic, delay and on-time rate per origin, including unknown airports."""
    flights = read_flights(spark, data_dir)
    origin = airport_link(read_input(spark, data_dir, "airports"))
    measures = flight_measures("flights", "avg_dep_delay", "on_time_rate")
    by_origin = summarize(
        drop_rows_with_nulls(flights, ["origin_code"]), ["origin_code"], measures
    )
    return join_dimension(by_origin, origin).select(
        col("origin_code").alias("airport_code"),
        "airport_name",
        "state_code",
        "latitude",
        "longitude",
        is_true(col("is_hub")).alias("is_hub"),
        *measures,
    )


def airport_role_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outbound and inbound measures for every airport in the airport dimension."""
    flights = read_flights(spark, data_dir)
    measures = flight_measures(
        "flights", "on_time_rate", "avg_dep_delay", "avg_arr_delay"
    )
    airports = read_input(spark, data_dir, "airports")
    for role, foreign_key in AIRPORT_ROLE_KEYS.items():
        totals = summarize(flights, [col(foreign_key).alias("airport_code")], measures)
        role_totals = totals.select("airport_code", struct(*measures).alias(role))
        airports = lookup(airports, role_totals, ["airport_code"])
    return airports.select(
        "airport_code",
        "airport_name",
        zeroifnull("origin.flights").alias("departures"),
        zeroifnull("dest.flights").alias("arrivals"),
        "origin.avg_dep_delay",
        "dest.avg_arr_delay",
        col("origin.on_time_rate").alias("outbound_on_time_rate"),
        col("dest.on_time_rate").alias("inbound_on_time_rate"),
    )


def delays_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average delays by origin state; flights with an unknown state form one group."""
    flights = read_flights(spark, data_dir)
    origin = airport_link(read_input(spark, data_dir, "airports"))
    origin_sums = partial_sums(flights, ["origin_code"], DELAY_MEASURES)
    return combine_partials(
        join_dimension(origin_sums, origin), ["state_code"], DELAY_MEASURES
    )


def top_routes(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Return the ``k`` busiest one-way routes, with their on-time performance and distance."""
    route = ["origin_code", "dest_code"]
    flights = read_flights(spark, data_dir).filter(
        all_of(col(code) != "" for code in route)
    )
    measures = flight_measures(
        "flights", "on_time_rate", "avg_arr_delay", "avg_distance"
    )
    by_route = summarize(flights, route, measures)
    ranked = top_k_rows(by_route, [desc("flights"), *route], k, "route_rank")
    return ranked.select(*route, "route_rank", *measures)


def delay_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average delays by day of week and departure hour."""
    flights = read_flights(spark, data_dir).filter(
        in_calendar() & is_valid_hhmm("dep_time")
    )
    hour = hour_from_hhmm("dep_time").alias("dep_hour")
    hourly_sums = partial_sums(flights, ["flight_date", hour], DELAY_MEASURES)
    grain = ["day_of_week", "dep_hour", "day_name"]
    return combine_partials(
        with_calendar(hourly_sums, "flight_date"), grain, DELAY_MEASURES
    )
