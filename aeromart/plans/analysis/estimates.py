"""Low-cost, single-pass approximations of percentiles and distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    year,
)

from aeromart.functions.dates import month_start
from aeromart.operators.cleanse import drop_rows_with_nulls
from aeromart.operators.sketches import distinct_sketch, quantiles
from aeromart.plans.flights import NATURAL_KEY, read_flights
from aeromart.sources.readers import read_input

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail arrival delays by carrier and year."""
    group_cols = ["carrier_code", year("flight_date").alias("year_no")]
    summary = quantiles(
        read_flights(spark, data_dir), group_cols, "arr_delay", PERCENTILES
    )
    return summary.withColumnsRenamed(
        {"values": "delays", "least": "min_delay", "greatest": "max_delay"}
    )


def distinct_flight_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows and approximate distinct flights and routes to detect duplicate loads.

    Yearly and overall estimates merge the monthly HLL sketches, so each row is hashed only once.
    """
    staging = drop_rows_with_nulls(
        read_input(spark, data_dir, "staging_flights"), ["flight_date"]
    )
    monthly = staging.groupBy(month_start("flight_date").alias("month")).agg(
        count("*").alias("rows"),
        distinct_sketch(NATURAL_KEY).alias("flights"),
        distinct_sketch(["origin_code", "dest_code"]).alias("routes"),
    )
    periods = [
        col("month"),
        trunc("month", "year").alias("year"),
        lit(None).cast("date").alias("total"),
    ]
    levels = monthly.unpivot(
        ["rows", "flights", "routes"], periods, "level_name", "period_start"
    )
    return levels.groupBy("level_name", "period_start").agg(
        F.sum("rows").alias("staged_rows"),
        hll_sketch_estimate(hll_union_agg("flights")).alias("approx_flights"),
        hll_sketch_estimate(hll_union_agg("routes")).alias("approx_routes"),
    )
