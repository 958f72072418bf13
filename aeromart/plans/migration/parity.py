"""Key mapping and measure parity checks between the star schema and the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from aeromart.functions.dates import month_start
from aeromart.functions.hashing import (
    UTF16,
    hash_key,
    concat_key_parts,
    row_hash,
    sha256_hex,
)
from aeromart.operators.checks import find_duplicate_keys
from aeromart.operators.cleanse import drop_rows_with_nulls
from aeromart.operators.derive import with_date_key
from aeromart.operators.joins import find_hot_keys, lookup
from aeromart.operators.measures import total
from aeromart.operators.ordering import deduplicate_latest
from aeromart.operators.reconcile import compare_measures
from aeromart.plans.flights import NATURAL_KEY
from aeromart.plans.lake.silver import cleanse_flights
from aeromart.plans.reporting.measures import flight_measures
from aeromart.plans.star.fact import STAR_KEY_COLUMNS, split_loadable, with_star_flags
from aeromart.sources.readers import read_input

# Each system counts on-time flights using the flag derived by its own load.
PARITY_MEASURES = {
    **flight_measures("flights", "cancelled_flights", "total_distance"),
    "on_time_flights": total("is_on_time"),
}


def hash_key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each flight's star hash keys to its lake hash keys so references can be migrated.

    ``shared_by`` greater than 1 means that several star rows map to one lake row.
    """
    staging = drop_rows_with_nulls(
        read_input(spark, data_dir, "staging_flights"), ["flight_date"]
    )
    # Hash after the shuffle, because the concatenated key is shorter than its hash.
    flights = staging.withColumn("lake_key", concat_key_parts(NATURAL_KEY))
    key = ["lake_key"]
    joined = lookup(
        flights, find_duplicate_keys(flights, key), key, hot=find_hot_keys(flights, key)
    )
    return with_date_key(joined, "flight_date").select(
        "flight_id",
        row_hash(STAR_KEY_COLUMNS, UTF16).alias("star_flight_hk"),
        sha256_hex("lake_key").alias("lake_flight_hk"),
        hash_key("carrier_code", UTF16).alias("star_carrier_hk"),
        hash_key("carrier_code").alias("lake_carrier_hk"),
        coalesce("copies", lit(1)).alias("shared_by"),
    )


def parallel_run_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly measures computed under the star and lake load rules."""
    staging = read_input(spark, data_dir, "staging_flights")
    loadable, _ = split_loadable(staging, read_input(spark, data_dir, "carriers"))
    cleansed, _ = cleanse_flights(staging)
    order_by = ["loaded_at", "flight_id"]
    measure_cols = ["cancelled", "is_on_time", "distance_miles"]
    latest = deduplicate_latest(
        cleansed.select(*NATURAL_KEY, *order_by, *measure_cols), NATURAL_KEY, order_by
    )
    group_cols = {"month_start": month_start("flight_date")}
    star = with_star_flags(loadable).withColumns(group_cols)
    lake = latest.withColumns(group_cols)
    return compare_measures(
        {"star": star, "lake": lake}, list(group_cols), PARITY_MEASURES
    )
