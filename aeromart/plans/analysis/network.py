"""Graph analysis of the airport route network and of staging ids that share a natural key."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from aeromart.functions.columns import all_of
from aeromart.operators.changes import after_images
from aeromart.operators.cleanse import drop_rows_with_nulls
from aeromart.operators.graph import (
    connected_components,
    shortest_path_lengths,
    page_rank,
)
from aeromart.operators.joins import find_hot_keys, lookup, with_membership
from aeromart.plans.flights import CODES, NATURAL_KEY, read_flights, with_clean_codes
from aeromart.sources.readers import read_input


def _all_non_empty(columns: Iterable[str]) -> Column:
    return all_of(col(column) != "" for column in columns)


def _read_flown_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    flown = read_flights(spark, data_dir).filter(~col("cancelled").eqNullSafe(1))
    legs = flown.withColumnsRenamed({"origin_code": "src", "dest_code": "dst"})
    return legs.filter(_all_non_empty(["src", "dst"]))


def _read_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    hubs = read_input(spark, data_dir, "airports").filter("hub_listed")
    return hubs.select(col("airport_code").alias("node"))


def hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by weighted PageRank and flag those in the manually maintained hub list."""
    legs = _read_flown_legs(spark, data_dir).filter(col("src") != col("dst"))
    scores = page_rank(legs.groupBy("src", "dst").agg(count("*").alias("weight")))
    return with_membership(
        scores, "node", _read_hubs(spark, data_dir), "node", "hub_listed"
    ).select(
        col("node").alias("airport_code"),
        col("out_weight").alias("departures"),
        col("score").alias("hub_score"),
        "hub_listed",
    )


def legs_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's minimum number of legs from a listed hub to each airport it serves."""
    legs = _read_flown_legs(spark, data_dir).filter(_all_non_empty(["carrier_code"]))
    path_lengths = shortest_path_lengths(
        legs, _read_hubs(spark, data_dir), by=["carrier_code"]
    )
    return path_lengths.withColumnsRenamed(
        {"node": "airport_code", "hops": "legs", "source": "nearest_hub"}
    )


def flight_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids for the same flight, linked transitively by duplicates and key corrections."""
    columns = ["flight_id", *NATURAL_KEY]
    changed = with_clean_codes(
        after_images(read_input(spark, data_dir, "flight_changes"))
    )
    versions = (
        read_flights(spark, data_dir).select(*columns).union(changed.select(*columns))
    )
    keyed = drop_rows_with_nulls(versions, NATURAL_KEY).filter(_all_non_empty(CODES))

    # Link each id to the minimum id for its key to connect them without generating all pairs.
    duplicate_keys = (
        keyed.groupBy(*NATURAL_KEY)
        .agg(F.min("flight_id").alias("dst"), F.max("flight_id").alias("greatest"))
        .filter(col("dst") < col("greatest"))
    )
    edges = lookup(
        keyed,
        duplicate_keys,
        NATURAL_KEY,
        "inner",
        hot=find_hot_keys(keyed, NATURAL_KEY),
    )
    components = connected_components(edges.withColumnRenamed("flight_id", "src"))
    non_roots = components.toDF("flight_id", "group_id")

    sizes = non_roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    roots = sizes.withColumn("flight_id", col("group_id"))
    with_sizes = lookup(
        non_roots,
        sizes,
        ["group_id"],
        "inner",
        hot=find_hot_keys(non_roots, ["group_id"]),
    )
    ids = versions.select("flight_id").distinct()
    return ids.join(with_sizes.unionByName(roots), "flight_id", "left").select(
        "flight_id",
        coalesce("group_id", "flight_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
