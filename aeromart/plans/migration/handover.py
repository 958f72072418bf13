"""Switch gold from CDC to file ingestion without duplicating flights that arrive in both feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from aeromart.operators.joins import with_membership
from aeromart.operators.run_log import LoadCounts, RunLog
from aeromart.operators.sieve import split_match_candidates
from aeromart.plans.changes.gold_feed import follow_feed, seed_lake
from aeromart.plans.flights import LAKE_SYSTEM
from aeromart.plans.lake.gold import GOLD_FACT
from aeromart.sources.warehouse import TableSpec, Warehouse

HANDOVER_JOB = "gold_handover"
CHANGE_FED_KEYS = TableSpec("change_fed_keys", {"flight_hk": "string"})


def finish_change_feed(
    snapshot: DataFrame, changes: DataFrame, carriers: DataFrame, warehouse: Warehouse
) -> None:
    """Drain the change feed and record the flight keys it loaded. No-op after a successful run.

    Afterwards ``file_feed.load_new_files`` updates the same tables, and its rows take precedence.
    """
    run_log = RunLog(warehouse)
    if run_log.has_succeeded(HANDOVER_JOB):
        return
    seed_lake(snapshot, carriers, warehouse)
    follow_feed(changes, warehouse)
    with run_log.run(HANDOVER_JOB, LAKE_SYSTEM) as run:
        cdc_flights = warehouse.read(GOLD_FACT).filter(isnull("delivered_in"))
        run.counts = LoadCounts(
            rows_out=warehouse.table(CHANGE_FED_KEYS).overwrite(cdc_flights)
        )


def get_flights_by_feed(warehouse: Warehouse) -> DataFrame:
    """Return gold flights with their source feed in ``fed_by``: CHANGES, FILES or BOTH."""
    gold = warehouse.read(GOLD_FACT)
    is_cdc_only = isnull("delivered_in")
    # Only flights loaded from a file can be in both feeds, so skip the lookup for the rest.
    file_flights = gold.filter(~is_cdc_only)
    cdc_keys, _ = split_match_candidates(
        warehouse.read(CHANGE_FED_KEYS), file_flights, ["flight_hk"]
    )
    file_flights = with_membership(
        file_flights, "flight_hk", cdc_keys, "flight_hk", "was_fed"
    )
    feed = when(is_cdc_only, "CHANGES").when(col("was_fed"), "BOTH")
    return file_flights.unionByName(
        gold.filter(is_cdc_only), allowMissingColumns=True
    ).select(
        "flight_hk", "flight_date", "arr_delay", feed.otherwise("FILES").alias("fed_by")
    )
