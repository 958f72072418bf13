"""End-to-end lake load from CSV files: bronze, silver, gold dimensions and gold fact."""

from pyspark.sql import DataFrame

from aeromart.operators.run_log import LoadCounts, RunLog
from aeromart.plans.flights import LAKE_SYSTEM
from aeromart.plans.ingest.bronze import BRONZE, ingest_bronze
from aeromart.plans.lake.gold import merge_gold_fact, rebuild_gold_dimensions
from aeromart.plans.lake.silver import SILVER, rebuild_silver
from aeromart.sources.warehouse import Warehouse


def load_medallion(
    folder: str, carriers: DataFrame, warehouse: Warehouse, encoding: str = "UTF-8"
) -> None:
    """Run the four stages in order, logging each as a run and stopping at the first failure.

    Every stage overwrites its tables or merges by key, so a failed load is safe to rerun.
    """
    run_log = RunLog(warehouse)
    with run_log.run("bronze_ingest", LAKE_SYSTEM) as run:
        run.counts = ingest_bronze(folder, warehouse, run, encoding)

    with run_log.run("silver_clean", LAKE_SYSTEM) as run:
        run.counts = rebuild_silver(warehouse.read(BRONZE), warehouse)
    silver = warehouse.read(SILVER)
    silver_count = run.counts.rows_out

    with run_log.run("gold_dimensions", LAKE_SYSTEM) as run:
        dimension_counts = rebuild_gold_dimensions(silver, carriers, warehouse, run)
        run.counts = LoadCounts(silver_count, sum(dimension_counts.values()), 0)

    with run_log.run("gold_fact", LAKE_SYSTEM) as run:
        run.counts = LoadCounts(
            silver_count, merge_gold_fact(silver, warehouse, run), 0
        )
