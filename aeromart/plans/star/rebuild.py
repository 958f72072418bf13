"""End-to-end setup, load and verification of the star schema."""

from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aeromart.concurrency import run_concurrently
from aeromart.operators.checks import count_table_rows
from aeromart.operators.dimensions import current_rows
from aeromart.operators.run_log import LoadCounts, RunLog
from aeromart.operators.star import Relationship
from aeromart.plans.flights import STAR_SYSTEM
from aeromart.plans.quality.invariants import QualityGateReport, check_invariants
from aeromart.plans.star.dimensions import (
    DIM_AIRPORT,
    DIM_CARRIER,
    DIM_DATE,
    load_dimensions,
    read_star_inputs,
)
from aeromart.plans.star.fact import FACT_FLIGHT, FACT_QUARANTINE, load_fact
from aeromart.sources.warehouse import Warehouse

STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_carrier": DIM_CARRIER,
    "dim_airport": DIM_AIRPORT,
    "fact": FACT_FLIGHT,
    "quarantine": FACT_QUARANTINE,
}

Command = Literal["setup", "load", "verify", "all", "rebuild"]
COMMANDS = get_args(Command)


@dataclass(frozen=True)
class Star:
    """The star schema pipeline, with its source tables and target warehouse."""

    staging: DataFrame
    carriers: DataFrame
    airports: DataFrame
    warehouse: Warehouse

    def setup(self) -> None:
        """Create any missing tables as empty tables."""
        tables = map(self.warehouse.table, STAR_TABLES.values())
        run_concurrently(self.warehouse.spark, *[table.create for table in tables])

    def load(self) -> LoadCounts:
        """Load the dimensions, then the fact table, in one logged run that stops on failure."""
        with RunLog(self.warehouse).run("star_load", STAR_SYSTEM) as run:
            load_dimensions(
                self.staging, self.carriers, self.airports, self.warehouse, run
            )
            current_carriers = current_rows(self.warehouse.read(DIM_CARRIER))
            run.counts = load_fact(self.staging, current_carriers, self.warehouse, run)
        return run.counts

    def verify(self) -> QualityGateReport:
        """Check every invariant on the stored tables."""
        tables = self.tables()
        carriers = current_rows(tables["dim_carrier"])
        airports = tables["dim_airport"]
        relationships = {
            "date": Relationship("date_key", tables["dim_date"], "date_key"),
            "carrier": Relationship("carrier_hk", carriers, "carrier_hk"),
            "origin": Relationship("origin_hk", airports, "airport_hk"),
            "dest": Relationship("dest_hk", airports, "airport_hk"),
        }
        return check_invariants(
            self.staging, tables["fact"], relationships, arrival="arr_clock"
        )

    def all(self) -> QualityGateReport:
        """Set up, load and verify, preserving existing data."""
        self.setup()
        self.load()
        return self.verify()

    def rebuild(self) -> QualityGateReport:
        """Truncate the star schema's tables, then set up, load and verify."""
        for table in map(self.warehouse.table, STAR_TABLES.values()):
            if table.exists():
                table.truncate()
        return self.all()

    def run(self, command: Command) -> QualityGateReport | LoadCounts | None:
        """Run one of ``COMMANDS`` by name."""
        if command not in COMMANDS:
            raise ValueError(
                f"Unknown command {command!r}; choose from {', '.join(COMMANDS)}."
            )
        return getattr(self, command)()

    def tables(self) -> dict[str, DataFrame]:
        """Return the stored tables keyed by short name."""
        return {name: self.warehouse.read(spec) for name, spec in STAR_TABLES.items()}


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema and return table row counts and invariant violation counts."""
    star = Star(*read_star_inputs(spark, data_dir), Warehouse.scratch(spark, "star"))
    check_results = star.rebuild().verdicts
    violation_counts = check_results.filter(
        col("check_name").isin("orphan_rows", "month_counts", "cancelled_arrival")
    ).select(col("check_name").alias("item"), col("violations").alias("amount"))
    row_counts = count_table_rows(star.tables(), "item", "amount")
    return row_counts.unionByName(
        violation_counts.replace("month_counts", "drift_months")
    )
