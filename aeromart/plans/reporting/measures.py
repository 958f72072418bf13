"""Business measure definitions shared by all reports."""

from pyspark.sql import DataFrame

from aeromart.operators.measures import (
    Measures,
    average,
    filtered_count,
    kpi_status,
    rate,
    total,
    total_count,
)
from aeromart.plans.flights import LATE_MINUTES

CANCELLED = "cancelled = 1"
ON_TIME = f"arr_delay < {LATE_MINUTES} AND cancelled = 0"
# Minimum on-time rates for a green and a yellow KPI status, respectively.
ON_TIME_TARGET, ON_TIME_FLOOR = 0.80, 0.70

# Both rates use all flights, including cancelled ones, as the denominator.
FLIGHT_MEASURES = {
    "flights": total_count(),
    "cancelled_flights": filtered_count(CANCELLED),
    "on_time_flights": filtered_count(ON_TIME),
    "cancelled_rate": rate(CANCELLED),
    "on_time_rate": rate(ON_TIME),
    "avg_dep_delay": average("dep_delay"),
    "avg_arr_delay": average("arr_delay"),
    "avg_distance": average("distance_miles"),
    "total_distance": total("distance_miles"),
}
MEASURED_COLUMNS = ("dep_delay", "arr_delay", "cancelled", "distance_miles")


def flight_measures(*names: str) -> Measures:
    """Return the named measures in the given order."""
    return {name: FLIGHT_MEASURES[name] for name in names}


def with_on_time_kpi(df: DataFrame) -> DataFrame:
    """Add ``kpi_status`` based on ``on_time_rate``: 1 on target, 0 near target, -1 below."""
    return df.withColumn(
        "kpi_status", kpi_status("on_time_rate", ON_TIME_TARGET, ON_TIME_FLOOR)
    )
