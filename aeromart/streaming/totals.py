"""Streaming aggregations kept in checkpointed state and written out after every micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.streaming import StreamingQuery

from aeromart.functions.dates import month_start
from aeromart.functions.text import clean_code
from aeromart.operators.changes import (
    DELETE,
    INSERT,
    LOG_POSITION_COLUMNS,
    UPDATE_AFTER,
    UPDATE_BEFORE,
    is_operation,
)
from aeromart.operators.joins import lookup
from aeromart.operators.measures import combine_partials, partial_sums, summarize, total
from aeromart.plans.flights import with_clean_codes
from aeromart.plans.reporting.measures import (
    CANCELLED,
    MEASURED_COLUMNS,
    ON_TIME,
    flight_measures,
    with_on_time_kpi,
)
from aeromart.session import session_settings
from aeromart.sources.warehouse import SINGLE_PARTITION, TableSpec, Warehouse
from aeromart.streaming.runner import start, state_settings

DAILY_MEASURES = flight_measures(
    "flights", "cancelled_flights", "on_time_flights", "on_time_rate", "avg_arr_delay"
)
DELTA_MEASURES = {
    "flights_delta": total("weight"),
    "cancelled_delta": total(f"IF({CANCELLED}, weight, 0)"),
    "on_time_delta": total(f"IF({ON_TIME}, weight, 0)"),
    "distance_delta": total("weight * coalesce(distance_miles, 0)"),
}

DAILY_PUNCTUALITY = TableSpec(
    "daily_punctuality",
    {
        "flight_date": "date",
        "carrier_type": "string",
        "flights": "bigint",
        "cancelled_flights": "bigint",
        "on_time_flights": "bigint",
        "on_time_rate": "double",
        "avg_arr_delay": "double",
        "kpi_status": "int",
    },
    SINGLE_PARTITION,
)
MONTHLY_DELTAS = TableSpec(
    "monthly_change_deltas",
    {
        "month_start": "date",
        "carrier_code": "string",
        **dict.fromkeys(DELTA_MEASURES, "bigint"),
    },
    SINGLE_PARTITION,
)


def _write_streaming_totals(
    totals_df: DataFrame,
    spec: TableSpec,
    warehouse: Warehouse,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Rewrite all totals on every batch; their size grows with the date range, not input volume."""
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch, _batch_no: warehouse.table(spec).rewrite(transform(batch))
    )
    return start(writer, warehouse.checkpoint(spec.name), interval)


def stream_punctuality(
    flights: DataFrame,
    carriers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain daily punctuality by carrier type. Late data counts toward its flight date.

    Flights are pre-aggregated by carrier before the carrier join to avoid skew from large carriers.
    """
    partials_df = partial_sums(
        with_clean_codes(flights), ["flight_date", "carrier_code"], DAILY_MEASURES
    )

    def aggregate_by_carrier_type(batch: DataFrame) -> DataFrame:
        enriched_df = lookup(
            batch, carriers.select("carrier_code", "carrier_type"), ["carrier_code"]
        )
        return with_on_time_kpi(
            combine_partials(
                enriched_df, ["flight_date", "carrier_type"], DAILY_MEASURES
            )
        )

    spark = flights.sparkSession
    with session_settings(
        spark, state_settings(spark, state_partitions, on_disk=False)
    ):
        return _write_streaming_totals(
            partials_df,
            DAILY_PUNCTUALITY,
            warehouse,
            interval,
            aggregate_by_carrier_type,
        )


def stream_deltas(
    changes: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain monthly CDC deltas per carrier by subtracting before images and adding after images.

    Changes are deduplicated no matter how late a duplicate arrives, so the state retains the log
    position of every change seen.
    """
    is_after_image = is_operation(INSERT, UPDATE_AFTER)
    is_before_image = is_operation(DELETE, UPDATE_BEFORE)
    images_df = changes.filter(is_after_image | is_before_image).select(
        *LOG_POSITION_COLUMNS,
        *MEASURED_COLUMNS,
        month_start("flight_date").alias("month_start"),
        clean_code("carrier_code").alias("carrier_code"),
        when(is_after_image, 1).otherwise(-1).cast("bigint").alias("weight"),
    )
    deduplicated_df = images_df.dropDuplicates(list(LOG_POSITION_COLUMNS))
    totals_df = summarize(
        deduplicated_df, ["month_start", "carrier_code"], DELTA_MEASURES
    )
    spark = changes.sparkSession
    with session_settings(spark, state_settings(spark, state_partitions, on_disk=True)):
        return _write_streaming_totals(totals_df, MONTHLY_DELTAS, warehouse, interval)
