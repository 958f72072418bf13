"""Reports defined as ``ReportRequest`` queries against the model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from aeromart.operators.joins import union_all
from aeromart.plans.reporting.model import FlightModel, ReportRequest

# One request per visual on the analysts' exploration page.
EXPLORATION_PAGE = {
    "headline": ReportRequest(
        ["flights", "on_time_rate", "kpi_status", "total_distance"]
    ),
    "monthly_trend_2024": ReportRequest(
        ["flights", "yoy_change", "mom_change"],
        by=["month_no", "carrier_type"],
        slicers={"year_no": [2024]},
    ),
    "weekend_arrivals_at_hubs": ReportRequest(
        ["flights", "avg_arr_delay", "cancelled_rate"],
        by=["airport_code"],
        slicers={"is_weekend": [True], "is_hub": [True]},
        airport_role="dest",
    ),
    "east_coast_majors_by_destination": ReportRequest(
        ["flights", "avg_distance", "yoy_change"],
        by=["fiscal_year", "state_code"],
        slicers={"carrier_type": ["Major"]},
        airport_role="dest",
        security_role="east_coast",
    ),
}


def evaluate_page_requests(
    model: FlightModel, requests: Mapping[str, ReportRequest]
) -> DataFrame:
    """Return results in long format, with one ``measure_value`` per request, group and measure.

    ``group_key`` is a JSON object of the group's attributes.
    """

    def evaluate_request(name: str, request: ReportRequest) -> DataFrame:
        group_key = to_json(struct(*request.by), {"ignoreNullFields": "false"})
        id_columns = [lit(name).alias("request_name"), group_key.alias("group_key")]
        values = [
            col(measure).cast("double").alias(measure) for measure in request.measures
        ]
        return model.answer(request).unpivot(
            id_columns, values, "measure_name", "measure_value"
        )

    return union_all(
        [evaluate_request(name, request) for name, request in requests.items()]
    )


def adhoc_measure_requests(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[str, ReportRequest] | None = None,
) -> DataFrame:
    """Evaluate ad hoc report requests, defaulting to those of the exploration page."""
    return evaluate_page_requests(
        FlightModel.from_inputs(spark, data_dir), requests or EXPLORATION_PAGE
    )


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measures for 2024 weekend departures from hubs by low-cost and regional carriers."""
    rates = ["cancelled_rate", "on_time_rate"]
    delays = ["avg_dep_delay", "avg_arr_delay"]
    request = ReportRequest(
        ["flights", *rates, *delays, "total_distance"],
        by=["quarter_no", "carrier_type", "state_code"],
        slicers={
            "year_no": [2024],
            "is_weekend": [True],
            "carrier_type": ["Low-Cost", "Regional"],
            "is_hub": [True],
        },
    )
    return FlightModel.from_inputs(spark, data_dir).answer(request)
