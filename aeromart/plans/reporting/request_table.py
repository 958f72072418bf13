"""Batch evaluation of a table of report requests in a single pass over the flights.

Flights are pre-aggregated by day, carrier and route. Each request is exploded into its dates, plus
those a month or a year earlier for period comparisons, and equi-joined to the daily aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_concat,
    map_filter,
    sequence,
    size,
    struct,
    to_json,
    when,
)

from aeromart.functions.columns import any_of
from aeromart.operators.checks import split_quarantine
from aeromart.operators.joins import lookup, union_all
from aeromart.operators.measures import combine_partials, partial_sums, relative_change
from aeromart.operators.merge import evolve_schema
from aeromart.plans.flights import (
    AIRPORT_ROLE_COLUMNS,
    CALENDAR_END,
    CALENDAR_START,
    CODES,
)
from aeromart.plans.reporting.measures import FLIGHT_MEASURES, with_on_time_kpi
from aeromart.plans.reporting.model import (
    COMPARISONS,
    DERIVED_FROM,
    SECURITY_ROLES,
    FlightModel,
    earlier_days,
)
from aeromart.sources.readers import read_input

GRAINS = ("year", "quarter", "month", "day", "total")
CARRIER_TEXT_COLUMNS = ("carrier_code", "carrier_name", "carrier_type")
AIRPORT_TEXT_COLUMNS = (
    "airport_code",
    "airport_name",
    "city_name",
    "state_code",
    "country",
    "time_zone",
)
MEASURE_NAMES = (*FLIGHT_MEASURES, *DERIVED_FROM)
CELL_KEY = ("request_id", "period_start", "group_key")


def evaluate_requests(model: FlightModel, requests: DataFrame) -> DataFrame:
    """Return one ``measure_value`` per request, period, non-empty group and measure.

    ``group_key`` is a JSON object of the group's attributes, which are null for an unknown carrier
    or airport. A request with an unknown name yields one row with its ``refusal`` and no values.
    """
    validated = requests.withColumn("refusal", _rejection_reason())
    rejected, accepted = split_quarantine(validated, col("refusal").isNotNull())
    df = _daily_sums_with_attributes(model).join(
        _expand_request_dates(accepted), "flight_date"
    )
    df = lookup(df, accepted, ["request_id"], "inner")
    airport = when(col("airport_role") == "dest", col("dest")).otherwise(col("origin"))
    df = df.withColumn("attributes", map_concat("carrier", airport))
    group_attrs = map_filter(
        "attributes", lambda name, _: array_contains("group_by", name)
    )
    df = df.filter(_is_visible() & _passes_slicers()).withColumn(
        "group_key", to_json(group_attrs)
    )

    def lagged_measure(months: int, measure: str) -> Column:
        return F.max(when(col("months_back") == months, col(measure)))

    current = {name: lagged_measure(0, name) for name in FLIGHT_MEASURES}
    changes = {
        name: relative_change(current["flights"], lagged_measure(months, "flights"))
        for name, months in COMPARISONS.items()
    }
    cells = (
        combine_partials(df, [*CELL_KEY, "months_back"], FLIGHT_MEASURES)
        .groupBy(*CELL_KEY)
        .agg(*[value.alias(name) for name, value in (current | changes).items()])
        .filter(col("flights") > 0)
    )
    values = [col(name).cast("double").alias(name) for name in MEASURE_NAMES]
    results = with_on_time_kpi(cells).unpivot(
        CELL_KEY, values, "measure_name", "measure_value"
    )
    requested = accepted.select("request_id", explode("measures").alias("measure_name"))
    results = lookup(results, requested, ["request_id", "measure_name"], "left_semi")
    return evolve_schema(results, rejected.select("request_id", "refusal"))


def _rejection_reason() -> Column:
    attributes = concat("group_by", col("slicers.attribute"))
    checks = {
        "security role": (array("security_role"), SECURITY_ROLES),
        "airport role": (array("airport_role"), AIRPORT_ROLE_COLUMNS),
        "grain": (array("grain"), GRAINS),
        "attribute": (attributes, CARRIER_TEXT_COLUMNS + AIRPORT_TEXT_COLUMNS),
        "measure": (col("measures"), MEASURE_NAMES),
    }
    errors = []
    for kind, (requested, allowed) in checks.items():
        unknown = array_except(requested, lit(list(allowed)))
        message = concat_ws(" ", lit(f"Unknown {kind}"), unknown)
        errors.append(when(size(unknown) > 0, message))
    return coalesce(*errors)


def _expand_request_dates(requests: DataFrame) -> DataFrame:
    """Explode each request into its calendar dates and any prior-period comparison dates."""
    start = greatest("first_day", lit(CALENDAR_START))
    end = least("last_day", lit(CALENDAR_END))
    day, grain = col("flight_date"), col("grain")
    period = when(grain == "day", day).when(grain == "total", col("first_day"))
    days = requests.withColumn(
        "flight_date", explode(when(start <= end, sequence(start, end)))
    ).withColumn("period_start", period.otherwise(expr("trunc(flight_date, grain)")))
    keys = ["request_id", "period_start"]
    days_by_lag = {0: days.select(*keys, "flight_date")} | {
        months: earlier_days(
            days.filter(array_contains("measures", name)), keys, months
        )
        for name, months in COMPARISONS.items()
    }
    return union_all(
        [df.withColumn("months_back", lit(lag)) for lag, df in days_by_lag.items()]
    )


def _daily_sums_with_attributes(model: FlightModel) -> DataFrame:
    """Return daily partial sums with ``carrier``, ``origin`` and ``dest`` attribute maps."""
    sums = partial_sums(model.flights, ["flight_date", *CODES], FLIGHT_MEASURES)
    sums = _with_attributes(sums, "carrier", model.carriers, CARRIER_TEXT_COLUMNS)
    for role in AIRPORT_ROLE_COLUMNS:
        sums = _with_attributes(sums, role, model.airports, AIRPORT_TEXT_COLUMNS)
    return sums


def _with_attributes(
    sums: DataFrame, role: str, dimension: DataFrame, columns: Sequence[str]
) -> DataFrame:
    members = dimension.select(
        col(columns[0]).alias(f"{role}_code"), struct(*columns).alias(role)
    )
    entries = [part for name in columns for part in (lit(name), col(role)[name])]
    return lookup(sums, members, [f"{role}_code"]).withColumn(
        role, create_map(*entries)
    )


def _is_visible() -> Column:
    state = col("origin")["state_code"]
    return any_of(
        (col("security_role") == role) & (state.isin(*states) if states else lit(True))
        for role, states in SECURITY_ROLES.items()
    )


def _passes_slicers() -> Column:
    """Check that each sliced attribute matches an allowed value, using null-safe equality."""
    matched = F.filter(
        "slicers", lambda s: col("attributes")[s["attribute"]].eqNullSafe(s["value"])
    )
    return size(array_except(col("slicers.attribute"), matched["attribute"])) == 0


def requested_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results or the rejection reason for every request in the request table."""
    requests = read_input(spark, data_dir, "measure_requests")
    return evaluate_requests(FlightModel.from_inputs(spark, data_dir), requests)
