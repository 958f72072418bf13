from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, explode, lit, sequence, when

from aeromart.plans.analysis import delay_models, estimates, network
from aeromart.plans.ingest.staging import raw_column_profile
from aeromart.sources.readers import input_path, read_input
from aeromart.sources.schemas import RAW_NAMES
from tests.brute_force import (
    find_connected_components,
    find_nearest_sources,
    solve_page_rank,
)
from tests.support import (
    to_multiset,
    collect_multiset,
    connect_duckdb,
    flight,
    values,
    write_inputs,
)

CLEAN_CODES = """
    upper(trim(carrier_code, ' ')) AS carrier,
    upper(trim(origin_code, ' ')) AS origin,
    upper(trim(dest_code, ' ')) AS dest
"""
LEGS = f"""
    SELECT {CLEAN_CODES} FROM staging_flights
    WHERE cancelled IS DISTINCT FROM 1 AND origin <> '' AND dest <> ''
"""


def fetch(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def get_hub_codes(data_dir):
    return {
        row[0]
        for row in fetch(data_dir, "SELECT airport_code FROM airports WHERE hub_listed")
    }


def approx_count(count):
    return pytest.approx(count, abs=max(3, 0.05 * count))


def test_hub_scores_match_exact_page_rank(spark, any_data):
    routes = [
        (origin, dest) for _, origin, dest in fetch(any_data, LEGS) if origin != dest
    ]
    departures = Counter(origin for origin, _ in routes)
    hub_codes = get_hub_codes(any_data)
    assert sorted(network.hub_rank(spark, any_data).collect()) == [
        (code, departures[code], pytest.approx(score, rel=1e-4), code in hub_codes)
        for code, score in solve_page_rank(Counter(routes)).items()
    ]


def test_legs_from_hub_match_brute_force_shortest_paths(spark, any_data):
    networks = defaultdict(set)
    hub_codes = get_hub_codes(any_data)
    for carrier, origin, dest in fetch(any_data, f"{LEGS} AND carrier <> ''"):
        networks[carrier].add((origin, dest))
    assert collect_multiset(network.legs_from_hub(spark, any_data)) == to_multiset(
        (carrier, airport, *nearest)
        for carrier, legs in networks.items()
        for airport, nearest in find_nearest_sources(legs, hub_codes).items()
    )


def test_identity_groups_match_connected_components(spark, any_data):
    row_images_sql = f"""
        SELECT flight_id, flight_date, dep_time, {CLEAN_CODES}
        FROM (FROM staging_flights UNION ALL BY NAME FROM flight_changes WHERE op_code IN (2, 4))
    """
    first_id_by_key, edges = {}, []
    for flight_id, *key in fetch(any_data, row_images_sql):
        has_key = None not in key and "" not in key
        matched_id = (
            first_id_by_key.setdefault(tuple(key), flight_id) if has_key else flight_id
        )
        edges.append((flight_id, matched_id))
    groups = find_connected_components(edges)
    sizes = Counter(groups.values())
    assert collect_multiset(
        network.flight_identity_groups(spark, any_data)
    ) == to_multiset(
        (flight_id, group, sizes[group]) for flight_id, group in groups.items()
    )


def test_percentiles_are_within_rank_error_tolerance(spark, any_data):
    sql = """
        SELECT upper(trim(carrier_code, ' ')), year(flight_date), list(arr_delay)
        FROM staging_flights WHERE arr_delay IS NOT NULL GROUP BY ALL
    """
    groups = {
        (carrier, year): np.array(delays)
        for carrier, year, delays in fetch(any_data, sql)
    }
    result = estimates.delay_percentiles(spark, any_data).collect()
    assert len(result) == len(groups)
    for row in result:
        delays = groups[row.carrier_code, row.year_no]
        assert (row.delays, row.min_delay, row.max_delay) == (
            len(delays),
            min(delays),
            max(delays),
        )
        for name, quantile in estimates.PERCENTILES.items():
            assert row[name] in delays
            assert np.mean(delays < row[name]) <= quantile + 0.005
            assert np.mean(delays <= row[name]) >= quantile - 0.005


def test_distinct_estimates_are_within_tolerance(spark, any_data):
    sql = """
        SELECT level, CASE WHEN level <> 'total' THEN date_trunc(level, flight_date)::DATE END,
          count(*), count(DISTINCT (flight_date, carrier_code, origin_code, dest_code, dep_time)),
          count(DISTINCT (origin_code, dest_code))
        FROM (SELECT *, unnest(['month', 'year', 'total']) AS level FROM staging_flights)
        WHERE flight_date IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    assert sorted(estimates.distinct_flight_estimates(spark, any_data).collect()) == [
        (
            level,
            period_start,
            row_count,
            approx_count(flight_count),
            approx_count(route_count),
        )
        for level, period_start, row_count, flight_count, route_count in fetch(
            any_data, sql
        )
    ]


def test_column_profile_is_exact_except_for_distinct_count(spark, any_data):
    profile = raw_column_profile(spark, any_data).collect()
    assert [row.column_name for row in profile] == list(RAW_NAMES.values())
    for row in profile:
        sql = f"""
            SELECT count(*), count(*) - count(v), count(*) FILTER (trim(v, ' ') = ''),
              max(length(v)), count(DISTINCT v)
            FROM (SELECT {row.column_name} AS v FROM raw_flights)
        """
        ((*exact_stats, distinct_count),) = fetch(any_data, sql)
        assert row[1:] == (*exact_stats, approx_count(distinct_count))


def test_late_model_outperforms_base_rate_on_held_out_flights(spark, sample_data):
    eligible_sql = "FROM staging_flights WHERE cancelled = 0 AND arr_delay IS NOT NULL AND flight_date"
    labels_sql = f"SELECT flight_id, (arr_delay >= 15)::INT {eligible_sql}"
    base_rate = np.mean(
        [is_late for _, is_late in fetch(sample_data, f"{labels_sql} < '2024-07-01'")]
    )
    held_out_labels = fetch(sample_data, f"{labels_sql} >= '2024-07-01'")
    scored = delay_models.late_arrival_model(spark, sample_data).collect()
    assert to_multiset(row[:2] for row in scored) == to_multiset(held_out_labels)
    _, is_late, probability = np.array(scored).T
    assert np.mean((probability - is_late) ** 2) <= 0.98 * np.mean(
        (base_rate - is_late) ** 2
    )


def test_delay_model_outperforms_departure_delay_baseline_on_held_out_flights(
    spark, sample_data
):
    held_out_sql = """
        SELECT flight_id, dep_delay, arr_delay FROM staging_flights
        WHERE cancelled = 0 AND flight_date >= '2024-07-01'
          AND dep_delay BETWEEN -120 AND 1440 AND arr_delay BETWEEN -120 AND 1440
    """
    scored = delay_models.arrival_delay_model(spark, sample_data).collect()
    assert to_multiset(row[:3] for row in scored) == to_multiset(
        fetch(sample_data, held_out_sql)
    )
    _, dep_delay, arr_delay, predicted = np.array(scored).T
    assert np.mean(abs(predicted - arr_delay)) <= 0.9 * np.mean(
        abs(dep_delay - arr_delay)
    )


@pytest.mark.parametrize("scored_copies", [5000, 0])
def test_models_outperform_baselines_with_heavily_duplicated_late_flight(
    spark, sample_data, tmp_path, scored_copies
):
    flights = read_input(spark, sample_data, "staging_flights")
    late_filter = "cancelled = 0 AND dep_delay > 0 AND arr_delay > 15 AND year(flight_date) = 2023"
    late_flight = (
        flights.filter(f"{late_filter} AND month(flight_date) = 9")
        .orderBy("flight_id")
        .limit(1)
    )
    duplicates = late_flight.withColumn(
        "flight_id", explode(sequence(lit(1), lit(10_000)))
    )
    offset_days = when(col("flight_id") <= scored_copies, 364).otherwise(0)
    skewed_df = flights.union(
        duplicates.withColumn("flight_date", date_add("flight_date", offset_days))
    )
    skewed_df.write.parquet(input_path(tmp_path, "staging_flights"))

    train_df = skewed_df.filter("cancelled = 0 AND flight_date < '2024-07-01'")
    base_rate = train_df.selectExpr("avg(int(arr_delay >= 15))").first()[0]
    _, is_late, probability = np.array(
        delay_models.late_arrival_model(spark, tmp_path).collect()
    ).T
    assert np.mean((probability - is_late) ** 2) <= 0.98 * np.mean(
        (base_rate - is_late) ** 2
    )
    scored = delay_models.arrival_delay_model(spark, tmp_path).collect()
    _, dep_delay, arr_delay, predicted = np.array(scored).T
    assert np.mean(abs(predicted - arr_delay)) <= 0.9 * np.mean(
        abs(dep_delay - arr_delay)
    )


MODELS = {
    delay_models.late_arrival_model: "late_probability",
    delay_models.arrival_delay_model: "predicted_delay",
}


@pytest.mark.parametrize(("model", "prediction"), MODELS.items())
def test_predictions_are_finite_and_free_of_target_leakage(
    spark, awkward_data, tmp_path, model, prediction
):
    is_scored = col("flight_date") >= delay_models.SCORING_START_DATE
    perturbed_outcomes = {
        name: when(is_scored & col(name).between(0, 999), 77).otherwise(col(name))
        for name in ("arr_delay", "arr_time")
    }
    perturbed_df = read_input(spark, awkward_data, "staging_flights").withColumns(
        perturbed_outcomes
    )
    perturbed_df.write.parquet(input_path(tmp_path, "staging_flights"))
    original_predictions, perturbed_predictions = (
        dict(model(spark, data_dir).select("flight_id", prediction).collect())
        for data_dir in (awkward_data, str(tmp_path))
    )
    assert len(original_predictions) > 50
    assert np.isfinite(list(original_predictions.values())).all()
    assert original_predictions == pytest.approx(perturbed_predictions)


@pytest.mark.parametrize("history", [[], [flight(1)]], ids=["no history", "one flight"])
@pytest.mark.parametrize(("model", "prediction"), MODELS.items())
def test_models_handle_insufficient_training_data(
    spark, tmp_path, model, prediction, history
):
    held_out_flight = flight(
        2, flight_date=date(2024, 8, 1), carrier_code=None, dep_time=None
    )
    scored = model(
        spark, write_inputs(tmp_path, staging_flights=[*history, held_out_flight])
    )
    assert np.isfinite(values(scored, prediction)).tolist() == [True]
