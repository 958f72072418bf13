"""Single-node reference implementations for logic that one SQL statement cannot express."""

import hashlib
from collections import Counter, defaultdict
from itertools import takewhile

import duckdb
import numpy as np
import pandas as pd
from tests.support import connect_duckdb


def solve_page_rank(weights, damping=0.85):
    """Solve the PageRank linear system per node, given edge weights keyed by (source, target)."""
    nodes = sorted({node for edge in weights for node in edge})
    if not nodes:
        return {}
    index = {node: i for i, node in enumerate(nodes)}
    size = len(nodes)
    matrix = np.zeros((size, size))
    for (source, target), weight in weights.items():
        matrix[index[source], index[target]] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    transition = (matrix / matrix.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(size) - damping * transition, np.full(size, (1 - damping) / size)
    )
    return dict(zip(nodes, scores, strict=True))


def _hop_distances(adjacency, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def _build_adjacency(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def find_nearest_sources(edges, sources):
    """Map each node to (hops, nearest source), or (None, None) if it is unreachable."""
    adjacency = _build_adjacency(edges)
    distances = {source: _hop_distances(adjacency, source) for source in sources}

    def find_nearest(node):
        candidates = [
            (hops[node], source) for source, hops in distances.items() if node in hops
        ]
        return min(candidates, default=(None, None))

    return {node: find_nearest(node) for edge in edges for node in edge}


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    adjacency = _build_adjacency(
        [*edges, *[(target, source) for source, target in edges]]
    )
    component_ids = {}
    for node in sorted(adjacency):
        if node not in component_ids:
            component_ids |= dict.fromkeys(_hop_distances(adjacency, node), node)
    return component_ids


def evaluate_active_rules(data_dir):
    """Yield each active rule with its failing rows, or with None if DuckDB can't evaluate it."""
    connection = connect_duckdb(data_dir)
    active_rules = connection.sql(
        "SELECT * FROM dq_rules WHERE is_active ORDER BY rule_id"
    )
    for rule in active_rules.to_arrow_table().to_pylist():
        query = "SELECT * FROM {target_table} WHERE NOT ({rule_definition})".format(
            **rule
        )
        try:
            yield rule, connection.sql(query).fetchall()
        except duckdb.Error:
            yield rule, None


def _evaluate_staging_rules(data_dir):
    results = evaluate_active_rules(data_dir)
    return [
        (rule, rows)
        for rule, rows in results
        if rule["target_table"] == "staging_flights"
    ]


def expected_validated_fact(data_dir):
    """Yield fact rows that pass validation, including corrected flights released from quarantine."""
    rules = [
        rule for rule, rows in _evaluate_staging_rules(data_dir) if rows is not None
    ]

    def failed_rules_sql(severity):
        matching = [rule for rule in rules if rule["severity"] == severity]
        cases = [
            ", CASE WHEN NOT ({rule_definition}) THEN {rule_id} END".format(**r)
            for r in matching
        ]
        return f"concat_ws(',', NULL{''.join(cases)})"

    select_list = f"""*, {failed_rules_sql("WARN")} AS warn_rules, {failed_rules_sql("ERROR")} <> ''
        OR flight_date || carrier_code || origin_code || dest_code IS NULL AS held"""
    sql = f"""
        WITH staged AS (SELECT {select_list}, false AS released FROM staging_flights), last AS (
          FROM flight_changes
          WHERE op_code IN (1, 2, 4) AND flight_id IN (SELECT flight_id FROM staged WHERE held)
          QUALIFY row_number() OVER (
            PARTITION BY flight_id ORDER BY start_lsn DESC, seq_val DESC, op_code DESC) = 1
        ), retested AS (SELECT {select_list}, true AS released FROM last WHERE op_code <> 1)
        SELECT flight_id, strftime(flight_date, '%Y%m%d')::INT AS date_key,
          concat_ws('|', flight_id, date_key, carrier_code, origin_code, dest_code, dep_time),
          dep_delay, arr_delay, distance_miles, warn_rules, released
        FROM (FROM staged UNION ALL BY NAME FROM retested) WHERE NOT held
    """
    for flight_id, date_key, key, *rest in connect_duckdb(data_dir).sql(sql).fetchall():
        yield flight_id, hashlib.sha256(
            key.encode("utf-16-le")
        ).hexdigest(), date_key, *rest


def expected_on_call_page(data_dir):
    """Yield the on-call page after the next nightly load: five runs, then failing staging rules."""
    connection = connect_duckdb(data_dir)

    def fetch(sql):
        return connection.sql(sql).fetchall()

    rule_results = _evaluate_staging_rules(data_dir)
    nightly_outputs = {
        "rule_check": rule_results,
        "fact_backfill": fetch(
            "FROM staging_flights ANTI JOIN legacy_flights USING (flight_id) "
            "WHERE flight_date IS NOT NULL"
        ),
        "change_pull": fetch(
            "SELECT DISTINCT * FROM flight_changes JOIN cdc_watermarks USING (source_table) "
            "WHERE op_code IN (1, 2, 4) AND (last_lsn <= start_lsn) IS NOT FALSE"
        ),
    }
    runs = [
        (job, "SUCCESS", len(rows)) for job, rows in nightly_outputs.items()
    ] + fetch(
        "SELECT job_name, run_status, rows_out FROM run_log "
        "ORDER BY started_at DESC, run_id LIMIT 2"
    )
    yield from (("run", rank, *run, None, None) for rank, run in enumerate(runs, 1))
    for rule, rows in rule_results:
        history = fetch(
            f"SELECT passed FROM dq_results WHERE rule_id = {rule['rule_id']} "
            "ORDER BY evaluated_at DESC, result_id DESC"
        )
        failure_streak = 1 + len(list(takewhile(lambda result: not result[0], history)))
        if failed_count := -1 if rows is None else len(rows):
            yield "rule", rule[
                "rule_id"
            ], None, None, None, failed_count, failure_streak


def _group_days_by_period(request):
    """Group the calendar days in the requested range by period start date."""
    periods = defaultdict(set)
    unit = request["grain"][0].upper()
    for day in pd.date_range("2020-01-01", "2030-12-31"):
        if request["first_day"] <= day.date() <= request["last_day"]:
            start = (
                request["first_day"]
                if unit == "T"
                else day.to_period(unit).start_time.date()
            )
            periods[start].add(day)
    return periods


def _shift_back_months(days, months):
    """Shift dates back by `months`, mapping a complete month to the complete earlier month."""
    shifted = {day - pd.DateOffset(months=months) for day in days}
    for month, count in Counter(day.to_period("M") for day in days).items():
        if count == month.days_in_month:
            shifted |= set(
                pd.date_range((month - months).start_time, (month - months).end_time)
            )
    return {day.date() for day in shifted}
