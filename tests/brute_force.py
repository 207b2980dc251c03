"""Verify each built-in query against its reference SQL or an in-memory reference implementation.

Each check is named after its query and takes the result and the input data directory.
"""

from __future__ import annotations

import csv
import heapq
import io
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.testing import assert_allclose

from curbpulse.feeds import FEEDS, Kind
from curbpulse.plans.expected import expected_sql
from curbpulse.plans.listing import discover_queries
from tests.support import assert_matches_sql, to_multiset, query_inputs, run_sql

LOCATION = "pickup_location_id"

Check = Callable[[pa.Table, str], None]
_CHECKS: dict[str, Check] = {}
_FEEDS = {feed.name: feed for feed in FEEDS}


def verify_result(query_name: str, result: pa.Table, data_dir: str) -> None:
    sql = expected_sql(discover_queries()[query_name])
    if sql is None:
        _CHECKS[query_name](result, data_dir)
    else:
        assert_matches_sql(result, sql, data_dir)


def check(function: Check) -> Check:
    _CHECKS[function.__name__] = function
    return function


def parse_csv_value(text: str | None, field_type: Kind) -> object:
    """Parse a CSV field in plain Python; return ``None`` for a blank or invalid non-text value."""
    if field_type is Kind.TEXT:
        return text or ""
    try:
        if field_type is Kind.TIME:
            timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            return timestamp if timestamp.isoformat(" ") == text else None
        if not re.fullmatch(r"[0-9 +\-.eE]+", text):
            return None
        if field_type is Kind.INTEGER:
            return int(text) if -(2**31) <= int(text) < 2**31 else None
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def page_rank(weights: np.ndarray, damping: float = 0.85) -> np.ndarray:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    n = len(weights)
    out_degrees = weights.sum(axis=1, keepdims=True)
    transitions = np.where(out_degrees > 0, weights / np.maximum(out_degrees, 1), 1 / n)
    return np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )


def shortest_paths(edge_costs: dict[tuple, int]) -> Iterator[tuple]:
    """Yield (source, target, cost, hops) for every shortest path, using Dijkstra's algorithm."""
    for source in {start for start, _ in edge_costs}:
        queue, visited = [(0, 0, source)], set()
        while queue:
            path_cost, hops, node = heapq.heappop(queue)
            if node not in visited:
                visited.add(node)
                if hops:
                    yield source, node, path_cost, hops
                for (start, end), cost in edge_costs.items():
                    if start == node:
                        heapq.heappush(queue, (path_cost + cost, hops + 1, end))


def assert_near_optimal_communities(
    adjacency: np.ndarray,
    labels: np.ndarray,
    modularity: float,
    seed_labels: np.ndarray,
) -> None:
    """Assert modularity is correct, at least the seeds', and barely improved by a move or merge."""
    total_weight = adjacency.sum()
    degrees = adjacency.sum(axis=1)
    modularity_matrix = (
        adjacency - np.outer(degrees, degrees) / total_weight
    ) / total_weight
    assert_allclose(
        modularity, modularity_matrix[labels[:, None] == labels].sum(), atol=1e-9
    )
    assert (
        modularity
        >= modularity_matrix[seed_labels[:, None] == seed_labels].sum() - 1e-12
    )
    membership = labels[:, None] == np.unique(labels)
    affinity = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    assert 2 * (affinity.max(axis=1) - affinity[membership]).max() <= 0.005
    assert 2 * np.triu(membership.T @ modularity_matrix @ membership, 1).max() <= 0.005


@check
def check_trip_file_headers(result: pa.Table, data_dir: str) -> None:
    expected = {}
    for file, header, trips in _iter_deliveries(data_dir):
        standard_header = list(_FEEDS[file["feed"]].header)
        expected[file["delivery_id"]] = {
            "delivery_id": file["delivery_id"],
            "missing_columns": [name for name in standard_header if name not in header],
            "extra_columns": [name for name in header if name not in standard_header],
            "is_standard": header == standard_header,
            "is_usable": trips is not None,
        }
    assert result.sort_by("delivery_id").to_pylist() == [
        expected[key] for key in sorted(expected)
    ]


@check
def read_trip_files(result: pa.Table, data_dir: str) -> None:
    fields = (LOCATION, "pickup_datetime", "dropoff_datetime")
    assert to_multiset(result) == to_multiset(
        (file["delivery_id"], file["feed"], *(trip[field] for field in fields))
        for file, _, trips in _iter_deliveries(data_dir)
        for trip in trips or []
    )


@check
def stream_merge_trip_files(result: pa.Table, data_dir: str) -> None:
    latest_by_file = {
        file["file_name"]: (
            file["delivery_id"],
            Counter(trip[LOCATION] for trip in trips),
        )
        for file, _, trips in _iter_deliveries(data_dir)
        if trips is not None
    }
    assert to_multiset(result) == to_multiset(
        (name, location, delivery_id, count)
        for name, (delivery_id, counts) in latest_by_file.items()
        for location, count in counts.items()
    )


@check
def stream_publish_trip_files(result: pa.Table, data_dir: str) -> None:
    def serialize_value(value: object) -> object:
        return value.isoformat() if isinstance(value, datetime) else value

    fields = f"""{LOCATION} pickup_datetime dropoff_datetime dispatch_num affiliated_num
        passenger_count vendor_id trip_distance tip_amount fare_amount""".split()
    assert result.column_names == ["feed", *fields]
    assert to_multiset(result) == to_multiset(
        (file["feed"], *(serialize_value(trip.get(field)) for field in fields))
        for file, _, trips in _iter_deliveries(data_dir)
        for trip in trips or []
    )


@check
def travel_time_matrix(result: pa.Table, data_dir: str) -> None:
    sql = """SELECT pickup_location_id, dropoff_location_id, list_sort(list(duration))
        FROM typed_trips WHERE pickup_location_id <> dropoff_location_id AND duration > 0
        GROUP BY ALL HAVING count(*) >= 3"""
    routes = query_inputs(sql, data_dir).itertuples(index=False)
    edge_costs = {
        (start, end): seconds[(len(seconds) - 1) // 2] for start, end, seconds in routes
    }
    assert to_multiset(result) == to_multiset(
        (*path, edge_costs.get(path[:2])) for path in shortest_paths(edge_costs)
    )


@check
def pool_shareable_trips(result: pa.Table, data_dir: str) -> None:
    sql = """SELECT feed, pickup_location_id, dropoff_location_id, epoch(pickup_datetime), row_no
        FROM typed_trips WHERE dropoff_location_id NOTNULL ORDER BY ALL"""
    unmatched, pairs = {}, []
    for feed, start, end, pickup_ts, row_no in query_inputs(sql, data_dir).itertuples(
        index=False
    ):
        first_pickup_ts, first_row_no = unmatched.pop(
            (feed, start, end), (-math.inf, None)
        )
        if pickup_ts - first_pickup_ts <= 300:
            pairs.append(
                (feed, first_row_no, row_no, start, end, pickup_ts - first_pickup_ts)
            )
        else:
            unmatched[feed, start, end] = pickup_ts, row_no
    assert to_multiset(result) == to_multiset(pairs)


@check
def stream_wall_clock_counts(result: pa.Table, data_dir: str) -> None:
    sql = "SELECT pickup_location_id, count(*) AS pickup_count FROM trip_messages GROUP BY ALL"
    rows = _join_with_expected(result, sql, data_dir, [LOCATION, "pickup_count"])
    assert rows.window_count.between(1, rows.pickup_count).all()


@check
def stream_heavy_base_locations(result: pa.Table, data_dir: str) -> None:
    sql = """SELECT base_code, pickup_location_id, count(*) AS trips FROM trip_messages
        WHERE feed = 'fhv' AND base_code NOTNULL AND pickup_location_id NOTNULL GROUP BY ALL"""
    pairs = query_inputs(sql, data_dir).merge(
        result.to_pandas(), "outer", validate="1:1"
    )
    total = pairs.trips.sum()
    heavy_hitters = pairs[pairs.estimated_count.notna()]
    assert (pairs.trips[pairs.estimated_count.isna()] < 0.002 * total).all()
    assert (heavy_hitters.trips >= 0.001 * total).all()
    assert (
        (heavy_hitters.estimated_count - heavy_hitters.trips).abs() <= 0.001 * total
    ).all()
    assert (heavy_hitters.total_count == total).all()


@check
def approx_distinct_bases(result: pa.Table, data_dir: str) -> None:
    sql = """
        SELECT pickup_location_id, pickup_date, count(*) AS trip_count,
            count(DISTINCT base_code) AS bases
        FROM typed_trips WHERE base_code NOTNULL
        GROUP BY pickup_location_id, ROLLUP (pickup_date)"""
    rows = _join_with_expected(
        result, sql, data_dir, [LOCATION, "pickup_date", "trip_count"]
    )
    assert ((rows.base_estimate - rows.bases).abs() <= 0.05 * rows.bases).all()


@check
def approx_duration_quantiles(result: pa.Table, data_dir: str) -> None:
    sql = """
        SELECT feed, pickup_location_id, count(*) AS trip_count,
            list_sort(list(duration)) AS seconds
        FROM typed_trips WHERE duration > 0 GROUP BY ALL"""
    for row in _join_with_expected(
        result, sql, data_dir, ["feed", LOCATION, "trip_count"]
    ).itertuples():
        for percentile in (50, 90, 95):
            min_rank = max(1, (percentile - 1) * row.trip_count // 100)
            max_rank = math.ceil((percentile + 1) * row.trip_count / 100)
            estimate = getattr(row, f"p{percentile}_seconds")
            assert row.seconds[min_rank - 1] <= estimate <= row.seconds[max_rank - 1]


@check
def location_flow_rank(result: pa.Table, data_dir: str) -> None:
    routes = _route_matrix(data_dir)
    rows = result.sort_by("location_id").to_pandas()
    assert list(rows.location_id) == list(routes.index)
    assert list(rows.out_count) == list(routes.sum(axis=1))
    assert list(rows.in_count) == list(routes.sum(axis=0))
    if len(rows):
        assert_allclose(rows.score, page_rank(routes.to_numpy()), rtol=1e-6, atol=1e-10)


@check
def location_communities(result: pa.Table, data_dir: str) -> None:
    routes = _route_matrix(data_dir, "pickup_location_id <> dropoff_location_id")
    adjacency = (routes + routes.T).to_numpy()
    rows = result.sort_by("location_id").to_pandas()
    assert list(rows.location_id) == list(routes.index)
    assert list(rows.trip_count) == list(adjacency.sum(axis=1))
    assert rows.community_id.equals(
        rows.groupby("community_id").location_id.transform("min")
    )
    districts = (
        query_inputs("FROM taxi_zones", data_dir).set_index("location_id").district
    )
    seed_labels = pd.factorize(districts.reindex(routes.index))[0]
    for modularity in rows.modularity.unique():
        assert_near_optimal_communities(
            adjacency, rows.community_id.to_numpy(), modularity, seed_labels
        )


@check
def cluster_location_profiles(result: pa.Table, data_dir: str) -> None:
    sql = "SELECT pickup_location_id, hour(pickup_datetime) AS hour FROM typed_trips"
    trips = query_inputs(sql, data_dir)
    rows = result.sort_by(LOCATION).to_pandas()
    counts = pd.crosstab(trips[LOCATION], trips.hour).reindex(
        columns=range(24), fill_value=0
    )
    counts = counts[counts.sum(axis=1) >= 20]
    assert list(rows[LOCATION]) == list(counts.index)
    assert list(rows.trip_count) == list(counts.sum(axis=1))
    if rows.empty:
        return
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(rows.cluster.to_numpy()).mean()
    assert list(centroids.index) == list(range(min(4, len(profiles.drop_duplicates()))))
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert_allclose(rows.distance, distances[rows.index, rows.cluster], atol=1e-9)
    assert_allclose(rows.distance, distances.min(axis=1), atol=1e-9)
    peak_period = counts.to_numpy().reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    baseline_sse = (
        ((profiles - profiles.groupby(peak_period).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert rows.distance.sum() <= baseline_sse + 1e-9


@check
def fit_fare_model(result: pa.Table, data_dir: str) -> None:
    sql = """
        SELECT coalesce(vendorid, '') AS vendor_id, count(*) AS trip_count,
            list([1, trip_distance, duration / 60, fare_amount]) AS trips
        FROM typed_trips
        WHERE ratecodeid = '1' AND fare_amount > 0 AND trip_distance > 0
            AND duration BETWEEN 1 AND 10800
        GROUP BY ALL"""
    for row in _join_with_expected(
        result, sql, data_dir, ["vendor_id", "trip_count"]
    ).itertuples():
        trips = np.stack(row.trips)
        coefficients, _, rank, _ = np.linalg.lstsq(trips[:, :3], trips[:, 3])
        rmse = np.sqrt(np.mean((trips[:, :3] @ coefficients - trips[:, 3]) ** 2))
        expected = (
            [*coefficients, rmse] if rank == 3 and len(trips) >= 30 else [np.nan] * 4
        )
        actual = [row.base_fare, row.per_mile, row.per_minute, row.rmse]
        assert_allclose(actual, expected, atol=1e-6)


@check
def forecast_hourly_pickups(result: pa.Table, data_dir: str) -> None:
    sql = """
        WITH seen AS (
            SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start,
                count(*) AS trips
            FROM typed_trips GROUP BY ALL
        )
        SELECT pickup_location_id, hour_start, coalesce(trips, 0) AS actual_count
        FROM (
            SELECT pickup_location_id,
                unnest(range(DATE '2024-02-26', DATE '2024-03-04', INTERVAL 1 HOUR)) AS hour_start
            FROM (SELECT DISTINCT pickup_location_id FROM seen WHERE hour_start < '2024-02-26')
        )
        LEFT JOIN seen USING (pickup_location_id, hour_start)"""
    rows = _join_with_expected(
        result, sql, data_dir, [LOCATION, "hour_start", "actual_count"]
    )
    assert rows.forecast.between(0, np.inf, inclusive="left").all()


@check
def impute_pickup_locations(result: pa.Table, data_dir: str) -> None:
    fhv_filter = "feed = 'fhv' AND valid_pickup_datetime NOTNULL AND valid_dropoff_datetime NOTNULL"
    sql = f"""SELECT row_no, valid_pulocationid AS actual_location_id FROM checked_rows
        WHERE {fhv_filter} AND (outcome = 'skipped' OR outcome = 'accepted' AND row_no % 5 = 0)"""
    rows = _join_with_expected(result, sql, data_dir, ["row_no", "actual_location_id"])
    train_df = query_inputs(
        "FROM typed_trips WHERE feed = 'fhv' AND row_no % 5 <> 0", data_dir
    )
    assert rows.predicted_location_id.isin(train_df[LOCATION]).all()


@check
def predict_trip_duration(result: pa.Table, data_dir: str) -> None:
    sql = """SELECT feed, row_no, duration AS actual_seconds FROM typed_trips
        WHERE dropoff_location_id NOTNULL AND duration BETWEEN 1 AND 10800 AND row_no % 5 = 0"""
    rows = _join_with_expected(
        result, sql, data_dir, ["feed", "row_no", "actual_seconds"]
    )
    assert rows.predicted_seconds.between(0, np.inf, inclusive="neither").all()


@check
def predict_card_tipping(result: pa.Table, data_dir: str) -> None:
    sql = """SELECT row_no, tip_amount > 0 AS tipped FROM typed_trips
        WHERE payment_type = '1' AND fare_amount > 0 AND row_no % 5 = 0"""
    assert (
        _join_with_expected(result, sql, data_dir, ["row_no", "tipped"])
        .tip_probability.between(0, 1)
        .all()
    )


def _join_with_expected(
    result: pa.Table, sql: str, data_dir: str, join_keys: list[str]
) -> pd.DataFrame:
    """Join the result to the output of ``sql``, asserting all rows match 1:1 on ``join_keys``."""
    expected = query_inputs(sql, data_dir)
    joined = result.to_pandas().merge(expected, on=join_keys, validate="1:1")
    assert len(joined) == len(expected) == result.num_rows
    return joined


def _route_matrix(
    data_dir: str, condition: str = "dropoff_location_id NOTNULL"
) -> pd.DataFrame:
    trips = query_inputs(f"FROM typed_trips WHERE {condition}", data_dir)
    counts = pd.crosstab(trips[LOCATION], trips.dropoff_location_id)
    locations = counts.index.union(counts.columns)
    return counts.reindex(index=locations, columns=locations, fill_value=0)


def _iter_deliveries(
    data_dir: str,
) -> Iterator[tuple[dict, list[str], list[dict] | None]]:
    """Yield (file, header, trips) for known feeds, oldest first; trips is ``None`` if unusable."""
    for file in run_sql(
        "FROM trip_files ORDER BY delivered_at, delivery_id", data_dir
    ).to_pylist():
        feed = _FEEDS.get(file["feed"])
        if feed is None:
            continue
        reader = csv.DictReader(io.StringIO(file["content"], newline=""))
        header, trips = reader.fieldnames or [], None
        if all(field.header_name in header for field in feed.fields):
            parsed_trips = (
                {
                    f.name: parse_csv_value(row[f.header_name], f.kind)
                    for f in feed.fields
                }
                for row in reader
            )
            trips = [trip for trip in parsed_trips if None not in trip.values()]
        yield file, header, trips
