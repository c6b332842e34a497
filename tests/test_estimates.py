"""Sketch-based estimates against exact answers computed by DuckDB on the shared tables."""

import math
import os

import pytest

from compare import duckdb_rows
from driftload.plans import estimates
from driftload.plans.equivalent_sql import LANDED_RECORDS, SESSION_SURVIVORS


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def nearest_rank(sorted_values, q):
    n = len(sorted_values)
    return sorted_values[min(n, max(1, math.ceil(q * n))) - 1]


def within_ranks(value, values, q):
    values = sorted(values)
    return nearest_rank(values, q - 0.01) <= value <= nearest_rank(values, q + 0.01)


def test_distinct_records_within_five_percent(spark, sf):
    exact = dict(
        ((f, d), n)
        for f, d, n in duckdb_rows(
            LANDED_RECORDS + SESSION_SURVIVORS + "SELECT feed_name, CAST(t AS DATE), count(DISTINCT dedup_key) FROM copies GROUP BY 1, 2", sf
        )
    )
    got = {(r.feed_name, r.day): r.distinct_estimate for r in estimates.approx_distinct_records(spark, sf).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_column_distinct_within_five_percent(spark, sf):
    exact = dict(
        ((f, k), n)
        for f, k, n in duckdb_rows(
            LANDED_RECORDS + "SELECT feed_name, p.k, count(DISTINCT p.v) FROM (SELECT feed_name, unnest(record) AS p FROM keyed WHERE record IS NOT NULL) GROUP BY 1, 2",
            sf,
        )
    )
    got = {(r.feed_name, r.header_name): r.distinct_estimate for r in estimates.column_distinct_approx(spark, sf).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_lag_percentiles_within_rank_bounds(spark, sf):
    delays = {}
    for f, d in duckdb_rows(
        LANDED_RECORDS + "SELECT feed_name, (epoch_us(discovered_at) - epoch_us(created_at)) / 1e6 FROM objects WHERE discovered_at IS NOT NULL", sf
    ):
        delays.setdefault(f, []).append(d)
    rows = estimates.lag_percentiles_approx(spark, sf).collect()
    assert {r.feed_name for r in rows} == set(delays)
    for r in rows:
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_ranks(v, delays[r.feed_name], q)


def test_line_length_quantiles_within_rank_bounds(spark, sf):
    lengths = {}
    for f, n in duckdb_rows(LANDED_RECORDS + "SELECT feed_name, octet_length(raw) FROM line_parts", sf):
        lengths.setdefault(f, []).append(n)
    for r in estimates.line_length_quantiles(spark, sf).collect():
        assert within_ranks(r.p50_bytes, lengths[r.feed_name], 0.5)
        assert within_ranks(r.p99_bytes, lengths[r.feed_name], 0.99)


def test_heavy_hitters_meet_the_thresholds(spark, sf):
    counts = {}
    for f, k, n in duckdb_rows(LANDED_RECORDS + "SELECT feed_name, dedup_key, count(*) FROM keyed WHERE record IS NOT NULL GROUP BY 1, 2", sf):
        counts[(f, k)] = n
    totals = {}
    for (f, _), n in counts.items():
        totals[f] = totals.get(f, 0) + n
    got = {(r.feed_name, r.dedup_key): r.est_copies for r in estimates.heavy_hitter_records_approx(spark, sf).collect()}
    for (f, k), n in counts.items():
        if n >= 0.0005 * totals[f]:
            assert (f, k) in got
        if n < 0.00025 * totals[f]:
            assert (f, k) not in got
    for (f, k), est in got.items():
        assert abs(est - counts[(f, k)]) <= 0.00025 * totals[f]
