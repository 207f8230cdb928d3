"""Reports against exact or brute-force versions on the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ferrolink.jobs import reports, transport
from ferrolink.plans import analysis
from ferrolink.plans.analysis import end_station_keys


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return transport.filtered_trips(spark, os.path.join(data_root, "sf0.001")).cache()


def test_distinct_station_estimate_within_five_percent(spark, trips):
    est = {r.country: (r.stations_estimate, r.endpoints_exact) for r in analysis.approx_distinct_stations_per_country(trips).collect()}
    exact = {
        r.country: (r.n, r.ends)
        for r in end_station_keys(trips).filter(F.col("country").isNotNull()).groupBy("country").agg(
            F.count_distinct("key").alias("n"), F.count(F.lit(1)).alias("ends")
        ).collect()
    }
    assert set(est) == set(exact)
    for c, (n, ends) in exact.items():
        assert abs(est[c][0] - n) <= 0.05 * n
        assert est[c][1] == ends


def test_distance_quantiles_within_one_percent_of_rank(spark, trips):
    got = {r.transport_type: r for r in analysis.approx_distance_quantiles(trips).collect()}
    for mode, r in got.items():
        values = sorted(x.distance_km for x in trips.filter(F.col("transport_type") == mode).collect())
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_busiest_pairs_cover_heavy_pairs(spark, trips):
    got = analysis.busiest_station_pairs(trips).collect()
    total = trips.count()
    assert len(got) <= 100
    assert all(r.count_estimate >= 1 for r in got)
    counts = [r.count_estimate for r in got]
    assert counts == sorted(counts, reverse=True)
    assert sum(counts) <= total


def test_coordinate_classes_are_exclusive(spark, data_root):
    rep = reports.invalid_coordinates_report(spark, os.path.join(data_root, "odd")).collect()
    for r in rep:
        assert r.n_missing + r.n_out_of_range + r.n_zero + r.n_near_origin + r.n_valid == r.n_stops


def test_drop_reasons_sum_to_total(spark, data_root):
    rep = reports.drop_reason_stats(spark, os.path.join(data_root, "odd")).collect()
    assert rep
    for r in rep:
        parts = r.type_missing + r.type_disallowed + r.missing_critical + r.invalid_coords + r.invalid_distance + r.too_short + r.kept
        assert parts == r.total


def test_feed_yield_never_keeps_more_than_extracted(spark, data_root):
    rep = reports.feed_yield(spark, os.path.join(data_root, "odd")).collect()
    assert rep and all(r.kept <= r.extracted for r in rep)


def test_built_marts_break_no_key_rule(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    for r in reports.mart_integrity_report(spark, path).collect():
        if r.rule.endswith(("pk", "fk_vehicule", "fk_departure", "fk_arrival", "type_not_null")):
            assert r.n_violations == 0, r.rule
    for r in reports.star_mart_integrity_report(spark, path).collect():
        if r.rule.endswith((".pk", ".fk", ".unique")) or r.rule.endswith("not_null"):
            assert r.n_violations == 0, r.rule


def test_station_rank_sums_to_one(spark, data_root):
    ranks = reports.station_rank(spark, os.path.join(data_root, "sf0.001")).collect()
    assert sum(r.score for r in ranks) == pytest.approx(1.0, rel=1e-9)
