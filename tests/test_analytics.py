"""Sketch error bounds, PageRank against a dense solve, data checks and plan shapes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ridelake.operators import graph
from ridelake.operators.joins import dimension, fits_broadcast
from ridelake.plans import approximate, audits, network, warehouse
from ridelake.sources.tables import file_month, read_trips, read_zones
from tests.test_warehouse import frames


def test_fare_quantiles_within_rank_error(spark, mid_dir):
    got = {(r.service_type, r.file_month): r for r in approximate.run_approx_fare_quantiles(spark, mid_dir).collect()}
    for service in ("yellow", "green"):
        raw = read_trips(spark, mid_dir, service).select(file_month().alias("m"), "fare_amount")
        by_month: dict[str, list[float]] = {}
        for r in raw.collect():
            if r.fare_amount is not None:
                by_month.setdefault(r.m, []).append(r.fare_amount)
        for month, fares in by_month.items():
            fares.sort()
            n = len(fares)
            row = got[(service, month)]
            assert row.fares == n
            for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
                ranks = [i + 1 for i, f in enumerate(fares) if f == value]
                assert ranks and any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_distinct_bases_within_five_percent(spark, mid_dir):
    fhv = read_trips(spark, mid_dir, "fhv")
    exact = {r.d: r.n for r in fhv.groupBy(F.to_date("pickup_datetime").alias("d"))
             .agg(F.countDistinct("dispatching_base_num").alias("n")).collect()}
    for r in approximate.run_approx_daily_distinct_bases(spark, mid_dir).collect():
        assert abs(r.distinct_bases - exact[r.pickup_date]) <= 0.05 * exact[r.pickup_date]


def test_top_routes_are_the_busiest(spark, mid_dir):
    yellow = read_trips(spark, mid_dir, "yellow")
    exact = {(r.PULocationID, r.DOLocationID): r["count"]
             for r in yellow.groupBy("PULocationID", "DOLocationID").count().collect()}
    top = approximate.run_approx_top_routes(spark, mid_dir).collect()
    assert len(top) == 20
    c20 = sorted(exact.values(), reverse=True)[19]
    assert all(r.estimated_trips == exact[(r.PULocationID, r.DOLocationID)] for r in top)
    assert all(r.estimated_trips >= c20 for r in top)


def _dense_pagerank(ids, edges, d=0.85, steps=2000):
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for s, t, weight in edges:
        if s in ix and t in ix:
            w[ix[s], ix[t]] += weight
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(steps):
        r = (1 - d) / n + d * (r @ p + r[out == 0].sum() / n)
    return {v: r[ix[v]] for v in ids}


def test_pagerank_matches_dense_iteration(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "id long")
    edge_rows = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (3, 3, 1.0), (4, 1, 5.0), (5, 4, 1.0), (1, 4, 1.0)]
    edges = spark.createDataFrame(edge_rows, "src long, dst long, weight double")
    got = {r.id: r.rank for r in graph.pagerank(nodes, edges).collect()}
    want = _dense_pagerank(list(range(1, 8)), edge_rows)
    assert abs(sum(got.values()) - 1) < 1e-12 and min(got.values()) > 0
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_pagerank_ignores_edges_to_unknown_nodes(spark):
    nodes = spark.createDataFrame([(1,), (2,)], "id long")
    edges = spark.createDataFrame([(1, 2, 1.0), (1, 9, 3.0), (2, 1, 1.0), (9, 2, 5.0)], "src long, dst long, weight double")
    assert all(abs(r.rank - 0.5) < 1e-12 for r in graph.pagerank(nodes, edges).collect())


def test_zone_flow_rank_on_odd_rows(spark, odd_dir):
    got = {r.locationid: r.rank for r in network.run_zone_flow_rank(spark, odd_dir).collect()}
    ids = [r.LocationID for r in read_zones(spark, odd_dir).collect()]
    edges = [tuple(r) for r in network.trip_flow_edges(warehouse.fact_from_source(spark, odd_dir)).collect()]
    want = _dense_pagerank(ids, edges)
    assert set(got) == set(ids)
    assert all(abs(got[k] - want[k]) < 1e-10 for k in want)


def test_declared_checks_on_hand_rows(spark):
    green, yellow, zones = frames(spark)
    g, y = warehouse.stage_trips(green, "green"), warehouse.stage_trips(yellow, "yellow")
    mart = warehouse.monthly_zone_revenue(warehouse.fact_trips(g, y, zones))
    report = audits.staging_quality_report(spark, g, y, mart, zones, failures_table="hand_checks").collect()
    assert len(report) == 11
    failing = {(r.model, r.column_name, r.check): (r.failures, r.status) for r in report if r.status != "pass"}
    assert failing == {("stg_green_trips", "payment_type", "accepted_values"): (1, "warn"),
                       ("stg_green_trips", "dropoff_locationid", "relationships"): (1, "error")}
    kept = spark.table("hand_checks").collect()
    assert {(r.check, r.failing_value) for r in kept} == {("accepted_values", "0"), ("relationships", "999")}


def test_fact_plan_broadcasts_zones_and_aggregates_partially(spark, small_dir):
    mart = warehouse.monthly_zone_revenue(warehouse.fact_from_source(spark, small_dir))
    mart.collect()
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2
    assert "partial_sum" in plan
    assert "SortMergeJoin" not in plan


def test_broadcast_check_uses_file_size(spark, small_dir):
    zones = read_zones(spark, small_dir)
    assert fits_broadcast(zones)
    assert not fits_broadcast(zones, max_bytes=10)
    assert dimension(zones, max_bytes=10) is zones
    in_memory = spark.range(100)
    assert fits_broadcast(in_memory, max_rows=100) and not fits_broadcast(in_memory, max_rows=99)


def test_raw_scans_prune_columns_and_push_filters(spark, small_dir):
    from ridelake.plans import reports
    df = reports.run_trips_on_day(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp>" in plan


def test_partition_counts_add_up(spark, mid_dir):
    from ridelake.plans import reports
    rows = reports.run_partition_row_counts(spark, mid_dir).collect()
    assert sum(r.rows for r in rows) == read_trips(spark, mid_dir, "green").count()
    assert len({r.partition_id for r in rows}) == len(rows)


def test_common_columns_keep_left_order(spark):
    from ridelake.plans import reports
    a = spark.createDataFrame([], "x int, y int, Z int, w int")
    b = spark.createDataFrame([], "w int, z int, x int")
    assert reports.common_columns(a, b) == ["x", "w"]


def test_exact_median_narrowing_matches_numpy(spark):
    from ridelake.operators.quantiles import exact_median
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(10, 3, 4001), np.full(500, 10.0), rng.exponential(50, 999)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    assert exact_median(df, "x", accuracy=100) == float(np.median(values))
    even = df.filter("x IS NULL OR x <> 10.0")
    kept = np.array([r.x for r in even.collect() if r.x is not None])
    assert exact_median(even, "x", accuracy=100) == float(np.median(kept))
    ties = spark.createDataFrame([(1.0,)] * 300 + [(2.0,)] * 300, "x double")
    assert exact_median(ties, "x", accuracy=100) == 1.5


def test_group_medians_match_numpy(spark):
    from ridelake.operators.quantiles import group_medians
    rng = np.random.default_rng(4)
    groups = {"a": rng.normal(0, 1, 3000), "b": np.array([2.0, 1.0]), "c": np.repeat([1.0, 5.0], 50), None: np.array([7.0])}
    df = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values] + [("a", None), ("d", None)],
                               "k string, x double")
    got = {r.k: (r.n, r.median) for r in group_medians(df, ["k"], "x").collect()}
    assert got == {k: (len(v), float(np.median(v))) for k, v in groups.items()}
