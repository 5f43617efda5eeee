"""Table layouts (pruning, clustering), backfills, exports, copies and relational loads."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ridelake.plans import layout
from ridelake.sources.tables import read_trips, table_path


def test_date_filters_prune_partitions(spark, small_dir):
    layout.build_day_partitioned(spark, small_dir)
    table = spark.table(layout.PARTITIONED_TABLE)
    all_files = len(table.inputFiles())
    june = table.filter(layout.date_between("2020-06-01", "2020-06-30"))
    assert 0 < len(june.inputFiles()) < all_files
    counted = layout.vendor_trip_count(table, 2, "2020-06-01", "2020-12-31")
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_same_count_on_partitioned_and_clustered(spark, small_dir):
    partitioned = layout.build_day_partitioned(spark, small_dir)
    clustered = layout.build_day_clustered(spark, small_dir)
    a = layout.vendor_trip_count(partitioned).first().trips
    b = layout.vendor_trip_count(clustered).first().trips
    yellow = read_trips(spark, small_dir, "yellow")
    brute = yellow.filter((F.col("VendorID") == 2) & F.to_date("tpep_pickup_datetime").between("2020-06-01", "2020-12-31")).count()
    assert a == b == brute


def test_clustered_files_are_sorted_by_vendor(spark, small_dir):
    clustered = layout.build_day_clustered(spark, small_dir)
    per_file = (clustered.withColumn("f", F.input_file_name())
                .withColumn("pos", F.monotonically_increasing_id()))
    rows = per_file.select("f", "pos", "VendorID").collect()
    by_file: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: r.pos):
        by_file.setdefault(r.f, []).append(r.VendorID)
    for vendors in by_file.values():
        present = [v for v in vendors if v is not None]
        assert present == sorted(present)


def test_partition_stats_order(spark, small_dir):
    rows = layout.run_partition_stats(spark, small_dir).collect()
    keys = [(-r.total_rows, r.partition_id) for r in rows]
    assert keys == sorted(keys) and all(len(r.partition_id) == 8 for r in rows)


def test_external_table_reads_the_source_files(spark, small_dir):
    layout.run_external_trip_table(spark, small_dir).collect()
    files = spark.table(layout.EXTERNAL_TABLE).inputFiles()
    assert [os.path.basename(f) for f in files] == ["yellow_trips.parquet"]


def test_results_survive_reruns_of_their_jobs(spark, small_dir, odd_dir):
    from ridelake.plans import warehouse
    first = warehouse.run_fact_trips(spark, small_dir)
    expected = warehouse.fact_from_source(spark, small_dir).count()
    warehouse.run_fact_trips(spark, odd_dir)
    assert first.count() == expected
    stats = layout.run_day_partitioned_trips(spark, small_dir)
    layout.run_day_partitioned_trips(spark, odd_dir)
    assert sum(r.trips for r in stats.collect()) == read_trips(spark, small_dir, "yellow").count()


def test_sessions_share_a_warehouse_folder(spark, small_dir, odd_dir):
    from concurrent.futures import ThreadPoolExecutor

    from ridelake.plans import warehouse
    jobs = [(spark.newSession(), folder, f"shared_{i}") for i, folder in enumerate((small_dir, odd_dir))]
    for session, _, database in jobs:
        session.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    with ThreadPoolExecutor(2) as pool:
        counts = list(pool.map(lambda job: warehouse.run_fact_trips(*job).count(), jobs))
    assert counts == [warehouse.fact_from_source(spark, folder).count() for folder in (small_dir, odd_dir)]


def test_clustered_files_hold_few_vendors(spark, mid_dir):
    files = (layout.build_day_clustered(spark, mid_dir).groupBy(F.input_file_name())
             .agg(F.count_distinct("VendorID").alias("vendors")).collect())
    assert sum(r.vendors for r in files) < 1.5 * len(files)


def test_date_ranges_read_only_their_folders_of_the_current_copy(spark, small_dir, scratch_dir):
    source = os.path.join(scratch_dir, "raw")
    os.makedirs(source)
    shutil.copy(table_path(small_dir, "yellow_trips"), source)
    yellow = read_trips(spark, source, "yellow")
    june = yellow.where(F.to_date("tpep_pickup_datetime").between("2020-06-01", "2020-06-30"))
    vendors = layout.run_distinct_vendors_in_range(spark, source)
    days = june.select(F.to_date("tpep_pickup_datetime")).distinct().count()
    assert len(vendors.inputFiles()) > days
    vendors.collect()
    plan = vendors._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    copied = set(vendors.inputFiles())
    assert set(layout.run_vendor_trip_count(spark, source).inputFiles()) == copied

    yellow.where("VendorID = 2").limit(7).write.parquet(os.path.join(scratch_dir, "fewer"))
    os.rename(os.path.join(scratch_dir, "fewer"), table_path(source, "green_trips"))
    os.rename(table_path(source, "yellow_trips"), os.path.join(scratch_dir, "earlier"))
    os.rename(table_path(source, "green_trips"), table_path(source, "yellow_trips"))
    changed = layout.run_vendor_trip_count(spark, source, first="2000-01-01", last="2050-01-01")
    assert changed.first().trips == 7 and not set(changed.inputFiles()) & copied
