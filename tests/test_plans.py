"""Plan shapes that matter at scale."""

from __future__ import annotations

import os

from ridelake.operators import quality
from ridelake.plans import audits, reports, warehouse
from ridelake.sources.tables import read_raw, read_trips, read_zones
from ridelake.streaming import rides


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_key_before_the_shuffle(spark, small_dir):
    staged = warehouse.stage_trips(read_trips(spark, small_dir, "green"), "green")
    plan = staged._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_sql_expressible_jobs_run_without_python(spark, small_dir):
    for df in (warehouse.run_monthly_zone_revenue(spark, small_dir),
               reports.run_fhv_base_id_tag(spark, small_dir),
               audits.run_fare_consistency_audit(spark, small_dir),
               reports.run_rolling_7day_zone_trips(spark, small_dir)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_all_checks_of_a_model_share_one_scan(spark, small_dir):
    green, yellow = warehouse.publish_staging(spark, small_dir)
    checks = [c for c in audits.staging_checks(read_zones(spark, small_dir)) if c.model == "stg_green_trips"]
    failing = quality.failing_values(green, checks)
    plan = failing._jdf.queryExecution().sparkPlan().toString()
    assert len(checks) == 5 and plan.count("FileScan") == 3  # the model, and the zones for two columns
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 2


def test_ride_values_are_parsed_at_most_twice(spark, small_dir):
    valid = rides.valid_rides(read_raw(spark, small_dir, "ride_messages"))
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") <= 2


def test_reduced_reports_are_written_in_the_requested_files(spark, small_dir, scratch_dir):
    dest = os.path.join(scratch_dir, "monthly")
    reports.run_monthly_location_revenue(spark, small_dir, destination=dest)
    assert len([f for f in os.listdir(dest) if f.endswith(".parquet")]) <= 2
    from ridelake.operators.sinks import write_parquet
    merged = os.path.join(scratch_dir, "merged")
    write_parquet(read_trips(spark, small_dir, "fhv"), merged, num_files=1, shuffle=False)
    assert len([f for f in os.listdir(merged) if f.endswith(".parquet")]) == 1
