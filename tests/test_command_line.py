"""The command-line runner."""

from __future__ import annotations

import pytest

from storage_ledger.__main__ import job_names, main


def test_every_job_is_offered():
    names = job_names()
    assert "daily_cost" in names and "scheduled_collection" in names
    assert len(names) == 44


def test_job_result_is_written_to_a_new_folder(spark, data_dir, scratch):
    output = f"{scratch}/out"
    main(["price_lookup", f"{data_dir}/sf0.001", output])
    assert spark.read.parquet(output).count() > 0
    with pytest.raises(Exception, match="already exists"):
        main(["price_lookup", f"{data_dir}/sf0.001", output])


def test_result_can_be_written_as_json(spark, data_dir, scratch):
    main(["latest_snapshot", f"{data_dir}/sf0.001", f"{scratch}/json", "--format", "json"])
    assert spark.read.json(f"{scratch}/json").count() > 0


def test_single_run_jobs_take_a_project_and_window_end(spark, data_dir, scratch):
    main(["metric_points_in_window", f"{data_dir}/sf0.001", f"{scratch}/points",
          "--project", "amber-otter-000000", "--as-of", "2025-03-10T10:00:00+00:00"])
    from storage_ledger.plans import jobs

    written = sorted(map(tuple, spark.read.parquet(f"{scratch}/points").collect()))
    direct = jobs.metric_points_in_window(
        spark, f"{data_dir}/sf0.001", project="amber-otter-000000",
        as_of="2025-03-10T10:00:00+00:00",
    )
    assert written and written == sorted(map(tuple, direct.collect()))
    with pytest.raises(SystemExit):
        main(["daily_cost", f"{data_dir}/sf0.001", "--project", "x"])
