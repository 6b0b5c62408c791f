"""Every job with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import os

import pytest

from storage_ledger.plans import jobs
from storage_ledger.plans.reference_sql import reference_jobs, reference_sql
from tests.comparison import assert_same_rows, run_job

# Folders checked: a small scale and the copy with nulls and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", reference_jobs())
def test_job_matches_reference_sql(spark, data_dir, folder, job):
    path = f"{data_dir}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables in TEST_DATA_DIR")
    result = run_job(job, spark, path)
    assert_same_rows(result, path, reference_sql(job))


@pytest.mark.parametrize("job", reference_jobs())
def test_results_do_not_depend_on_the_session_zone_or_ansi_mode(spark, data_dir, job):
    path = f"{data_dir}/sf0.001"
    zone = spark.conf.get("spark.sql.session.timeZone")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        result = run_job(job, spark, path)
        assert_same_rows(result, path, reference_sql(job))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
