"""Jobs that write: a rerun replaces the result, never doubles it."""

import os

import pytest

from cellscope.plans import concurrency, jobs
from oracle import normalized


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [jobs.concurrency_job, jobs.mobility_job, jobs.write_hourly_load, jobs.write_weighted_edges,
     jobs.write_region_sessions, jobs.distinct_sessions, jobs.ingest_log_set, jobs.hourly_load_merge],
    ids=lambda f: f.__name__,
)
def test_rerun_gives_the_same_rows(spark, folder, job):
    first = normalized(job(spark, folder).collect())
    second = normalized(job(spark, folder).collect())
    assert first == second and len(first) > 0


def test_merge_keeps_history_without_new_rows(spark, folder):
    merged = {(r.station_id, r.day, r.hour): r.user_slots for r in jobs.hourly_load_merge(spark, folder).collect()}
    new = {(r.station_id, r.day, r.hour): r.user_slots for r in concurrency.hourly_load(spark, folder).collect()}
    assert all(merged[k] == v for k, v in new.items())
    assert len(merged) > len(new)


def test_concurrency_job_text_format(spark, folder):
    from cellscope.sources import workspace

    jobs.concurrency_job(spark, folder)
    latest = workspace.latest_generation(spark, workspace.job_dir(spark, "concurrency_job", source=folder))
    line = spark.read.text(latest).first().value
    station, day, hour, total = line.split("\t")
    assert len(day) == 10 and len(hour) == 2 and int(total) > 0
