"""The command line runs a job and stores its result."""

from __future__ import annotations

from sightline.__main__ import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    assert {"mobile_mau_by_product", "desktop_last_seen_incremental", "account_events_stream_dedup"} <= set(jobs)


def test_cli_writes_result(spark, tiny, scratch):
    out = f"{scratch}/totals"
    assert main(["desktop_mau_total", "--data-dir", tiny, "--end", "2018-12-10", "--output", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.count() == 10 and "mau" in stored.columns


def test_cli_rejects_unknown_job(tiny):
    assert main(["no_such_job", "--data-dir", tiny]) == 2
