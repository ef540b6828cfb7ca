"""Erased tables equal those of a job that never saw the clients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sightline.jobs import stateful
from sightline.jobs.erasure import erase_desktop_clients
from sightline.sources import schemas
from sightline.sources.tables import COMPLETE, QUARANTINED, read_checked, read_days, read_raw
from tests.conftest import rows_of


def tables(spark, folder):
    stored = {
        name: rows_of(read_days(spark, f"{folder}/{name}", ddl, "submission_date"))
        for name, ddl in (
            ("desktop_last_seen", schemas.DESKTOP_LAST_SEEN), ("desktop_mau_by_dimensions", schemas.DESKTOP_MAU_BY_DIMENSIONS),
            ("desktop_mau_total", schemas.DESKTOP_MAU_TOTAL),
        )
    }
    for kind in (COMPLETE, QUARANTINED):
        stored[kind] = rows_of(read_checked(spark, f"{folder}/desktop_clients_daily", schemas.DESKTOP_CLIENTS_DAILY, kind))
    return stored


def test_erasure_equals_a_job_without_the_clients(spark, tiny, scratch):
    days = F.col("submission_date_s3").between(dt.date(2018, 12, 1), dt.date(2018, 12, 20))
    daily = read_raw(spark, tiny, "desktop_clients_daily").where(days)
    asked = F.md5("client_id").startswith("0")  # stands in for requests, for the test
    daily.write.parquet(f"{scratch}/in/desktop_clients_daily.parquet")
    daily.where(~asked).write.parquet(f"{scratch}/without/desktop_clients_daily.parquet")
    stateful.desktop_daily_to_totals(spark, f"{scratch}/in", out_dir=f"{scratch}/out")
    stateful.desktop_daily_to_totals(spark, f"{scratch}/without", out_dir=f"{scratch}/want")
    want = tables(spark, f"{scratch}/want")
    for _ in range(2):  # the second time changes nothing
        erase_desktop_clients(spark, f"{scratch}/out", daily.where(asked))
        got = tables(spark, f"{scratch}/out")
        assert all(got[name].equals(want[name]) for name in want), [name for name in want if not got[name].equals(want[name])]
