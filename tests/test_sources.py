"""Typed reading of every supported format, required-field checks, and SQL views."""

from __future__ import annotations

import datetime as dt

import pytest

from sightline.jobs.views import register_views
from sightline.sources.tables import COMPLETE, QUARANTINED, read_checked, read_days, read_typed, stored_days, write_checked, write_days

def split(df, required, root):
    """Complete and quarantined rows, as stored and read back."""
    write_checked(df, required, root, "day")
    ddl = "day date, id string, n bigint, missing_fields array<string>"
    return (read_checked(df.sparkSession, root, ddl, kind) for kind in (COMPLETE, QUARANTINED))


DDL = "day date, id string, n bigint, attrs struct<source:string>"


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_read_typed_formats_and_required_fields(spark, scratch, fmt):
    rows = [(dt.date(2019, 1, 1), "a", 1, ("x",)), (dt.date(2019, 1, 1), None, 2, ("y",)), (None, "c", None, None)]
    spark.createDataFrame(rows, DDL).write.format(fmt).save(f"{scratch}/{fmt}")
    df = read_typed(spark, f"{scratch}/{fmt}", DDL, fmt)
    good, bad = split(df, ["day", "id", "attrs.source"], f"{scratch}/checked")
    assert good.count() == 1
    missing = sorted(tuple(r.missing_fields) for r in bad.collect())
    assert missing == [("day", "attrs.source"), ("id",)]


def test_read_typed_csv(spark, scratch):
    # a hand-written CSV file made up for the test
    path = f"{scratch}/in.csv"
    with open(path, "w") as f:
        f.write("day,id,n\n2019-01-01,a,1\n,b,\n")
    df = read_typed(spark, path, "day date, id string, n bigint", "csv")
    good, bad = split(df, ["day"], f"{scratch}/checked")
    assert good.count() == 1 and bad.count() == 1


def test_register_views(spark, tiny):
    names = register_views(spark, tiny, prefix="t_")
    assert "t_mobile_core_pings" in names and "t_desktop_mau_total" in names
    total = spark.sql("SELECT sum(dau) FROM t_desktop_mau_total").first()[0]
    direct = spark.sql(
        "SELECT count(DISTINCT submission_date_s3 || client_id) FROM t_desktop_clients_daily"
    ).first()[0]
    assert total == direct


def test_load_from_json_lines(spark, tiny, scratch):
    from sightline.jobs import loads

    src = f"{scratch}/in"
    spark.read.parquet(f"{tiny}/desktop_clients_daily.parquet").write.json(f"{src}/desktop_clients_daily.json")
    from_json = loads.desktop_daily_load(spark, src, out_dir=f"{scratch}/a", fmt="json")
    from_parquet = loads.desktop_daily_load(spark, tiny, out_dir=f"{scratch}/b")
    assert from_json.count() == from_parquet.count()
    assert from_json.exceptAll(from_parquet).count() == 0


def test_rows_of_a_stored_table_are_written_back_by_day_without_a_shuffle(spark, scratch):
    days = [dt.date(2020, 1, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(i, days[i % 2]) for i in range(40)], "id int, day date")
    write_days(rows, f"{scratch}/one", "day", days)
    stored = read_days(spark, f"{scratch}/one", "id int, day date", "day")
    before = spark.sparkContext.statusTracker().getJobIdsForGroup("rewrite")
    spark.sparkContext.setJobGroup("rewrite", "write back")
    write_days(stored, f"{scratch}/two", "day", days, rebalance=False)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in set(tracker.getJobIdsForGroup("rewrite")) - set(before)]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs and all(len(job.stageIds) == 1 for job in jobs)
    again = read_days(spark, f"{scratch}/two", "id int, day date", "day")
    assert sorted(again.collect()) == sorted(stored.collect())
    assert stored_days(spark, f"{scratch}/two", "day") == set(days)
