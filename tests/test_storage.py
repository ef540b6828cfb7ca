"""Day-partitioned storage: repeatable writes, emptied days, resume and missing state."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sightline.jobs import desktop, loads, stateful
from sightline.jobs.runner import MissingStateError, run_days
from sightline.sources import schemas
from sightline.sources.tables import QUARANTINED, read_checked, read_days, stored_days, write_checked, write_day, write_days
from tests.conftest import rows_of

DDL = "submission_date date, k string, v long"


def test_write_days_replaces_only_its_days_and_empties_vanished(spark, scratch):
    root = f"{scratch}/t"
    d1, d2, d3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    first = spark.createDataFrame([(d1, "a", 1), (d2, "b", 2), (d3, "c", 3)], DDL)
    write_days(first, root, "submission_date", [d1, d2, d3])
    again = spark.createDataFrame([(d2, "b", 20)], DDL)
    write_days(again, root, "submission_date", [d2, d3])
    got = sorted(tuple(r) for r in read_days(spark, root, DDL, "submission_date").collect())
    assert got == [(d1, "a", 1), (d2, "b", 20)]


def test_write_day_is_repeatable_and_empty_table_reads_back(spark, scratch):
    root = f"{scratch}/t"
    d = dt.date(2020, 1, 1)
    rows = spark.createDataFrame([(d, "a", 1)], DDL)
    write_day(rows, root, "submission_date", d)
    write_day(rows, root, "submission_date", d)
    assert read_days(spark, root, DDL, "submission_date").count() == 1
    write_day(spark.createDataFrame([], DDL), root, "submission_date", d)
    empty = read_days(spark, root, DDL, "submission_date")
    assert empty.count() == 0 and empty.columns == ["submission_date", "k", "v"]


def test_missing_previous_state_fails(spark, scratch):
    with pytest.raises(MissingStateError):
        run_days(spark, f"{scratch}/s", DDL, dt.date(2020, 1, 2), dt.date(2020, 1, 3), step=lambda d, prev: prev)


def test_days_are_prepared_once_and_only_if_missing(spark, scratch):
    days = [dt.date(2020, 1, d) for d in (1, 2, 3)]
    seed = spark.createDataFrame([(days[0], "a", 1)], DDL)
    prepared = []
    for end in (days[0], days[2], days[2]):
        run_days(spark, f"{scratch}/s", DDL, days[0], end, step=lambda d, prev: prev, first=lambda d: seed, prepare=prepared.append)
    assert prepared == [days[:1], days[1:]]


def test_incremental_resumes_after_a_stop(spark, tiny, scratch):
    end = dt.date(2018, 12, 20)
    mid = dt.date(2018, 12, 9)
    stateful.desktop_last_seen_incremental(spark, tiny, end=mid, out_dir=scratch)
    root = f"{scratch}/desktop_last_seen"
    assert max(stored_days(spark, root, "submission_date")) == mid
    resumed = stateful.desktop_last_seen_incremental(spark, tiny, end=end, out_dir=scratch)
    one_pass = desktop.desktop_last_seen_backfill(spark, tiny, end=end)
    assert rows_of(resumed).equals(rows_of(one_pass))
    rerun = stateful.desktop_last_seen_incremental(spark, tiny, start=mid, end=mid, out_dir=scratch, rerun=True)
    assert rows_of(rerun).equals(rows_of(one_pass.where(F.col("submission_date") == F.lit(mid))))


def test_account_incremental_equals_backfill(spark, tiny, scratch):
    from sightline.jobs import accounts

    end = dt.date(2019, 3, 12)
    inc = stateful.account_last_seen_incremental(spark, tiny, end=end, out_dir=scratch)
    full = accounts.account_last_seen_backfill(spark, tiny, end=end)
    assert rows_of(inc).equals(rows_of(full))


def test_mobile_incremental_equals_backfill(spark, tiny, scratch):
    from sightline.jobs import mobile

    end = dt.date(2017, 1, 10)
    inc = stateful.mobile_last_seen_incremental(spark, tiny, end=end, out_dir=scratch)
    full = mobile.mobile_last_seen_backfill(spark, tiny, end=end)
    assert rows_of(inc).equals(rows_of(full))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_load_quarantines_rows_missing_required_fields(spark, request, which, scratch):
    data = request.getfixturevalue(which)
    loaded = loads.desktop_daily_load(spark, data, out_dir=scratch)
    raw = spark.read.parquet(f"{data}/desktop_clients_daily.parquet")
    ddl = schemas.DESKTOP_CLIENTS_DAILY + ", missing_fields array<string>"
    quarantine = read_checked(spark, f"{scratch}/desktop_clients_daily", ddl, QUARANTINED)
    assert loaded.count() + quarantine.count() == raw.count()
    assert loaded.where(F.col("attribution.source").isNull() | F.col("client_id").isNull()).count() == 0
    assert quarantine.where("missing_fields is null or size(missing_fields) = 0").count() == 0
    assert loaded.columns == schemas.column_names(schemas.DESKTOP_CLIENTS_DAILY)


def test_whole_job_rerun_leaves_tables_unchanged(spark, tiny, scratch):
    first = rows_of(stateful.desktop_daily_to_totals(spark, tiny, out_dir=scratch))
    state_before = rows_of(read_days(spark, f"{scratch}/desktop_last_seen", schemas.DESKTOP_LAST_SEEN, "submission_date"))
    second = rows_of(stateful.desktop_daily_to_totals(spark, tiny, out_dir=scratch))
    state_after = rows_of(read_days(spark, f"{scratch}/desktop_last_seen", schemas.DESKTOP_LAST_SEEN, "submission_date"))
    assert first.equals(second) and state_before.equals(state_after)


def test_day_by_day_continues_after_a_bulk_backfill(spark, tiny, scratch):
    from sightline.jobs import accounts

    mid, end = dt.date(2019, 3, 10), dt.date(2019, 3, 16)
    root = f"{scratch}/account_last_seen"
    write_days(accounts.account_last_seen_backfill(spark, tiny, end=mid), root, "submission_date", [mid])
    assert mid in stored_days(spark, root, "submission_date", committed_only=True)
    cont = stateful.account_last_seen_incremental(spark, tiny, start=mid + dt.timedelta(days=1), end=end, out_dir=scratch)
    full = accounts.account_last_seen_backfill(spark, tiny, end=end).where(F.col("submission_date") > F.lit(mid))
    assert rows_of(cont).equals(rows_of(full))


def test_chunked_backfill_needs_the_state_before_it(spark, tiny, scratch):
    with pytest.raises(MissingStateError):
        stateful.mobile_last_seen_chunked_backfill(spark, tiny, start=dt.date(2017, 1, 10), out_dir=scratch)


def test_account_jobs_on_a_later_start(spark, tiny, scratch):
    """Without the earlier state, day-by-day runs fail; the whole job looks back for it."""
    from sightline.jobs import accounts, stateful

    day = dt.date(2019, 4, 10)
    with pytest.raises(MissingStateError):
        stateful.account_last_seen_incremental(spark, tiny, day, day, f"{scratch}/a")
    with pytest.raises(MissingStateError):
        stateful.account_last_seen_chunked_backfill(spark, tiny, day, day, out_dir=f"{scratch}/b")
    got = stateful.account_logs_to_totals(spark, tiny, day, day, out_dir=f"{scratch}/c")
    want = accounts.account_mau_total(spark, tiny)
    by_day = {row["submission_date"]: row["mau"] for row in want.collect()}
    found = {row["submission_date"]: row["mau"] for row in got.collect()}
    assert found[day] == by_day[day]


def test_reloading_a_day_replaces_rows_and_quarantine(spark, tiny, scratch):
    """One day is loaded good, then with every row made bad for the test, then good again."""
    day = spark.read.parquet(f"{tiny}/desktop_clients_daily.parquet").where("submission_date_s3 = '2019-01-10'")
    good = day.where("attribution is not null and attribution.source is not null")
    bad = good.withColumn("client_id", F.lit(None).cast("string"))
    n = good.count()
    for step, rows, want in (("a", good, (n, 0)), ("b", bad, (0, n)), ("c", good, (n, 0))):
        rows.write.parquet(f"{scratch}/{step}/desktop_clients_daily.parquet")
        kept = loads.load_desktop(spark, f"{scratch}/{step}", f"{scratch}/out").count()
        lost = read_checked(spark, f"{scratch}/out/desktop_clients_daily", "client_id string", QUARANTINED).count()
        assert (kept, lost) == want


def test_a_load_reads_its_input_once(spark, tiny, scratch):
    """Rows to keep and rows to quarantine are written by one Spark job."""
    name = "desktop_clients_daily"
    spark.sparkContext.setJobGroup("one-load", "load of the desktop table")
    write_checked(loads.read_input(spark, tiny, name), schemas.REQUIRED_FIELDS[name], f"{scratch}/t", "submission_date_s3")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("one-load")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1


def test_export_load_keeps_copies_and_quarantines_rows_without_a_time(spark, scratch):
    """Rows made up for the test: a copy, nulls where they are allowed, and missing days and times."""
    day, time = dt.date(2019, 2, 1), dt.datetime(2019, 2, 3, 4)
    rows = [("a", "France", "login", day, time)] * 2 + [(None, None, None, day, time)]
    bad = [("b", None, "login", None, time), ("c", None, "login", day, None), ("d", None, None, None, None)]
    spark.createDataFrame(rows + bad, schemas.ACCOUNT_EVENT_EXPORT).write.parquet(f"{scratch}/in/account_event_export.parquet")
    loaded = loads.account_export_load(spark, f"{scratch}/in", out_dir=f"{scratch}/out")
    assert sorted(map(repr, map(tuple, loaded.collect()))) == sorted(map(repr, rows))
    root = f"{scratch}/out/account_event_export"
    held = read_checked(spark, root, "user_id string, missing_fields array<string>", QUARANTINED).collect()
    assert {r["user_id"]: r["missing_fields"] for r in held} == {
        "b": ["event_date"], "c": ["event_time"], "d": ["event_date", "event_time"]
    }


def test_steps_continue_from_tables_that_other_jobs_stored(spark, tiny, scratch):
    """The state of the day before is replaced by one client made up for the test: a step that reads it must carry that client."""
    from sightline.jobs import store

    day, before = dt.date(2019, 1, 20), dt.date(2019, 1, 19)
    for step, backfill, table, ddl, who in (
        (stateful.desktop_last_seen_step, store.desktop_last_seen_backfill, "desktop_last_seen", schemas.DESKTOP_LAST_SEEN, "client_id"),
        (stateful.account_last_seen_step, store.account_last_seen_backfill, "account_last_seen", schemas.ACCOUNT_LAST_SEEN, "user_id"),
    ):
        day, before = (day, before) if who == "client_id" else (dt.date(2019, 3, 20), dt.date(2019, 3, 19))
        want = backfill(spark, tiny, day, day, out_dir=f"{scratch}/whole")
        backfill(spark, tiny, before, before, out_dir=scratch)
        assert rows_of(step(spark, tiny, day, out_dir=scratch)).equals(rows_of(want))
        state = read_days(spark, f"{scratch}/{table}", ddl, "submission_date", before, before)
        write_day(state.limit(1).withColumn(who, F.lit("only-stored")), f"{scratch}/mark", "submission_date", before)
        write_day(read_days(spark, f"{scratch}/mark", ddl, "submission_date", before, before), f"{scratch}/{table}", "submission_date", before)
        assert step(spark, tiny, day, out_dir=scratch).where(F.col(who) == "only-stored").count() == 1


def test_stored_plus_live_reads_stored_days(spark, tiny, scratch):
    newest = dt.date(2017, 2, 5)
    whole = rows_of(stateful.stored_plus_live_totals(spark, tiny, newest, out_dir=scratch))
    root = f"{scratch}/mobile_mau_raw"
    write_day(spark.createDataFrame([], schemas.MOBILE_MAU_RAW), root, "submission_date", dt.date(2017, 2, 1))
    again = rows_of(stateful.stored_plus_live_totals(spark, tiny, newest, out_dir=scratch))
    assert again.equals(whole[whole["submission_date"] != "2017-02-01"].reset_index(drop=True))
