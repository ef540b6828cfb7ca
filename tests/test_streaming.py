"""Streaming jobs over inputs split into several files, stopped and restarted."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from sightline.jobs import accounts, mobile
from sightline.streaming import jobs as streaming
from tests.conftest import rows_of


def split_into_files(spark, src: str, dest: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` folders of one file each, keeping the stored row order."""
    df = spark.read.parquet(src).withColumn("_row", F.monotonically_increasing_id())
    ordered = df.withColumn("_n", F.row_number().over(Window.orderBy("_row")) - 1)
    total = df.count()
    out = []
    for i in range(parts):
        lo, hi = total * i // parts, total * (i + 1) // parts
        path = f"{dest}/part{i:02d}"
        ordered.where((F.col("_n") >= lo) & (F.col("_n") < hi)).drop("_row", "_n").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def stage(paths: list[str], inbox: str, upto: int) -> None:
    """Make the first ``upto`` pieces visible in the stream folder, in order."""
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for f in sorted(os.listdir(path)):
            if f.endswith(".parquet"):
                target = f"{inbox}/{i:02d}-{f}"
                if not os.path.exists(target):
                    os.link(f"{path}/{f}", target)


def test_mobile_stream_rollup_survives_restart(spark, tiny, scratch):
    pieces = split_into_files(spark, f"{tiny}/mobile_core_pings.parquet", f"{scratch}/pieces", 4)
    inbox = f"{scratch}/inbox"
    stage(pieces, inbox, 2)
    paths = {"mobile_core_pings": inbox}
    out = f"{scratch}/out"
    streaming.mobile_stream_clients_daily(spark, tiny, out_dir=out, paths=paths, max_files_per_trigger=1)
    stage(pieces, inbox, 4)
    final = streaming.mobile_stream_clients_daily(spark, tiny, out_dir=out, paths=paths, max_files_per_trigger=1)
    assert rows_of(final).equals(rows_of(mobile.mobile_clients_daily(spark, tiny)))
    dedup = streaming.mobile_pings_stream_dedup(spark, tiny, out_dir=f"{scratch}/dedup", paths=paths, max_files_per_trigger=1)
    assert rows_of(dedup).equals(rows_of(mobile.mobile_ping_dedup(spark, tiny)))


def test_account_streams_deliver_each_entry_once(spark, tiny, scratch):
    paths = {}
    for log in ("account_auth_log", "account_content_log", "account_bounce_log"):
        pieces = split_into_files(spark, f"{tiny}/{log}.parquet", f"{scratch}/{log}-pieces", 3)
        stage(pieces, f"{scratch}/{log}", 3)
        paths[log] = f"{scratch}/{log}"
    entries = streaming.account_events_stream_dedup(spark, tiny, out_dir=f"{scratch}/d", paths=paths, max_files_per_trigger=1)
    assert entries.groupBy("log", "insertId").count().where("count > 1").count() == 0
    raw = accounts.account_all_events(spark, tiny)
    assert entries.count() == (
        spark.read.parquet(f"{tiny}/account_auth_log.parquet").select("insertId").distinct().count()
        + spark.read.parquet(f"{tiny}/account_content_log.parquet").select("insertId").distinct().count()
        + spark.read.parquet(f"{tiny}/account_bounce_log.parquet").select("insertId").distinct().count()
    )
    daily = streaming.account_events_stream_users_daily(spark, tiny, out_dir=f"{scratch}/u", paths=paths, max_files_per_trigger=1)
    assert rows_of(daily).equals(rows_of(accounts.account_users_daily(spark, tiny)))
    assert raw.count() >= entries.count()


def test_watermarked_rollup_only_finalizes_closed_days(spark, tiny, scratch):
    out = streaming.mobile_stream_watermarked_daily(spark, tiny, out_dir=f"{scratch}/w")
    exact = mobile.mobile_clients_daily(spark, tiny)
    closed = out.select("submission_date").distinct()
    assert rows_of(out).equals(rows_of(exact.join(closed, "submission_date", "left_semi")))
    newest = exact.agg(F.max("submission_date")).first()[0]
    assert out.where(F.col("submission_date") == F.lit(newest)).count() == 0


def test_account_streams_keep_entries_of_logs_read_at_different_paces(spark, tiny, scratch):
    """One log arrives whole while the others trickle in, one file per trigger; a restart adds nothing."""
    from sightline.jobs.accounts import account_users_daily
    from sightline.streaming.jobs import account_events_stream_users_daily, account_stream_live_dau

    slow = f"{scratch}/content"
    spark.read.parquet(f"{tiny}/account_content_log.parquet").repartitionByRange(4, "receiveTimestamp").write.parquet(slow)
    paths = {"account_content_log": slow}
    want = rows_of(account_users_daily(spark, tiny))
    for _ in range(2):
        got = account_events_stream_users_daily(spark, tiny, f"{scratch}/daily", paths, max_files_per_trigger=1)
        assert rows_of(got).equals(want)
    dau = account_stream_live_dau(spark, tiny, f"{scratch}/dau", paths, max_files_per_trigger=1)
    assert sum(row["dau"] for row in dau.collect()) == len(want)
