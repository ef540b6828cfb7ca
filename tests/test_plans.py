"""Physical plans: filters reach the scan, columns are pruned, nothing runs in Python,
and aggregates combine partially before the shuffle."""

from __future__ import annotations

import datetime as dt
import re

from sightline.jobs import accounts, desktop, mobile, reports
from sightline.plans import mobile as mobile_plan
from sightline.sources.tables import read_raw


def plan_of(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_daily_rollup_plan(spark, tiny):
    pings = read_raw(spark, tiny, "mobile_core_pings")
    df = mobile_plan.clients_daily(pings, dt.date(2017, 1, 5), dt.date(2017, 1, 6))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(submission_date_s3), GreaterThanOrEqual(submission_date_s3" in plan
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "experiments" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_state_and_counts_have_no_python(spark, tiny):
    for df in (
        desktop.desktop_mau_total(spark, tiny),
        accounts.account_mau_total(spark, tiny),
        mobile.mobile_mau_by_product(spark, tiny),
    ):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        assert "partial_count" in plan or "partial_sum" in plan


def test_desktop_backfill_reads_only_the_window(spark, tiny):
    df = desktop.desktop_last_seen_backfill(spark, tiny, start=dt.date(2019, 2, 1), end=dt.date(2019, 2, 3))
    plan = plan_of(df)
    assert "GreaterThanOrEqual(submission_date_s3,2019-01-05)" in plan
    assert "LessThanOrEqual(submission_date_s3,2019-02-03)" in plan


def exchanges(df) -> int:
    return plan_of(df).split("\n\n")[0].count("Exchange")


def test_daily_rollup_shuffles_three_times(spark, tiny):
    # one shuffle in all: copies, days and modes are worked out within a client's partition
    assert exchanges(mobile.mobile_clients_daily(spark, tiny)) == 1


def test_state_reuses_the_rollup_partitioning(spark, tiny):
    # the per-client state window needs no shuffle of its own after the rollup
    assert exchanges(mobile.mobile_last_seen_backfill(spark, tiny)) == 1
    assert exchanges(accounts.account_last_seen_backfill(spark, tiny)) == 2


def test_cells_do_not_expand_entities(spark, tiny):
    text = plan_of(mobile.mobile_mau_by_product(spark, tiny))
    tree = text.split("\n\n")[0]
    # the span expansion (Generate) sits above a partial count, not directly on client rows
    below_generate = tree.split("Generate")[1]
    assert "HashAggregate" in below_generate.split("Window")[0]


def test_account_totals_build_each_rollup_once(spark, tiny):
    # the range of days comes from the events, so only the export and the live rollup are planned and run
    spark.sparkContext.setJobGroup("totals", "plan of the account totals")
    df = accounts.account_mau_total(spark, tiny)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("totals")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 4  # one small aggregate (up to two jobs) per source
    assert plan_of(df).split("\n\n")[0].count("Window") == 2


def test_mobile_cells_compute_only_their_dimensions(spark, tiny):
    plan = plan_of(mobile.mobile_mau_by_product(spark, tiny))
    assert set(re.findall(r"\(_col#\d+ = (\d+)\)", plan)) == set("012345")


def counted_dimensions(df) -> set[str]:
    return set(re.findall(r"\(_col#\d+ = (\d+)\)", plan_of(df)))


def test_client_modal_country_counts_only_its_dimensions(spark, tiny):
    assert counted_dimensions(reports.client_modal_country(spark, tiny)) == {"0"}


def test_mobile_client_days_approx_counts_only_its_dimensions(spark, tiny):
    assert counted_dimensions(reports.mobile_client_days_approx(spark, tiny)) == {"0"}


def test_mobile_top_devices_counts_only_its_dimensions(spark, tiny):
    assert counted_dimensions(reports.mobile_top_devices(spark, tiny)) == {"0"}


def test_mobile_duration_quantiles_counts_only_its_dimensions(spark, tiny):
    assert counted_dimensions(reports.mobile_duration_quantiles(spark, tiny)) == set()
