"""Every exact job equals its reference SQL, on the smallest tables and the odd ones
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from sightline.jobs import accounts, accounts_sql, desktop, desktop_sql, loads, mobile, mobile_sql, reports, reports_sql
from sightline.jobs import stateful, store
from sightline.streaming import jobs as streaming
from tests.conftest import assert_matches_sql

CASES = [
    (accounts.account_all_events, accounts_sql.ALL_EVENTS_SQL),
    (accounts.account_users_daily, accounts_sql.USERS_DAILY_SQL),
    (accounts.export_users_daily, accounts_sql.EXPORT_USERS_DAILY_SQL),
    (accounts.account_last_seen_backfill, accounts_sql.LAST_SEEN_SQL),
    (accounts.export_last_seen_backfill, accounts_sql.EXPORT_LAST_SEEN_SQL),
    (accounts.account_state_spliced, accounts_sql.STATE_SPLICED_SQL),
    (accounts.account_mau_raw, accounts_sql.MAU_RAW_SQL),
    (accounts.account_mau_by_dimensions, accounts_sql.MAU_BY_DIMENSIONS_SQL),
    (accounts.account_mau_total, accounts_sql.MAU_TOTAL_SQL),
    (accounts.account_tier1_flags, accounts_sql.TIER1_FLAGS_SQL),
    (accounts.account_event_type_counts, accounts_sql.EVENT_TYPE_COUNTS_SQL),
    (accounts.account_log_arrival_lag, accounts_sql.ARRIVAL_LAG_SQL),
    (desktop.desktop_last_seen_seed, desktop_sql.SEED_SQL),
    (desktop.desktop_last_seen_backfill, desktop_sql.LAST_SEEN_SQL),
    (desktop.desktop_mau_by_dimensions, desktop_sql.MAU_BY_DIMENSIONS_SQL),
    (desktop.desktop_mau_total, desktop_sql.MAU_TOTAL_SQL),
    (desktop.desktop_profile_key_decode, desktop_sql.PROFILE_KEY_DECODE_SQL),
    (desktop.desktop_client_shards, desktop_sql.CLIENT_SHARDS_SQL),
    (desktop.desktop_sample_by_shard, desktop_sql.SAMPLE_BY_SHARD_SQL),
    (mobile.mobile_ping_dedup, mobile_sql.PING_DEDUP_SQL),
    (mobile.mobile_clients_daily, mobile_sql.CLIENTS_DAILY_SQL),
    (mobile.mobile_last_seen_seed, mobile_sql.LAST_SEEN_SEED_SQL),
    (mobile.mobile_last_seen_backfill, mobile_sql.LAST_SEEN_SQL),
    (mobile.mobile_mau_by_dimensions, mobile_sql.MAU_BY_DIMENSIONS_SQL),
    (mobile.mobile_mau_by_product, mobile_sql.MAU_BY_PRODUCT_SQL),
    (mobile.mobile_active_clients_on_day, mobile_sql.ACTIVE_CLIENTS_ON_DAY_SQL),
    (reports.mobile_top_devices, reports_sql.TOP_DEVICES_SQL),
    (reports.mobile_experiment_flatten, reports_sql.EXPERIMENT_FLATTEN_SQL),
    (reports.mobile_experiment_enrollment, reports_sql.EXPERIMENT_ENROLLMENT_SQL),
    (reports.mobile_ping_rejects, reports_sql.PING_REJECTS_SQL),
    (reports.client_modal_country, reports_sql.CLIENT_MODAL_COUNTRY_SQL),
    (reports.entity_id_buckets, reports_sql.ENTITY_ID_BUCKETS_SQL),
    (reports.mobile_mau_confidence_intervals, reports_sql.CONFIDENCE_INTERVALS_SQL),
    (reports.desktop_mau_confidence_intervals, reports_sql.DESKTOP_CONFIDENCE_INTERVALS_SQL),
    (reports.account_mau_confidence_intervals, reports_sql.ACCOUNT_CONFIDENCE_INTERVALS_SQL),
    (reports.all_products_mau_by_country, reports_sql.ALL_PRODUCTS_MAU_BY_COUNTRY_SQL),
    (reports.product_stickiness, reports_sql.PRODUCT_STICKINESS_SQL),
]

STORING_CASES = [
    (loads.account_export_load, accounts_sql.EXPORT_LOAD_SQL),
    (store.mobile_clients_daily, mobile_sql.CLIENTS_DAILY_SQL),
    (store.mobile_last_seen_backfill, mobile_sql.LAST_SEEN_SQL),
    (store.mobile_mau_raw, mobile_sql.MAU_BY_DIMENSIONS_SQL),
    (store.desktop_last_seen_backfill, desktop_sql.LAST_SEEN_SQL),
    (store.desktop_mau_by_dimensions, desktop_sql.MAU_BY_DIMENSIONS_SQL),
    (store.account_users_daily, accounts_sql.USERS_DAILY_SQL),
    (store.account_last_seen_backfill, accounts_sql.LAST_SEEN_SQL),
    (store.export_users_daily, accounts_sql.EXPORT_USERS_DAILY_SQL),
    (store.export_last_seen_backfill, accounts_sql.EXPORT_LAST_SEEN_SQL),
    (store.account_mau_raw, accounts_sql.MAU_RAW_SQL),
    (loads.account_logs_load, accounts_sql.LOGS_LOAD_SQL),
    (loads.desktop_daily_load, desktop_sql.DAILY_LOAD_SQL),
    (loads.mobile_pings_load, mobile_sql.PINGS_LOAD_SQL),
    (stateful.account_last_seen_seed, accounts_sql.LAST_SEEN_SEED_SQL),
    (stateful.account_last_seen_step, accounts_sql.LAST_SEEN_STEP_SQL),
    (stateful.export_last_seen_step, accounts_sql.EXPORT_LAST_SEEN_STEP_SQL),
    (stateful.desktop_last_seen_step, desktop_sql.LAST_SEEN_STEP_SQL),
    (stateful.mobile_last_seen_step, mobile_sql.LAST_SEEN_STEP_SQL),
    (stateful.mobile_last_seen_chunked_backfill, mobile_sql.LAST_SEEN_SQL),
    (stateful.desktop_last_seen_chunked_backfill, desktop_sql.LAST_SEEN_SQL),
    (stateful.account_last_seen_chunked_backfill, accounts_sql.LAST_SEEN_SQL),
    (stateful.desktop_daily_to_totals, desktop_sql.DAILY_TO_TOTALS_SQL),
    (stateful.mobile_pings_to_product_totals, mobile_sql.MAU_BY_PRODUCT_SQL),
    (stateful.account_logs_to_totals, accounts_sql.MAU_TOTAL_SQL),
    (stateful.stored_plus_live_totals, mobile_sql.MAU_BY_PRODUCT_SQL),
    (streaming.account_events_stream_dedup, accounts_sql.STREAM_DEDUP_SQL),
    (streaming.account_events_stream_users_daily, accounts_sql.USERS_DAILY_SQL),
    (streaming.account_stream_live_dau, accounts_sql.LIVE_DAU_SQL),
    (streaming.mobile_pings_stream_dedup, mobile_sql.PING_DEDUP_SQL),
    (streaming.mobile_stream_clients_daily, mobile_sql.CLIENTS_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_on_tiny_tables(spark, tiny, job, sql):
    assert_matches_sql(job(spark, tiny), tiny, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_on_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


@pytest.mark.parametrize("job,sql", STORING_CASES, ids=[c[0].__name__ for c in STORING_CASES])
def test_storing_job_on_tiny_tables(spark, tiny, job, sql):
    assert_matches_sql(job(spark, tiny), tiny, sql)
