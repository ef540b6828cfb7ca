"""Declared schemas of the raw inputs and of the stored tables.

Inputs are read with these schemas, never inferred, so a changed file cannot
silently change a job's types.
"""

from __future__ import annotations

MOBILE_CORE_PINGS = (
    "submission_date_s3 date, client_id string, profile_date bigint, sessions bigint, durations bigint, "
    "flash_usage bigint, app_name string, os string, locale string, osversion string, device string, "
    "arch string, default_search string, distribution_id string, campaign string, campaign_id string, "
    "metadata_app_version string, default_browser boolean, show_tracker_stats_share boolean, "
    "bug_1501329_affected boolean, "
    "metadata struct<document_id:string,timestamp:bigint,geo_country:string,geo_city:string,"
    "app_build_id:string,normalized_channel:string>, "
    "experiments struct<key_value:array<struct<key:string,value:string>>>"
)

DESKTOP_CLIENTS_DAILY = (
    "submission_date_s3 date, client_id string, active_hours_sum double, "
    "attribution struct<source:string,medium:string,campaign:string,content:string>, "
    "country string, distribution_id string, scalar_parent_browser_engagement_total_uri_count_sum bigint, "
    "profile_key binary, client_id_bytes binary"
)

ACCOUNT_LOG = (
    "timestamp timestamp, receiveTimestamp timestamp, insertId string, "
    "jsonPayload struct<fields:struct<user_id:string,country:string,event_type:string>>"
)

ACCOUNT_BOUNCE_LOG = (
    "timestamp timestamp, receiveTimestamp timestamp, insertId string, "
    "jsonPayload struct<fields:struct<user_id:string,event_type:string>>"
)

ACCOUNT_EVENT_EXPORT = "user_id string, country string, event_type string, event_date date, event_time timestamp"

RAW_TABLES = {
    "mobile_core_pings": MOBILE_CORE_PINGS,
    "mobile_new_install_pings": MOBILE_CORE_PINGS,
    "desktop_clients_daily": DESKTOP_CLIENTS_DAILY,
    "account_auth_log": ACCOUNT_LOG,
    "account_content_log": ACCOUNT_LOG,
    "account_bounce_log": ACCOUNT_BOUNCE_LOG,
    "account_event_export": ACCOUNT_EVENT_EXPORT,
}

# Fields that must be present on every row of each raw table.
REQUIRED_FIELDS = {
    "mobile_core_pings": ("submission_date_s3", "metadata"),
    "desktop_clients_daily": (
        "submission_date_s3",
        "client_id",
        "active_hours_sum",
        "attribution",
        "attribution.source",
    ),
    "account_auth_log": ("timestamp", "insertId", "jsonPayload"),
    "account_content_log": ("timestamp", "insertId", "jsonPayload"),
    "account_bounce_log": ("timestamp", "insertId", "jsonPayload"),
    "account_event_export": ("event_date", "event_time"),
}

MOBILE_DAILY_PAYLOAD = (
    "client_id string, profile_date date, sessions bigint, durations bigint, flash_usage bigint, "
    "app_name string, os string, country string, city string, app_build_id string, "
    "normalized_channel string, locale string, osversion string, device string, arch string, "
    "default_search string, distribution_id string, campaign string, campaign_id string, "
    "default_browser boolean, show_tracker_stats_share boolean, metadata_app_version string, "
    "bug_1501329_affected boolean"
)
MOBILE_CLIENTS_DAILY = "submission_date date, generated_time timestamp_ntz, " + MOBILE_DAILY_PAYLOAD
MOBILE_LAST_SEEN = (
    "submission_date date, generated_time timestamp_ntz, date_last_seen date, "
    "date_last_seen_in_tier1_country date, " + MOBILE_DAILY_PAYLOAD
)
MOBILE_MAU_RAW = (
    "submission_date date, generated_time timestamp_ntz, mau bigint, wau bigint, dau bigint, "
    "id_bucket bigint, product string, normalized_channel string, campaign string, country string, "
    "distribution_id string"
)

DESKTOP_LAST_SEEN = (
    "submission_date date, client_id string, active_hours_sum double, "
    "attribution struct<source:string,medium:string,campaign:string,content:string>, "
    "country string, distribution_id string, scalar_parent_browser_engagement_total_uri_count_sum bigint, "
    "profile_key binary, client_id_bytes binary, days_since_seen bigint, days_since_visited_5_uri bigint"
)
DESKTOP_MAU_BY_DIMENSIONS = (
    "submission_date date, mau bigint, wau bigint, dau bigint, visited_5_uri_mau bigint, "
    "visited_5_uri_wau bigint, visited_5_uri_dau bigint, id_bucket bigint, source string, medium string, "
    "campaign string, content string, country string, distribution_id string"
)
DESKTOP_MAU_TOTAL = (
    "submission_date date, mau bigint, wau bigint, dau bigint, visited_5_uri_mau bigint, "
    "visited_5_uri_wau bigint, visited_5_uri_dau bigint"
)

ACCOUNT_USERS_DAILY = (
    "submission_date date, generated_time timestamp_ntz, user_id string, country string, "
    "seen_in_tier1_country boolean"
)
ACCOUNT_LAST_SEEN = (
    "submission_date date, generated_time timestamp_ntz, date_last_seen date, "
    "date_last_seen_in_tier1_country date, user_id string, country string"
)
ACCOUNT_MAU_RAW = (
    "submission_date date, generated_time timestamp_ntz, mau bigint, wau bigint, dau bigint, "
    "mau_tier1_inclusive bigint, id_bucket bigint, country string"
)
ACCOUNT_LOG_FLAT = (
    "log string, day date, timestamp timestamp, receiveTimestamp timestamp, insertId string, "
    "user_id string, country string, event_type string"
)


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL schema string."""
    names, depth, token = [], 0, ""
    for ch in ddl + ",":
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(token.strip().split(" ")[0])
            token = ""
        else:
            token += ch
    return names
