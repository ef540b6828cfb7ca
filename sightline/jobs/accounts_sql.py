"""Reference SQL (DuckDB dialect) stating what the account jobs return.

Written as trailing-window queries over the raw tables, independently of the
Spark plans; ``generated_time`` is left out.
"""

from __future__ import annotations

from sightline.constants import PASSIVE_EVENT_TYPES

_PASSIVE = ", ".join(f"'{t}'" for t in PASSIVE_EVENT_TYPES)
_TIER1_NAMES = "('United States', 'France', 'Germany', 'United Kingdom', 'Canada')"

_EVENTS = """all_events AS (
  SELECT 'auth' AS log, "timestamp" AS submission_timestamp, jsonPayload.fields.user_id AS user_id,
         jsonPayload.fields.country AS country, jsonPayload.fields.event_type AS event_type FROM account_auth_log
  UNION ALL
  SELECT 'bounce', "timestamp", jsonPayload.fields.user_id, CAST(NULL AS VARCHAR),
         jsonPayload.fields.event_type FROM account_bounce_log
  UNION ALL
  SELECT 'content', "timestamp", jsonPayload.fields.user_id, jsonPayload.fields.country,
         jsonPayload.fields.event_type FROM account_content_log)"""


def _daily(name: str, source: str, day: str, order: str) -> str:
    return f"""{name}_kept AS (
  SELECT {day} AS submission_date, user_id, country, {order} AS ord FROM {source}
  WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_type NOT IN ({_PASSIVE})),
{name}_modes AS (
  SELECT submission_date, user_id, country FROM (
    SELECT submission_date, user_id, country, count(*) AS n, min(ord) AS first_ord
    FROM {name}_kept WHERE country IS NOT NULL GROUP BY 1, 2, 3)
  QUALIFY row_number() OVER (PARTITION BY submission_date, user_id ORDER BY n DESC, first_ord, country) = 1),
{name} AS (
  SELECT k.submission_date, k.user_id, m.country,
    coalesce(bool_or(k.country IN {_TIER1_NAMES}), false) AS seen_in_tier1_country
  FROM {name}_kept k LEFT JOIN {name}_modes m USING (submission_date, user_id)
  GROUP BY k.submission_date, k.user_id, m.country)"""


def _state(name: str, daily: str) -> str:
    return f"""{name}_days AS (
  SELECT CAST(d AS DATE) AS submission_date
  FROM range((SELECT min(submission_date) FROM {daily}),
             (SELECT max(submission_date) FROM {daily}) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
{name} AS (
  SELECT d.submission_date,
    max(c.submission_date) OVER w AS date_last_seen,
    max(CASE WHEN c.seen_in_tier1_country THEN c.submission_date END) OVER w AS date_last_seen_in_tier1_country,
    c.user_id, c.country, c.submission_date AS seen_day
  FROM {name}_days d JOIN {daily} c
    ON c.submission_date > d.submission_date - 28 AND c.submission_date <= d.submission_date
  WINDOW w AS (PARTITION BY d.submission_date, c.user_id)
  QUALIFY c.submission_date = max(c.submission_date) OVER w)"""


_LIVE_DAY = "CAST(timezone('UTC', submission_timestamp) AS DATE)"
_LIVE = f"{_EVENTS},\n{_daily('users_daily', 'all_events', _LIVE_DAY, 'submission_timestamp')}"
_EXPORT = _daily("export_daily", "account_event_export", "event_date", "event_time")

# Conformed and stacked log events.
ALL_EVENTS_SQL = (
    f"WITH {_EVENTS}\nSELECT timezone('UTC', submission_timestamp) AS submission_timestamp, user_id, country, event_type "
    "FROM all_events"
)

# Account users daily of the live logs.
USERS_DAILY_SQL = f"WITH {_LIVE}\nSELECT * FROM users_daily"

# Users daily of the historical export.
EXPORT_USERS_DAILY_SQL = f"WITH {_EXPORT}\nSELECT * FROM export_daily"

# Live account last-seen state of every day.
LAST_SEEN_SQL = f"WITH {_LIVE},\n{_state('live_state', 'users_daily')}\nSELECT * EXCLUDE (seen_day) FROM live_state"

# Export last-seen state of every day.
EXPORT_LAST_SEEN_SQL = f"WITH {_EXPORT},\n{_state('export_state', 'export_daily')}\nSELECT * EXCLUDE (seen_day) FROM export_state"

_SPLICED = f"""{_LIVE},\n{_EXPORT},\n{_state('live_state', 'users_daily')},\n{_state('export_state', 'export_daily')},
spliced AS (
  SELECT * EXCLUDE (seen_day) FROM export_state WHERE submission_date < DATE '2019-03-28'
  UNION ALL
  SELECT * EXCLUDE (seen_day) FROM live_state WHERE submission_date >= DATE '2019-03-28'),
cells AS (
  SELECT submission_date,
    CAST(count(*) FILTER (WHERE submission_date - date_last_seen < 28) AS BIGINT) AS mau,
    CAST(count(*) FILTER (WHERE submission_date - date_last_seen < 7) AS BIGINT) AS wau,
    CAST(count(*) FILTER (WHERE submission_date - date_last_seen < 1) AS BIGINT) AS dau,
    CAST(count(*) FILTER (WHERE submission_date - date_last_seen_in_tier1_country < 28) AS BIGINT) AS mau_tier1_inclusive,
    CAST(('0x' || substr(md5(user_id), 1, 15))::BIGINT % 20 AS BIGINT) AS id_bucket,
    country
  FROM spliced WHERE submission_date >= DATE '2017-10-28'
  GROUP BY submission_date, id_bucket, country),
recoded AS (
  SELECT submission_date, mau, wau, dau, mau_tier1_inclusive, id_bucket,
    CASE country WHEN 'United States' THEN 'US' WHEN 'France' THEN 'FR' WHEN 'Germany' THEN 'DE'
                 WHEN 'United Kingdom' THEN 'UK' WHEN 'Canada' THEN 'CA' ELSE 'Other' END AS country
  FROM cells)"""

# Export state before the cutover and live state from it on.
STATE_SPLICED_SQL = f"WITH {_SPLICED}\nSELECT * FROM spliced"

# Spliced metric cells by id bucket and raw country.
MAU_RAW_SQL = f"WITH {_SPLICED}\nSELECT * FROM cells"

# Metric cells with recoded countries.
MAU_BY_DIMENSIONS_SQL = f"WITH {_SPLICED}\nSELECT * FROM recoded"

# Daily account totals with tier-1 subtotals.
MAU_TOTAL_SQL = f"""WITH {_SPLICED}
SELECT submission_date,
  CAST(sum(mau) AS BIGINT) AS mau, CAST(sum(wau) AS BIGINT) AS wau, CAST(sum(dau) AS BIGINT) AS dau,
  CAST(sum(CASE WHEN country IN ('US', 'FR', 'DE', 'UK', 'CA') THEN mau ELSE 0 END) AS BIGINT) AS tier1_mau,
  CAST(sum(CASE WHEN country IN ('US', 'FR', 'DE', 'UK', 'CA') THEN wau ELSE 0 END) AS BIGINT) AS tier1_wau,
  CAST(sum(CASE WHEN country IN ('US', 'FR', 'DE', 'UK', 'CA') THEN dau ELSE 0 END) AS BIGINT) AS tier1_dau
FROM recoded GROUP BY 1"""

# Tier-1 event counts and flags per account and day.
TIER1_FLAGS_SQL = f"""WITH {_EVENTS}
SELECT CAST(timezone('UTC', submission_timestamp) AS DATE) AS submission_date, user_id,
  CAST(count(*) FILTER (WHERE country IN {_TIER1_NAMES}) AS BIGINT) AS tier1_events,
  count(*) FILTER (WHERE country IN {_TIER1_NAMES}) > 0 AS seen_in_tier1_country
FROM all_events
WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_type NOT IN ({_PASSIVE})
GROUP BY 1, 2"""

# Daily event and user counts per log and event type.
EVENT_TYPE_COUNTS_SQL = f"""WITH {_EVENTS}
SELECT log, CAST(timezone('UTC', submission_timestamp) AS DATE) AS day, event_type,
  CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  coalesce(event_type IN ({_PASSIVE}), false) AS passive
FROM all_events GROUP BY 1, 2, 3"""

# Arrival lag of log entries per log and event day.
ARRIVAL_LAG_SQL = """WITH rows AS (
  SELECT 'auth' AS log, "timestamp" AS ts, receiveTimestamp AS rts FROM account_auth_log
  UNION ALL SELECT 'bounce', "timestamp", receiveTimestamp FROM account_bounce_log
  UNION ALL SELECT 'content', "timestamp", receiveTimestamp FROM account_content_log)
SELECT log, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS entries,
  CAST(count(*) FILTER (WHERE epoch_us(rts) - epoch_us(ts) > 3600000000) AS BIGINT) AS late_1h,
  CAST(count(*) FILTER (WHERE epoch_us(rts) - epoch_us(ts) > 86400000000) AS BIGINT) AS late_1d,
  max(epoch_us(rts) - epoch_us(ts)) / 1000000.0 AS max_lag_seconds
FROM rows GROUP BY 1, 2"""

# Live state of the newest day (the one-day step's output).
LAST_SEEN_STEP_SQL = f"""{LAST_SEEN_SQL}
WHERE submission_date = (SELECT max(CAST(timezone('UTC', "timestamp") AS DATE)) FROM account_auth_log)"""

# Export state of the day before the cutover.
EXPORT_LAST_SEEN_STEP_SQL = f"{EXPORT_LAST_SEEN_SQL}\nWHERE submission_date = DATE '2019-03-27'"

# The empty seed state.
LAST_SEEN_SEED_SQL = """SELECT CAST(NULL AS DATE) AS submission_date, CAST(NULL AS DATE) AS date_last_seen,
  CAST(NULL AS DATE) AS date_last_seen_in_tier1_country, CAST(NULL AS VARCHAR) AS user_id,
  CAST(NULL AS VARCHAR) AS country
WHERE false"""

# Log entries with every required field, flat, with their log and UTC event day.
LOGS_LOAD_SQL = """SELECT 'auth' AS log, CAST(timezone('UTC', "timestamp") AS DATE) AS day, timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', receiveTimestamp) AS receiveTimestamp, insertId,
  jsonPayload.fields.user_id AS user_id, jsonPayload.fields.country AS country, jsonPayload.fields.event_type AS event_type
FROM account_auth_log WHERE "timestamp" IS NOT NULL AND insertId IS NOT NULL AND jsonPayload IS NOT NULL
UNION ALL
SELECT 'content', CAST(timezone('UTC', "timestamp") AS DATE), timezone('UTC', "timestamp"), timezone('UTC', receiveTimestamp), insertId,
  jsonPayload.fields.user_id, jsonPayload.fields.country, jsonPayload.fields.event_type
FROM account_content_log WHERE "timestamp" IS NOT NULL AND insertId IS NOT NULL AND jsonPayload IS NOT NULL
UNION ALL
SELECT 'bounce', CAST(timezone('UTC', "timestamp") AS DATE), timezone('UTC', "timestamp"), timezone('UTC', receiveTimestamp), insertId,
  jsonPayload.fields.user_id, CAST(NULL AS VARCHAR), jsonPayload.fields.event_type
FROM account_bounce_log WHERE "timestamp" IS NOT NULL AND insertId IS NOT NULL AND jsonPayload IS NOT NULL"""

# Each log entry once, with the earliest receive time among its copies.
STREAM_DEDUP_SQL = """WITH e AS (
  SELECT 'auth' AS log, insertId, "timestamp" AS ts, receiveTimestamp AS rts, jsonPayload.fields.user_id AS user_id,
    jsonPayload.fields.country AS country, jsonPayload.fields.event_type AS event_type FROM account_auth_log
  UNION ALL SELECT 'content', insertId, "timestamp", receiveTimestamp, jsonPayload.fields.user_id,
    jsonPayload.fields.country, jsonPayload.fields.event_type FROM account_content_log
  UNION ALL SELECT 'bounce', insertId, "timestamp", receiveTimestamp, jsonPayload.fields.user_id,
    CAST(NULL AS VARCHAR), jsonPayload.fields.event_type FROM account_bounce_log)
SELECT log, insertId, timezone('UTC', ts) AS submission_timestamp, timezone('UTC', rts) AS receive_timestamp,
  user_id, country, event_type
FROM e QUALIFY row_number() OVER (PARTITION BY log, insertId ORDER BY rts) = 1"""

# Distinct active accounts per UTC day.
LIVE_DAU_SQL = f"""WITH {_LIVE}
SELECT submission_date, CAST(count(*) AS BIGINT) AS dau FROM users_daily GROUP BY 1"""

# Rows of the historical export that have a date and a time.
EXPORT_LOAD_SQL = "SELECT * FROM account_event_export WHERE event_date IS NOT NULL AND event_time IS NOT NULL"
