"""Reference SQL (DuckDB dialect) stating what the activity jobs return, from whole states day by day."""

from __future__ import annotations

from sightline.constants import CANARY_CLIENT_ID
from sightline.jobs import accounts_sql, desktop_sql, mobile_sql

_ENGAGED = "scalar_parent_browser_engagement_total_uri_count_sum >= 5"

# Size of the active set per family and day, and the ids new to it, returned to it or lost from it.
ACTIVE_USER_FLOWS_SQL = f"""WITH state AS (
  SELECT 'desktop' AS family, submission_date AS d, client_id AS id FROM ({desktop_sql.LAST_SEEN_SQL})
  UNION ALL SELECT 'mobile', submission_date, client_id FROM ({mobile_sql.LAST_SEEN_SQL})
  UNION ALL SELECT 'account', submission_date, user_id FROM ({accounts_sql.STATE_SPLICED_SQL})),
days AS (SELECT family, unnest(range(min(d), max(d) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d, max(d) AS last FROM state GROUP BY 1),
marked AS (
  SELECT *, lag(d) OVER w AS before, lead(d) OVER w AS next FROM state WINDOW w AS (PARTITION BY family, id ORDER BY d)),
changes AS (
  SELECT family, d, 1 AS present, (before IS NULL)::INT AS new, coalesce(before < d - 1, false)::INT AS returned, 0 AS lost FROM marked
  UNION ALL SELECT family, d + 1, 0, 0, 0, 1 FROM marked WHERE next IS NULL OR next > d + 1)
SELECT family, d AS submission_date, coalesce(sum(present), 0)::BIGINT AS mau, coalesce(sum(new), 0)::BIGINT AS new_ids,
  coalesce(sum(returned), 0)::BIGINT AS returned_ids, coalesce(sum(lost), 0)::BIGINT AS lost_ids
FROM days LEFT JOIN changes USING (family, d) GROUP BY 1, 2"""

# Desktop clients per day by their number of distinct active days in the trailing 28.
DESKTOP_ACTIVE_DAYS_SQL = """WITH days AS (SELECT DISTINCT submission_date_s3 AS d, client_id FROM desktop_clients_daily),
per_client AS (
  SELECT o.d AS submission_date, client_id, count(*) AS active_days
  FROM (SELECT DISTINCT d FROM days) o JOIN days i ON i.d > o.d - 28 AND i.d <= o.d GROUP BY 1, 2)
SELECT submission_date, active_days::BIGINT AS active_days, count(*)::BIGINT AS clients FROM per_client GROUP BY 1, 2"""

# Account actives of each day, counting only entries received up to 0, 1, 2 and 3 days after it.
ACCOUNT_MAU_REVISIONS_SQL = f"""WITH entries AS (
  SELECT "timestamp" AS t, receiveTimestamp AS r, jsonPayload.fields.user_id AS id, jsonPayload.fields.event_type AS e FROM account_auth_log
  UNION ALL SELECT "timestamp", receiveTimestamp, jsonPayload.fields.user_id, jsonPayload.fields.event_type FROM account_content_log
  UNION ALL SELECT "timestamp", receiveTimestamp, jsonPayload.fields.user_id, jsonPayload.fields.event_type FROM account_bounce_log),
active AS (
  SELECT DISTINCT id, CAST(timezone('UTC', t) AS DATE) AS d, CAST(timezone('UTC', r) AS DATE) AS known FROM entries
  WHERE id IS NOT NULL AND e IS NOT NULL AND e NOT IN ({accounts_sql._PASSIVE})),
days AS (SELECT unnest(range(DATE '2019-03-28', (SELECT max(d) FROM active) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS submission_date),
waits AS (SELECT unnest([0, 1, 2, 3]) AS w)
SELECT submission_date, w::BIGINT AS days_waited, count(DISTINCT id)::BIGINT AS mau,
  count(DISTINCT CASE WHEN d > submission_date - 7 THEN id END)::BIGINT AS wau,
  count(DISTINCT CASE WHEN d = submission_date THEN id END)::BIGINT AS dau
FROM days CROSS JOIN waits LEFT JOIN active ON d > submission_date - 28 AND d <= submission_date AND known <= submission_date + w
GROUP BY 1, 2"""

# The two account states of every day that both sources cover, matched on the account.
ACCOUNT_HISTORY_LIVE_OVERLAP_SQL = f"""WITH history AS ({accounts_sql.EXPORT_LAST_SEEN_SQL}),
live AS ({accounts_sql.LAST_SEEN_SQL}),
both_sides AS (
  SELECT coalesce(h.submission_date, l.submission_date) AS submission_date, h.user_id AS h, l.user_id AS l,
    h.date_last_seen = h.submission_date AS h_today, l.date_last_seen = l.submission_date AS l_today,
    h.country IS DISTINCT FROM l.country AS differs
  FROM history h FULL JOIN live l ON h.submission_date = l.submission_date AND h.user_id = l.user_id)
SELECT submission_date, count(h)::BIGINT AS history_mau, count(l)::BIGINT AS live_mau,
  count(*) FILTER (WHERE h IS NOT NULL AND l IS NOT NULL)::BIGINT AS shared_mau,
  count(*) FILTER (WHERE h_today)::BIGINT AS history_dau, count(*) FILTER (WHERE l_today)::BIGINT AS live_dau,
  count(*) FILTER (WHERE h_today AND l_today)::BIGINT AS shared_dau,
  count(*) FILTER (WHERE h IS NOT NULL AND l IS NOT NULL AND differs)::BIGINT AS country_differs
FROM both_sides
WHERE submission_date >= (SELECT min(submission_date) FROM live) AND submission_date <= (SELECT max(submission_date) FROM history)
GROUP BY 1"""

# Engaged desktop clients per day and source, and those also engaged 21 to 27 days before.
DESKTOP_ENGAGED_RETENTION_SQL = f"""WITH engaged AS (
  SELECT DISTINCT submission_date_s3 AS d, client_id, attribution.source AS source FROM desktop_clients_daily WHERE {_ENGAGED}),
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM engaged p WHERE p.client_id = e.client_id AND p.d > e.d - 28 AND p.d <= e.d - 21) AS retained
  FROM engaged e WHERE d >= (SELECT min(submission_date_s3) + 27 FROM desktop_clients_daily))
SELECT d AS submission_date, source, count(*)::BIGINT AS active_clients, count(*) FILTER (WHERE retained)::BIGINT AS retained_clients,
  count(*) FILTER (WHERE retained) / count(*)::DOUBLE AS retention
FROM judged GROUP BY 1, 2"""

_NEW_INSTALLS = mobile_sql.CLIENTS_DAILY_SQL.replace("mobile_core_pings", "mobile_new_install_pings")
_NEW_PROFILES = f"""new_rows AS (
  SELECT submission_date, client_id, CASE WHEN app_name IN ('Fennec', 'Focus') THEN app_name || ' ' || os
    WHEN app_name = 'Zerda' THEN 'Firefox Lite' ELSE app_name END AS product
  FROM daily WHERE profile_date = submission_date AND os IN ('Android', 'iOS')
    AND app_name IN ('Fennec', 'Focus', 'Zerda', 'FirefoxForFireTV', 'FirefoxConnect'))"""

# Mobile clients per day and product whose profile was created that day.
MOBILE_NEW_PROFILES_DAILY_SQL = f"""WITH daily AS ({_NEW_INSTALLS}), {_NEW_PROFILES}
SELECT submission_date, product, count(*)::BIGINT AS new_profiles FROM new_rows GROUP BY 1, 2"""

# Active clients of every cohort of new profiles in every whole week after its day.
MOBILE_NEW_PROFILE_RETENTION_SQL = f"""WITH daily AS ({_NEW_INSTALLS}), {_NEW_PROFILES},
joined AS (SELECT client_id, submission_date AS cohort_date, product FROM new_rows
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY submission_date) = 1),
cohorts AS (SELECT cohort_date, product, count(*) AS clients FROM joined GROUP BY 1, 2),
grid AS (SELECT *, unnest(range(0, 10)) AS week FROM cohorts)
SELECT g.cohort_date, g.product, week::BIGINT AS week, g.clients::BIGINT AS cohort_clients,
  count(DISTINCT d.client_id)::BIGINT AS active_clients, count(DISTINCT d.client_id) / any_value(g.clients)::DOUBLE AS retention
FROM grid g JOIN joined j USING (cohort_date, product)
LEFT JOIN daily d ON d.client_id = j.client_id AND d.submission_date BETWEEN g.cohort_date + 7 * week::INT AND g.cohort_date + 7 * week::INT + 6
WHERE g.cohort_date + 7 * week::INT + 6 <= (SELECT max(submission_date_s3) FROM mobile_new_install_pings)
GROUP BY 1, 2, 3, 4"""

# Accounts by signup day that confirm, and then connect a device, within 28 days.
ACCOUNT_SIGNUP_FUNNEL_SQL = f"""WITH {accounts_sql._EVENTS},
e AS (SELECT user_id AS id, event_type AS kind, submission_timestamp AS t, CAST(timezone('UTC', submission_timestamp) AS DATE) AS d
  FROM all_events WHERE user_id IS NOT NULL),
signups AS (SELECT id, min(t) AS t, min(d) AS d FROM e WHERE kind = 'fxa_reg - created' GROUP BY 1),
confirmed AS (SELECT s.id, min(e.t) AS t FROM signups s JOIN e ON e.id = s.id AND kind = 'fxa_reg - complete' AND e.t >= s.t AND e.d < s.d + 28 GROUP BY 1),
connected AS (SELECT DISTINCT s.id FROM signups s JOIN confirmed c ON c.id = s.id
  JOIN e ON e.id = s.id AND kind = 'sync - device_connected' AND e.t >= c.t AND e.d < s.d + 28)
SELECT s.d AS signup_date, count(*)::BIGINT AS signups, count(c.id)::BIGINT AS confirmed, count(n.id)::BIGINT AS connected
FROM signups s LEFT JOIN confirmed c ON c.id = s.id LEFT JOIN connected n ON n.id = s.id
WHERE s.d <= (SELECT max(d) - 27 FROM e) GROUP BY 1"""

# Distinct actives of each family for every range of days.
ACTIVE_IDS_BY_DATE_RANGE_SQL = f"""WITH days AS (
  SELECT DISTINCT 'desktop' AS family, submission_date_s3 AS d, client_id AS id FROM desktop_clients_daily
  UNION ALL SELECT DISTINCT 'mobile', submission_date_s3, lower(client_id) FROM mobile_core_pings
    WHERE lower(client_id) <> '{CANARY_CLIENT_ID}'
  UNION ALL SELECT 'account', submission_date, user_id FROM ({accounts_sql.USERS_DAILY_SQL})),
spans AS (SELECT family, unnest(range(min(d), max(d) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d FROM days GROUP BY 1)
SELECT f.family, f.d AS first_day, l.d AS last_day, count(DISTINCT id)::BIGINT AS active_ids
FROM spans f JOIN spans l ON f.family = l.family AND f.d <= l.d
LEFT JOIN days ON days.family = f.family AND days.d BETWEEN f.d AND l.d GROUP BY 1, 2, 3"""

# Active days in the 28 days from enrolment by experiment branch, against the control branch.
MOBILE_EXPERIMENT_RESULTS_SQL = f"""WITH pings AS (
  SELECT row_number() OVER () AS ping, lower(client_id) AS id, submission_date_s3 AS d, metadata.timestamp AS ts, experiments.key_value AS kv
  FROM mobile_core_pings WHERE lower(client_id) <> '{CANARY_CLIENT_ID}'),
entries AS (
  SELECT ping, id, d, ts, kv[i].key AS experiment, kv[i].value AS branch, i
  FROM (SELECT *, unnest(range(1, len(kv) + 1)) AS i FROM pings) WHERE kv[i].key IS NOT NULL
  QUALIFY i = min(i) OVER (PARTITION BY ping, kv[i].key)),
enrolled AS (SELECT * FROM entries WHERE branch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, experiment ORDER BY d, ts NULLS LAST, branch) = 1),
active AS (
  SELECT e.id, experiment, branch, count(DISTINCT p.d) AS n FROM enrolled e JOIN pings p ON p.id = e.id AND p.d BETWEEN e.d AND e.d + 27
  WHERE e.d <= (SELECT max(submission_date_s3) - 27 FROM mobile_core_pings) GROUP BY 1, 2, 3),
results AS (SELECT experiment, branch, count(*)::BIGINT AS clients, avg(n) AS mean_active_days, stddev_samp(n) AS sd_active_days FROM active GROUP BY 1, 2)
SELECT r.*, r.mean_active_days - c.mean_active_days AS effect,
  r.mean_active_days - c.mean_active_days - 1.96 * sqrt(r.sd_active_days ** 2 / r.clients + c.sd_active_days ** 2 / c.clients) AS effect_low,
  r.mean_active_days - c.mean_active_days + 1.96 * sqrt(r.sd_active_days ** 2 / r.clients + c.sd_active_days ** 2 / c.clients) AS effect_high
FROM results r LEFT JOIN results c ON c.experiment = r.experiment AND c.branch = 'control' AND r.branch <> 'control'"""
