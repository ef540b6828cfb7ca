"""Reference SQL (DuckDB dialect) stating what the exact report jobs return."""

from __future__ import annotations

from sightline.constants import PASSIVE_EVENT_TYPES
from sightline.jobs import accounts_sql, desktop_sql, mobile_sql

_DAILY = mobile_sql.CLIENTS_DAILY_SQL.replace("SELECT * FROM clients_daily", "")

# Ten devices with the most clients per day.
TOP_DEVICES_SQL = f"""{_DAILY}
SELECT submission_date, CAST(rank AS INTEGER) AS rank, device, clients FROM (
  SELECT submission_date, device, CAST(count(*) AS BIGINT) AS clients,
    row_number() OVER (PARTITION BY submission_date ORDER BY count(*) DESC, device) AS rank
  FROM clients_daily WHERE device IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 10"""

# Chosen experiment keys of every ping as columns.
EXPERIMENT_FLATTEN_SQL = """SELECT submission_date_s3, client_id, metadata.document_id AS document_id,
  list_filter(experiments.key_value, lambda e: e.key = 'search-bar-layout')[1].value AS search_bar_layout,
  list_filter(experiments.key_value, lambda e: e.key = 'onboarding-cards')[1].value AS onboarding_cards,
  list_filter(experiments.key_value, lambda e: e.key = 'tab-tray-v2')[1].value AS tab_tray_v2,
  list_filter(experiments.key_value, lambda e: e.key = 'sync-nudge')[1].value AS sync_nudge,
  list_filter(experiments.key_value, lambda e: e.key = 'dark-theme')[1].value AS dark_theme
FROM mobile_core_pings"""

_KEPT = _DAILY.split(",\nflat AS")[0]

# Distinct clients per day, experiment and branch (first entry of each key).
EXPERIMENT_ENROLLMENT_SQL = f"""{_KEPT},
entries AS (
  SELECT submission_date_s3, lower(client_id) AS client_id, e.key AS experiment, e.value AS branch, e.pos
  FROM (SELECT submission_date_s3, client_id, document_id_row, unnest(kv) AS e FROM (
    SELECT submission_date_s3, client_id, row_number() OVER () AS document_id_row,
      list_transform(experiments.key_value, lambda x, i: {{'key': x.key, 'value': x.value, 'pos': i}}) AS kv
    FROM kept)) WHERE e.key IS NOT NULL
  QUALIFY e.pos = min(e.pos) OVER (PARTITION BY document_id_row, e.key))
SELECT submission_date_s3, experiment, branch, CAST(count(DISTINCT client_id) AS BIGINT) AS clients
FROM entries GROUP BY 1, 2, 3"""

# Each mobile client's most frequent daily country, ties to the latest occurrence.
CLIENT_MODAL_COUNTRY_SQL = f"""{_DAILY},
modes AS (
  SELECT client_id, country FROM (
    SELECT client_id, country, count(*) AS n, max(submission_date) AS last_day
    FROM clients_daily WHERE country IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY n DESC, last_day DESC, country) = 1)
SELECT c.client_id, m.country, CAST(count(*) AS BIGINT) AS days
FROM clients_daily c LEFT JOIN modes m USING (client_id) GROUP BY 1, 2"""

_PASSIVE = ", ".join(f"'{t}'" for t in PASSIVE_EVENT_TYPES)

# Stable bucket of every desktop client, mobile client and account.
ENTITY_ID_BUCKETS_SQL = f"""WITH ids AS (
  SELECT DISTINCT 'desktop' AS family, client_id AS id FROM desktop_clients_daily
  UNION SELECT 'mobile', lower(client_id) FROM mobile_core_pings
    WHERE client_id IS NOT NULL AND lower(client_id) <> 'c0ffeec0-ffee-c0ff-eec0-ffeec0ffeec0'
  UNION SELECT 'account', user_id FROM (
    SELECT jsonPayload.fields.user_id AS user_id, jsonPayload.fields.event_type AS event_type FROM account_auth_log
    UNION ALL SELECT jsonPayload.fields.user_id, jsonPayload.fields.event_type FROM account_bounce_log
    UNION ALL SELECT jsonPayload.fields.user_id, jsonPayload.fields.event_type FROM account_content_log
    UNION ALL SELECT user_id, event_type FROM account_event_export)
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_type NOT IN ({_PASSIVE}))
SELECT family, id, CAST(('0x' || substr(md5(id), 1, 15))::BIGINT % 20 AS BIGINT) AS id_bucket
FROM ids WHERE id IS NOT NULL"""

_MOBILE_CELLS = mobile_sql.MAU_BY_DIMENSIONS_SQL.replace("SELECT * FROM cells", "")
_DESKTOP_CELLS = desktop_sql.MAU_BY_DIMENSIONS_SQL.replace("SELECT * FROM cells", "")
_ACCOUNT_CELLS = accounts_sql.MAU_BY_DIMENSIONS_SQL.replace("SELECT * FROM recoded", "")

# Mobile mau per day and product with a 95% interval from the 20 id buckets.
CONFIDENCE_INTERVALS_SQL = f"""{_MOBILE_CELLS},
per_bucket AS (
  SELECT submission_date, product, b.id_bucket, coalesce(sum(c.mau), 0) AS m
  FROM (SELECT DISTINCT submission_date, product FROM cells) k
  CROSS JOIN range(20) b(id_bucket)
  LEFT JOIN cells c USING (submission_date, product, id_bucket)
  GROUP BY 1, 2, 3),
sd AS (
  SELECT submission_date, product, CAST(sum(m) AS BIGINT) AS mau,
    sqrt(greatest((CAST(sum(m * m) AS DOUBLE) - CAST(sum(m) * sum(m) AS DOUBLE) / 20.0) / 19.0, 0.0)) AS bucket_sd
  FROM per_bucket GROUP BY 1, 2)
SELECT submission_date, product, mau, bucket_sd,
  mau - (1.96 * sqrt(20.0)) * bucket_sd AS mau_low, mau + (1.96 * sqrt(20.0)) * bucket_sd AS mau_high
FROM sd"""

# Per day and cleaning rule, pings or values the daily rollup leaves out.
PING_REJECTS_SQL = f"""WITH raw AS (
  SELECT submission_date_s3,
    count(*) FILTER (WHERE client_id IS NULL) AS null_client_id,
    count(*) FILTER (WHERE client_id IS NOT NULL) AS with_id
  FROM mobile_core_pings GROUP BY 1),
deduped AS (
  SELECT * FROM mobile_core_pings WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client_id, submission_date_s3, metadata.document_id
                             ORDER BY metadata.timestamp DESC, {mobile_sql._TIE_BREAK}) = 1),
kept AS (
  SELECT submission_date_s3, count(*) AS n,
    count(*) FILTER (WHERE lower(client_id) = 'c0ffeec0-ffee-c0ff-eec0-ffeec0ffeec0') AS canary,
    count(*) FILTER (WHERE lower(client_id) <> 'c0ffeec0-ffee-c0ff-eec0-ffeec0ffeec0' AND sessions NOT BETWEEN 0 AND 100000)
    + count(*) FILTER (WHERE lower(client_id) <> 'c0ffeec0-ffee-c0ff-eec0-ffeec0ffeec0' AND durations NOT BETWEEN 0 AND 100000)
    + count(*) FILTER (WHERE lower(client_id) <> 'c0ffeec0-ffee-c0ff-eec0-ffeec0ffeec0' AND flash_usage NOT BETWEEN 0 AND 100000)
      AS counter_out_of_range,
    count(*) FILTER (WHERE lower(client_id) <> 'c0ffeec0-ffee-c0ff-eec0-ffeec0ffeec0'
                     AND profile_date NOT BETWEEN -719162 AND 2932896) AS profile_date_out_of_range
  FROM deduped GROUP BY 1),
joined AS (
  SELECT r.submission_date_s3, r.null_client_id, r.with_id - coalesce(k.n, 0) AS duplicate_document,
    coalesce(k.canary, 0) AS canary, coalesce(k.counter_out_of_range, 0) AS counter_out_of_range,
    coalesce(k.profile_date_out_of_range, 0) AS profile_date_out_of_range
  FROM raw r LEFT JOIN kept k USING (submission_date_s3))
SELECT submission_date_s3, reason, CAST(rows AS BIGINT) AS rows FROM joined
UNPIVOT (rows FOR reason IN (null_client_id, duplicate_document, canary, counter_out_of_range, profile_date_out_of_range))"""

# dau / mau and wau / mau per family, product and day.
PRODUCT_STICKINESS_SQL = f"""WITH
d AS ({desktop_sql.MAU_TOTAL_SQL}),
m AS ({mobile_sql.MAU_BY_PRODUCT_SQL}),
a AS ({accounts_sql.MAU_TOTAL_SQL}),
t AS (
  SELECT 'desktop' AS family, 'desktop' AS product, submission_date, mau, wau, dau FROM d
  UNION ALL SELECT 'mobile', product, submission_date, mau, wau, dau FROM m
  UNION ALL SELECT 'account', 'account', submission_date, mau, wau, dau FROM a)
SELECT family, product, submission_date, mau, wau, dau,
  CASE WHEN mau <> 0 THEN dau / mau END AS dau_per_mau, CASE WHEN mau <> 0 THEN wau / mau END AS wau_per_mau
FROM t"""

# Daily, weekly and 28-day actives by country for all three families.
ALL_PRODUCTS_MAU_BY_COUNTRY_SQL = f"""WITH
d AS ({desktop_sql.MAU_BY_DIMENSIONS_SQL}),
m AS ({mobile_sql.MAU_BY_DIMENSIONS_SQL}),
a AS ({accounts_sql.MAU_BY_DIMENSIONS_SQL}),
t AS (
  SELECT 'desktop' AS family, submission_date, country, mau, wau, dau FROM d
  UNION ALL SELECT 'mobile', submission_date, country, mau, wau, dau FROM m
  UNION ALL SELECT 'account', submission_date, country, mau, wau, dau FROM a)
SELECT family, submission_date, country,
  CAST(sum(mau) AS BIGINT) AS mau, CAST(sum(wau) AS BIGINT) AS wau, CAST(sum(dau) AS BIGINT) AS dau
FROM t GROUP BY 1, 2, 3"""


def _day_intervals(cells_sql: str, final: str) -> str:
    return f"""WITH c AS ({cells_sql.replace(final, "").rstrip()}
  SELECT submission_date, id_bucket, mau FROM {final.split()[-1]}),
per_bucket AS (
  SELECT k.submission_date, b.id_bucket, coalesce(sum(c.mau), 0) AS m
  FROM (SELECT DISTINCT submission_date FROM c) k
  CROSS JOIN range(20) b(id_bucket)
  LEFT JOIN c USING (submission_date, id_bucket)
  GROUP BY 1, 2),
sd AS (
  SELECT submission_date, CAST(sum(m) AS BIGINT) AS mau,
    sqrt(greatest((CAST(sum(m * m) AS DOUBLE) - CAST(sum(m) * sum(m) AS DOUBLE) / 20.0) / 19.0, 0.0)) AS bucket_sd
  FROM per_bucket GROUP BY 1)
SELECT submission_date, mau, bucket_sd,
  mau - (1.96 * sqrt(20.0)) * bucket_sd AS mau_low, mau + (1.96 * sqrt(20.0)) * bucket_sd AS mau_high
FROM sd"""


# Desktop mau per day with a 95% interval from the 20 id buckets.
DESKTOP_CONFIDENCE_INTERVALS_SQL = _day_intervals(desktop_sql.MAU_BY_DIMENSIONS_SQL, "SELECT * FROM cells")

# Account mau per day with a 95% interval from the 20 id buckets.
ACCOUNT_CONFIDENCE_INTERVALS_SQL = _day_intervals(accounts_sql.MAU_BY_DIMENSIONS_SQL, "SELECT * FROM recoded")
