"""Reference SQL (DuckDB dialect) stating what the desktop jobs return.

Written as trailing-window queries over the raw table, independently of the
Spark plans; ``generated_time`` is left out.
"""

from __future__ import annotations

_DISTINCT = """daily AS (SELECT DISTINCT * FROM desktop_clients_daily),
days AS (
  SELECT CAST(d AS DATE) AS submission_date
  FROM range((SELECT min(submission_date_s3) FROM daily),
             (SELECT max(submission_date_s3) FROM daily) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
windowed AS (
  SELECT d.submission_date, c.*
  FROM days d JOIN daily c
    ON c.submission_date_s3 > d.submission_date - 28 AND c.submission_date_s3 <= d.submission_date),
state AS (
  SELECT submission_date, client_id, active_hours_sum, attribution, country, distribution_id,
    scalar_parent_browser_engagement_total_uri_count_sum, profile_key, client_id_bytes,
    CAST(submission_date - submission_date_s3 AS BIGINT) AS days_since_seen,
    CAST(submission_date - max(CASE WHEN scalar_parent_browser_engagement_total_uri_count_sum >= 5
                                    THEN submission_date_s3 END) OVER w AS BIGINT) AS days_since_visited_5_uri
  FROM windowed
  WINDOW w AS (PARTITION BY submission_date, client_id)
  QUALIFY submission_date_s3 = max(submission_date_s3) OVER w)"""

# Desktop last-seen state of every day.
LAST_SEEN_SQL = f"WITH {_DISTINCT}\nSELECT * FROM state"

_CELLS = f"""{_DISTINCT},
cells AS (
  SELECT submission_date,
    CAST(count(*) FILTER (WHERE days_since_seen < 28) AS BIGINT) AS mau,
    CAST(count(*) FILTER (WHERE days_since_seen < 7) AS BIGINT) AS wau,
    CAST(count(*) FILTER (WHERE days_since_seen < 1) AS BIGINT) AS dau,
    CAST(count(*) FILTER (WHERE days_since_visited_5_uri < 28) AS BIGINT) AS visited_5_uri_mau,
    CAST(count(*) FILTER (WHERE days_since_visited_5_uri < 7) AS BIGINT) AS visited_5_uri_wau,
    CAST(count(*) FILTER (WHERE days_since_visited_5_uri < 1) AS BIGINT) AS visited_5_uri_dau,
    CAST(('0x' || substr(md5(client_id), 1, 15))::BIGINT % 20 AS BIGINT) AS id_bucket,
    attribution.source AS source, attribution.medium AS medium, attribution.campaign AS campaign,
    attribution.content AS content, country, distribution_id
  FROM state WHERE client_id IS NOT NULL
  GROUP BY submission_date, id_bucket, source, medium, campaign, content, country, distribution_id)"""

# Metric cells by id bucket and attribution dimensions.
MAU_BY_DIMENSIONS_SQL = f"WITH {_CELLS}\nSELECT * FROM cells"

# Daily totals of the six measures.
MAU_TOTAL_SQL = f"""WITH {_CELLS}
SELECT submission_date,
  CAST(sum(mau) AS BIGINT) AS mau, CAST(sum(wau) AS BIGINT) AS wau, CAST(sum(dau) AS BIGINT) AS dau,
  CAST(sum(visited_5_uri_mau) AS BIGINT) AS visited_5_uri_mau,
  CAST(sum(visited_5_uri_wau) AS BIGINT) AS visited_5_uri_wau,
  CAST(sum(visited_5_uri_dau) AS BIGINT) AS visited_5_uri_dau
FROM cells GROUP BY 1"""

# Seed of the newest day: each client's newest distinct row in the trailing 28 days.
SEED_SQL = """WITH daily AS (SELECT DISTINCT * FROM desktop_clients_daily),
d AS (SELECT max(submission_date_s3) AS run_date FROM daily)
SELECT d.run_date AS submission_date, c.submission_date_s3 AS last_seen_date, c.* EXCLUDE (submission_date_s3)
FROM daily c, d
WHERE c.submission_date_s3 > d.run_date - 28 AND c.submission_date_s3 <= d.run_date
QUALIFY c.submission_date_s3 = max(c.submission_date_s3) OVER (PARTITION BY c.client_id)"""

# 8-byte big-endian two's-complement profile keys as signed integers.
PROFILE_KEY_DECODE_SQL = """SELECT submission_date_s3, client_id,
  CAST(CASE WHEN profile_key IS NULL THEN NULL
            ELSE CAST(('0x' || hex(profile_key))::UBIGINT AS HUGEINT)
                 - CASE WHEN ('0x' || hex(profile_key))::UBIGINT >= 9223372036854775808
                        THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END END AS BIGINT) AS profile_key
FROM desktop_clients_daily"""

# Shards of 100 from the 16-byte ids: signed halves, and one unsigned 128-bit integer.
CLIENT_SHARDS_SQL = """WITH ids AS (
  SELECT DISTINCT client_id, client_id_bytes FROM desktop_clients_daily),
halves AS (
  SELECT client_id,
    ('0x' || substr(hex(client_id_bytes), 1, 16))::UBIGINT AS hi_u,
    ('0x' || substr(hex(client_id_bytes), 17, 16))::UBIGINT AS lo_u
  FROM ids),
signed AS (
  SELECT client_id, hi_u, lo_u,
    CAST(hi_u AS HUGEINT) - CASE WHEN hi_u >= 9223372036854775808 THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS hi_s,
    CAST(lo_u AS HUGEINT) - CASE WHEN lo_u >= 9223372036854775808 THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS lo_s
  FROM halves)
SELECT client_id,
  CAST((((hi_s % 100 + 100) % 100) * 16 + ((lo_s % 100) + 100) % 100) % 100 AS BIGINT) AS shard,
  CAST((CAST(hi_u AS UHUGEINT) * CAST(18446744073709551616 AS UHUGEINT) + lo_u) % 100 AS BIGINT) AS shard_unsigned
FROM signed"""

# State of the newest day (the one-day step's output).
LAST_SEEN_STEP_SQL = f"{LAST_SEEN_SQL}\nWHERE submission_date = (SELECT max(submission_date_s3) FROM desktop_clients_daily)"

# Rows of the desktop daily table that carry every required field.
DAILY_LOAD_SQL = """SELECT * FROM desktop_clients_daily
WHERE submission_date_s3 IS NOT NULL AND client_id IS NOT NULL AND active_hours_sum IS NOT NULL
  AND attribution IS NOT NULL AND attribution.source IS NOT NULL"""

# All rows of the clients whose 16-byte id falls in shards 0 to 9 of 100.
SAMPLE_BY_SHARD_SQL = f"""WITH s AS ({CLIENT_SHARDS_SQL})
SELECT d.* FROM desktop_clients_daily d JOIN s USING (client_id) WHERE s.shard < 10"""

# Daily totals over the rows that pass the load's required-field check.
DAILY_TO_TOTALS_SQL = MAU_TOTAL_SQL.replace(
    "SELECT DISTINCT * FROM desktop_clients_daily",
    "SELECT DISTINCT * FROM desktop_clients_daily WHERE submission_date_s3 IS NOT NULL AND client_id IS NOT NULL "
    "AND active_hours_sum IS NOT NULL AND attribution IS NOT NULL AND attribution.source IS NOT NULL",
)
