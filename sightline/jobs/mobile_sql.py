"""Reference SQL (DuckDB dialect) stating what the mobile jobs return.

The queries read the raw tables as views under their own names. They are written
independently of the Spark plans (window queries instead of state joins) and are
used by the tests to check the jobs. ``generated_time`` is left out: it records
when a job ran.
"""

from __future__ import annotations

from sightline.constants import CANARY_CLIENT_ID

# Order among copies of a ping sharing its timestamp (ascending, NULLs last).
_TIE_BREAK = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in (
        "sessions durations flash_usage profile_date app_name os locale osversion device arch default_search "
        "distribution_id campaign campaign_id metadata_app_version default_browser show_tracker_stats_share "
        "bug_1501329_affected metadata.geo_country metadata.geo_city metadata.app_build_id "
        "metadata.normalized_channel experiments"
    ).split()
)

# Modal dimensions of the daily rollup and the ping fields they come from.
_DIMENSIONS = [
    ("app_name", "app_name"),
    ("os", "os"),
    ("country", "metadata.geo_country"),
    ("city", "metadata.geo_city"),
    ("app_build_id", "metadata.app_build_id"),
    ("normalized_channel", "metadata.normalized_channel"),
    ("locale", "locale"),
    ("osversion", "osversion"),
    ("device", "device"),
    ("arch", "arch"),
    ("default_search", "default_search"),
    ("distribution_id", "distribution_id"),
    ("campaign", "campaign"),
    ("campaign_id", "campaign_id"),
    ("default_browser", "default_browser"),
    ("show_tracker_stats_share", "show_tracker_stats_share"),
    ("metadata_app_version", "metadata_app_version"),
    ("bug_1501329_affected", "bug_1501329_affected"),
]


def _clients_daily_ctes() -> str:
    dims = ",\n    ".join(f"{src} AS {name}" for name, src in _DIMENSIONS)
    guarded = ",\n    ".join(
        f"CAST(sum(CASE WHEN {c} BETWEEN 0 AND 100000 THEN {c} ELSE 0 END) AS BIGINT) AS {c}"
        for c in ("sessions", "durations", "flash_usage")
    )
    modes = ",\n".join(
        f"""m_{name} AS (
  SELECT submission_date, client_id, v AS {name} FROM (
    SELECT submission_date, client_id, {name} AS v, count(*) AS n, min(ts) AS first_ts
    FROM flat WHERE {name} IS NOT NULL GROUP BY 1, 2, 3)
  QUALIFY row_number() OVER (PARTITION BY submission_date, client_id
                             ORDER BY n DESC, first_ts ASC NULLS FIRST, CAST(v AS VARCHAR) ASC) = 1)"""
        for name, _ in _DIMENSIONS
    )
    return f"""kept AS (
  SELECT * FROM mobile_core_pings
  WHERE client_id IS NOT NULL AND lower(client_id) <> '{CANARY_CLIENT_ID}'
  QUALIFY row_number() OVER (PARTITION BY client_id, submission_date_s3, metadata.document_id
                             ORDER BY metadata.timestamp DESC, {_TIE_BREAK}) = 1),
flat AS (
  SELECT submission_date_s3 AS submission_date, lower(client_id) AS client_id, metadata.timestamp AS ts,
    profile_date, sessions, durations, flash_usage,
    {dims}
  FROM kept),
sums AS (
  SELECT submission_date, client_id,
    CASE WHEN min(profile_date) BETWEEN -719162 AND 2932896
         THEN DATE '1970-01-01' + CAST(min(profile_date) AS INTEGER) END AS profile_date,
    {guarded}
  FROM flat GROUP BY 1, 2),
{modes},
clients_daily AS (
  SELECT s.submission_date, s.client_id, s.profile_date, s.sessions, s.durations, s.flash_usage,
    {", ".join(f"m_{name}.{name}" for name, _ in _DIMENSIONS)}
  FROM sums s
  {" ".join(f"LEFT JOIN m_{name} USING (submission_date, client_id)" for name, _ in _DIMENSIONS)})"""


# Per-client daily rollup of deduplicated pings.
CLIENTS_DAILY_SQL = f"WITH {_clients_daily_ctes()}\nSELECT * FROM clients_daily"

# Newest copy of each ping per (client id as sent, day, document id); the columns
# that identify the kept copy are enough to compare, since ties are interchangeable.
PING_DEDUP_SQL = f"""
SELECT * FROM mobile_core_pings WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id, submission_date_s3, metadata.document_id
                           ORDER BY metadata.timestamp DESC, {_TIE_BREAK}) = 1
"""

_TIER1 = "('US', 'FR', 'DE', 'UK', 'CA')"

# Last-seen state of every day as a trailing 28-day window query over the daily rollup.
_STATE_CTES = f"""days AS (
  SELECT CAST(d AS DATE) AS submission_date
  FROM range((SELECT min(submission_date) FROM clients_daily),
             (SELECT max(submission_date) FROM clients_daily) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
windowed AS (
  SELECT d.submission_date, c.*  EXCLUDE (submission_date), c.submission_date AS seen_day
  FROM days d JOIN clients_daily c
    ON c.submission_date > d.submission_date - 28 AND c.submission_date <= d.submission_date),
state AS (
  SELECT submission_date,
    max(seen_day) OVER w AS date_last_seen,
    max(CASE WHEN country IN {_TIER1} THEN seen_day END) OVER w AS date_last_seen_in_tier1_country,
    * EXCLUDE (submission_date, seen_day), seen_day
  FROM windowed
  WINDOW w AS (PARTITION BY submission_date, client_id)
  QUALIFY seen_day = max(seen_day) OVER w)"""

LAST_SEEN_SQL = (
    f"WITH {_clients_daily_ctes()},\n{_STATE_CTES}\n"
    "SELECT * EXCLUDE (seen_day) FROM state"
)

_CELLS = f"""cells AS (
  SELECT submission_date,
    CAST(count(*) FILTER (WHERE submission_date - date_last_seen < 28) AS BIGINT) AS mau,
    CAST(count(*) FILTER (WHERE submission_date - date_last_seen < 7) AS BIGINT) AS wau,
    CAST(count(*) FILTER (WHERE submission_date - date_last_seen < 1) AS BIGINT) AS dau,
    CAST(('0x' || substr(md5(client_id), 1, 15))::BIGINT % 20 AS BIGINT) AS id_bucket,
    CASE WHEN app_name IN ('Fennec', 'Focus') THEN app_name || ' ' || os
         WHEN app_name = 'Zerda' THEN 'Firefox Lite' ELSE app_name END AS product,
    normalized_channel, campaign, country, distribution_id
  FROM state
  WHERE app_name IN ('Fennec', 'Focus', 'Zerda', 'FirefoxForFireTV', 'FirefoxConnect')
    AND os IN ('Android', 'iOS') AND submission_date >= DATE '2017-01-28'
  GROUP BY submission_date, id_bucket, product, normalized_channel, campaign, country, distribution_id)"""

# Metric cells without the run timestamp.
MAU_BY_DIMENSIONS_SQL = f"WITH {_clients_daily_ctes()},\n{_STATE_CTES},\n{_CELLS}\nSELECT * FROM cells"

# Product totals with tier-1 subtotals.
MAU_BY_PRODUCT_SQL = f"""WITH {_clients_daily_ctes()},\n{_STATE_CTES},\n{_CELLS}
SELECT submission_date, product,
  CAST(sum(mau) AS BIGINT) AS mau, CAST(sum(wau) AS BIGINT) AS wau, CAST(sum(dau) AS BIGINT) AS dau,
  CAST(sum(CASE WHEN country IN {_TIER1} THEN mau ELSE 0 END) AS BIGINT) AS tier1_mau,
  CAST(sum(CASE WHEN country IN {_TIER1} THEN wau ELSE 0 END) AS BIGINT) AS tier1_wau,
  CAST(sum(CASE WHEN country IN {_TIER1} THEN dau ELSE 0 END) AS BIGINT) AS tier1_dau
FROM cells GROUP BY 1, 2"""

# Distinct clients seen in the trailing windows of the newest day.
ACTIVE_CLIENTS_ON_DAY_SQL = f"""WITH {_clients_daily_ctes()},
last AS (SELECT client_id, max(submission_date) AS last_day FROM clients_daily GROUP BY 1),
d AS (SELECT max(submission_date) AS submission_date FROM clients_daily)
SELECT d.submission_date,
  CAST(count(*) FILTER (WHERE d.submission_date - last_day < 28) AS BIGINT) AS mau,
  CAST(count(*) FILTER (WHERE d.submission_date - last_day < 7) AS BIGINT) AS wau,
  CAST(count(*) FILTER (WHERE d.submission_date - last_day < 1) AS BIGINT) AS dau
FROM last, d GROUP BY 1"""

# State of the newest day (the one-day step's output).
LAST_SEEN_STEP_SQL = f"{LAST_SEEN_SQL}\nWHERE submission_date = (SELECT max(submission_date_s3) FROM mobile_core_pings)"

# State of the seed day 2017-01-01.
LAST_SEEN_SEED_SQL = f"{LAST_SEEN_SQL}\nWHERE submission_date = DATE '2017-01-01'"

# Raw pings that carry every required field.
PINGS_LOAD_SQL = "SELECT * FROM mobile_core_pings WHERE submission_date_s3 IS NOT NULL AND metadata IS NOT NULL"
