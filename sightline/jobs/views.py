"""Temporary views of the raw tables and datasets, for SQL users.

``register_views(spark, data_dir)`` makes every raw table and every dataset
queryable by name in ``spark.sql``; datasets are views over the raw tables, so a
query over a view plans the whole job (filters on a view's day column reach the
state and, where the day is a column of the raw table, the scan).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from sightline.jobs import accounts, desktop, mobile
from sightline.sources.schemas import RAW_TABLES
from sightline.sources.tables import read_raw

DATASETS = {
    "mobile_clients_daily": mobile.mobile_clients_daily,
    "mobile_last_seen": mobile.mobile_last_seen_backfill,
    "mobile_mau_by_dimensions": mobile.mobile_mau_by_dimensions,
    "mobile_mau_by_product": mobile.mobile_mau_by_product,
    "desktop_last_seen": desktop.desktop_last_seen_backfill,
    "desktop_mau_by_dimensions": desktop.desktop_mau_by_dimensions,
    "desktop_mau_total": desktop.desktop_mau_total,
    "account_all_events": accounts.account_all_events,
    "account_users_daily": accounts.account_users_daily,
    "export_users_daily": accounts.export_users_daily,
    "account_last_seen": accounts.account_last_seen_backfill,
    "account_mau_by_dimensions": accounts.account_mau_by_dimensions,
    "account_mau_total": accounts.account_mau_total,
}


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Register raw tables and datasets as temporary views; return the view names."""
    names = []
    for name in RAW_TABLES:
        read_raw(spark, data_dir, name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    for name, job in DATASETS.items():
        job(spark, data_dir).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
