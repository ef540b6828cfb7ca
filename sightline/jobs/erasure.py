"""Removal of clients from the tables that the whole desktop job stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.plans import desktop as plan
from sightline.session import new_run_folder
from sightline.sources import schemas
from sightline.sources.tables import CHECKED, COMPLETE, QUARANTINED, read_checked, read_days, write_days

DAY = "submission_date"


def erase_desktop_clients(spark: SparkSession, folder: str, requests: DataFrame) -> None:
    """Remove the clients in ``requests`` (``client_id``) from all tables below ``folder`` and correct
    the metric cells and totals of the days on which they counted.

    Afterwards the tables are what the job stores from input without those clients. Days without
    any of them aren't written. Metrics are corrected first and the rows that show which days need it
    are removed last, so an interrupted run can be repeated; a finished one changes nothing more.
    """
    work = new_run_folder(spark, "erasure")
    kept = f"{work}/kept"
    # Stored, so that its size is known: a short list is sent to the tables, which then aren't shuffled to join it.
    requests.where("client_id is not null").select("client_id").distinct().write.parquet(f"{work}/requests")
    requests = spark.read.schema("client_id string").parquet(f"{work}/requests")

    def erase(rows: DataFrame, root: str, day_col: str, ddl: str, correct=None) -> None:
        """Rewrite the days of one table that hold a requested client. The rows that stay are set
        aside first, as a table can't be read while it is overwritten."""
        days = [r[0] for r in rows.join(requests, "client_id", "left_semi").select(day_col).distinct().collect()]
        if not days:
            return
        aside = f"{kept}/{root.removeprefix(folder).strip('/')}"
        write_days(rows.where(rows[day_col].isin(days)).join(requests, "client_id", "left_anti"), aside, day_col, days)
        rest = read_days(spark, aside, ddl, day_col)
        if correct is not None:
            correct(rest, days)
        write_days(rest, root, day_col, days, rebalance=False)

    def correct_metrics(state: DataFrame, days: list) -> None:
        cells, totals = f"{folder}/desktop_mau_by_dimensions", f"{folder}/desktop_mau_total"
        write_days(plan.mau_by_dimensions(state), cells, DAY, days)
        corrected = read_days(spark, cells, schemas.DESKTOP_MAU_BY_DIMENSIONS, DAY).where(state_days(days))
        write_days(plan.mau_total(corrected), totals, DAY, days)

    def state_days(days: list) -> str:
        return f"{DAY} in ({', '.join(f'DATE {day.isoformat()!r}' for day in days)})"

    state = f"{folder}/desktop_last_seen"
    erase(read_days(spark, state, schemas.DESKTOP_LAST_SEEN, DAY), state, DAY, schemas.DESKTOP_LAST_SEEN, correct_metrics)
    ddl = schemas.DESKTOP_CLIENTS_DAILY + ", missing_fields array<string>"
    for kind in (COMPLETE, QUARANTINED):
        daily = f"{folder}/desktop_clients_daily"
        erase(read_checked(spark, daily, ddl, kind), f"{daily}/{CHECKED}={kind}", plan.DAY, ddl)
