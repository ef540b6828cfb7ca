"""Session settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "sightline", **conf: str) -> SparkSession:
    """A session with the settings every job assumes: UTC days, ANSI SQL, AQE on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it.

    Jobs that store intermediate tables or cut lineage write below it: the session's
    ``spark.checkpoint.dir``, else its checkpoint directory, else a folder below the
    warehouse directory (where the cluster keeps managed tables). A machine-local
    temporary folder would be lost with the executor that wrote it, so none is used.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    master = spark.sparkContext.master
    if warehouse and (master.startswith("local") or "://" in warehouse):
        return warehouse.rstrip("/") + "/sightline-work"
    raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/sightline/{job}-{uuid.uuid4().hex[:12]}"
