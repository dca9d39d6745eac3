"""Session settings and the shared folders jobs write to.

Jobs write their tables under a *work root* on shared storage. It is taken from
the session, in this order: ``cargolake.warehouse.dir``, ``spark.checkpoint.dir``,
``spark.sql.warehouse.dir``. Nothing here falls back to a machine-local temporary
folder, because on a cluster every executor must see the same files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "cargolake.warehouse.dir"

# Settings that suit these jobs at any size: adaptive execution re-plans joins
# and coalesces or splits shuffle partitions from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "cargolake", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write tables, read from the session settings."""
    # The default warehouse folder lies on the machine itself, which is shared only when there is no other machine.
    alone = ("spark.sql.warehouse.dir",) if spark.sparkContext.master.startswith("local[") else ()
    for key in (WAREHOUSE_CONF, "spark.checkpoint.dir", *alone):
        value = spark.conf.get(key, None)
        if value:
            return _strip_scheme(value).rstrip("/") + ("/cargolake" if key != WAREHOUSE_CONF else "")
    raise RuntimeError(
        f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of a job under the work root."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def table_home(spark: SparkSession, name: str, warehouse: str | None = None) -> str:
    """Folder of a job's tables: ``<warehouse>/<name>``, whose earlier rows the job replaces, or else a fresh one."""
    return f"{warehouse.rstrip('/')}/{name}" if warehouse else new_run_dir(spark, name)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, used by streaming queries by default."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return _strip_scheme(value).rstrip("/") if value else work_root(spark) + "/checkpoints"


def table_path(source_dir: str, name: str) -> str:
    """Path of one input table (a Parquet file or folder) inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")
