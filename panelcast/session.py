"""Spark session helpers and shared storage locations.

Jobs never invent machine-local folders: everything they persist (checkpoints,
staged tables, stream state) goes under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a batch job over large daily panels wants; applied only when a
# session is built here, never forced onto a caller's session.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "panelcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    _sync_checkpoint_dir(spark)
    return spark


def _sync_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Raises when neither is set: a job must not fall back to a local folder.
    """
    _sync_checkpoint_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # The context appends a random sub-folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for the cluster")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/panelcast/{name}/{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a parquet table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def ship_package(spark: SparkSession) -> None:
    """Make ``panelcast`` importable in the Python workers of this context.

    Zips the package once per SparkContext into the shared folder and
    registers it with ``addPyFile``, which Spark distributes to every
    executor.  When the shared folder is not a file-system path (an object
    store URI), the package is expected to be installed on the executors,
    as a cluster deployment does with ``--py-files`` or an image.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_panelcast_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = run_dir(spark, "pyfiles")
    local_dir = target_dir[len("file:"):] if target_dir.startswith("file:") else target_dir
    if "://" in local_dir:
        sc._panelcast_shipped = True
        return
    os.makedirs(local_dir, exist_ok=True)
    archive = os.path.join(local_dir, "panelcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._panelcast_shipped = True
