"""Spark session defaults and shared-folder helpers.

Jobs never create a session themselves; callers pass one in.  ``local_session``
is a convenience for tests, notebooks and single-machine runs.  On a cluster the
deployment supplies the session and its settings (``spark.sql.shuffle.partitions``,
``spark.checkpoint.dir``, ...).
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, ANSI casts, adaptive execution.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "rillet", extra: dict | None = None) -> SparkSession:
    """A local-mode session with the library's defaults, for tests and laptops."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and staging output live here, never on a
    machine-local disk.  The setting comes from the deployment.  Only a
    local-mode session (one machine, where local disk is the shared disk) gets
    a fresh folder of its own when the setting is missing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for the session")
        path = tempfile.mkdtemp(prefix="rillet-shared-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder, for one run's own output."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python on executors (pandas UDFs, per-task clients, keyed
    state functions, hash delivery) need it.  When the shared folder is a local
    path the package is zipped there and added with ``addPyFile``; on a cluster
    with a remote shared folder the package is expected to be installed or
    passed with ``--py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    base = shared_dir(spark)
    local = urlparse(base).path if base.startswith("file:") else (base if "://" not in base else None)
    if local is not None:
        package = os.path.dirname(os.path.abspath(__file__))
        os.makedirs(local, exist_ok=True)
        archive = os.path.join(local, f"rillet-{uuid.uuid4().hex[:8]}.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(package):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package)))
        sc.addPyFile(archive)
    _SHIPPED.add(app)
