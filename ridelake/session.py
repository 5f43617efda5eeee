"""Session helpers: time zone, shared work folders and a session builder.

All jobs compute calendar dates, hours and months in UTC, so every entry point
calls :func:`ensure_utc`.  Jobs that write tables or folders without an explicit
destination put them under :func:`output_root`; jobs that cut lineage use
:func:`checkpoint_dir`.  Both folders come from the session configuration so a
cluster can point them at shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

OUTPUT_ROOT_KEY = "spark.ridelake.output.root"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (trip times are UTC instants)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs that the caller did not place explicitly.

    Uses ``spark.ridelake.output.root`` when set, otherwise a ``ridelake``
    folder inside the session's warehouse directory.
    """
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/ridelake"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session has none (local runs and tests), a folder under the output
    root is configured; a cluster is expected to set the key itself.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        current = output_root(spark) + "/checkpoints"
        spark.conf.set(CHECKPOINT_KEY, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the output root for one run."""
    return f"{output_root(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`run_folder` created earlier in the same run."""
    if "/runs/" not in path:
        raise ValueError(f"refusing to remove a folder this run did not create: {path}")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ridelake`` importable in the Python workers of this application.

    Jobs that run Python inside tasks (Arrow-batched UDFs) need the package on
    the workers.  Where it is installed there, this only adds a copy; where it
    is not (a driver that imported it from a source folder), the package is
    zipped once per application on the driver and shipped with ``addPyFile``,
    as ``--py-files`` would.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    bundle = os.path.join(tempfile.mkdtemp(prefix="ridelake-code-"), "ridelake.zip")
    with zipfile.ZipFile(bundle, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(bundle)
    _SHIPPED.add(app)


def build_session(master: str | None = None, app_name: str = "ridelake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session configured for the ridelake jobs.

    Adaptive execution is on so shuffle partition counts, skewed joins and join
    strategies are re-planned from runtime statistics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
