"""Spark session settings and the shared work folder.

Jobs keep intermediate and output tables in a folder every executor can
reach. The cluster names that folder in ``spark.checkpoint.dir``; the same
folder backs ``DataFrame.checkpoint()``, which the id and merge operators use
to fix a plan's output before numbering it.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. AQE re-plans joins and coalesces partitions at
# run time; skew-join splitting covers patients or codes with very many rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cdmflow",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster, as a URI or path.

    Raises when neither ``spark.checkpoint.dir`` nor a checkpoint folder set
    on the context is available: jobs never fall back to a machine-local
    folder on their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # getCheckpointDir() adds a per-application subfolder.
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor "
            "can reach before running these jobs")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root, private to this application."""
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_root(spark), "cdmflow", app, *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under this application's workspace."""
    return workspace_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Writes ``df`` as Parquet to the cluster's shared folder and reads it back.

    Later steps then start from files that outlive any executor, and use the
    table more than once without computing it again.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once per application.

    Functions that run in tasks import it there, also where it isn't installed.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    _shipped.add(context.applicationId)
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="cdmflow-package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(target, "w") as archive:
        for path in sorted(package.rglob("*.py")):
            archive.write(path, path.relative_to(package.parent))
    context.addPyFile(str(target))


_shipped: set[str] = set()
