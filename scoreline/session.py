"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import os
import posixpath
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Times in the data are absolute instants; labels are rendered by explicit
# time-zone conversion, which assumes a UTC session.
SESSION_TIME_ZONE = "UTC"
# Bytes that Python workers are handed at a time, unless the session says otherwise:
# rows may hold very long texts, and memory should not depend on that.
ARROW_BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on and ship the package."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    ship_package(spark)
    return spark


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs, mapInPandas).

    The package is zipped once per application into a fresh folder of the
    driver and added with ``addPyFile``, which hands it to every executor.
    """
    context = spark.sparkContext
    if not context.getConf().contains(_BATCH_SETTING):
        spark.conf.set(_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    if context.applicationId in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="scoreline-package-")
    archive = shutil.make_archive(
        os.path.join(target, "scoreline"), "zip", os.path.dirname(package_dir), "scoreline"
    )
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since only a shared folder
    survives the loss of an executor.  A local-mode session without the
    setting (a notebook or a unit test) gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and staged data"
        )
    root = tempfile.mkdtemp(prefix="scoreline-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run."""
    return posixpath.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once to a fresh folder under the checkpoint root and read it back.

    Used where several branches of a plan, or several jobs, consume the same
    expensive intermediate: the lineage is cut, each consumer scans only the
    columns it needs, and a lost executor costs a re-read, not a recompute.
    """
    folder = fresh_folder(frame.sparkSession, purpose)
    frame.write.mode("errorifexists").parquet(folder)
    return frame.sparkSession.read.parquet(folder)
