"""Session-level helpers: where jobs keep their outputs and state."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs write tables, models, checkpoints and quarantines below it, so
    executors on any node can read them back and lost executors can be
    replaced without losing state. When no checkpoint folder is named, the
    session's SQL warehouse folder (also shared storage) is used instead.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("name a shared folder for job outputs in spark.checkpoint.dir")
        path = posixpath.join(warehouse, "scenelens-work")
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of `job` below the shared folder."""
    return posixpath.join(shared_dir(spark), "scenelens", job, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the storage that Spark reads it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable on Python workers (once per application).

    Arrow-batched steps run our functions in Python workers on every
    executor; when the package is not installed there, a zip of it is added
    with `addPyFile`, as `--py-files` would.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import os
    import tempfile
    import zipfile

    import scenelens

    root = os.path.dirname(os.path.abspath(scenelens.__file__))
    fd, archive = tempfile.mkstemp(prefix="scenelens-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def cut_lineage(df):
    """Materialise a DataFrame that several jobs reuse.

    It is checkpointed into the shared folder, so losing an executor loses
    no work and later jobs do not replay the whole plan.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
