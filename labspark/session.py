"""Session helpers: shared working folders and shipping this package to executors.

Every job runs on the caller's ``SparkSession``. Jobs that write intermediate or
published tables put them under the shared folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[int] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When it is
    unset and the session runs in local mode, a new folder is created and set; on a
    cluster an unset value is an error, because a machine-local folder would not be
    visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    with _LOCK:
        root = sc.getCheckpointDir()
        if not root:
            root = tempfile.mkdtemp(prefix="labspark-")
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared checkpoint folder; ``fresh`` appends a unique run id."""
    path = "/".join([checkpoint_root(spark), "labspark", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex}"
    return path


def ship_package(spark: SparkSession) -> None:
    """Make ``labspark`` importable by local-mode Python workers (once per context).

    Python steps (``mapInPandas``, pandas UDFs, ``applyInPandas``) refer to helpers of
    this package, so workers must be able to import it whatever their working folder
    is. In local mode the package is zipped and added with ``addPyFile``. On a
    cluster the package is expected on the executors already (installed, or passed
    with ``--py-files`` / ``spark.submit.pyFiles``), so nothing is written to a
    machine-local folder there.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out = os.path.join(tempfile.mkdtemp(prefix="labspark-pkg-"), "labspark.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(out)
        _SHIPPED.add(key)


def table(spark: SparkSession, data_dir: str, name: str):
    """Read the Parquet table ``name`` from the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
