"""Session helpers: the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    The folder is the cluster's ``spark.checkpoint.dir``. When it is unset and
    Spark runs in local mode, a private folder is made and registered as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not be seen by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    key = spark.conf.get("spark.app.id", "") or master
    if key not in _LOCAL_ROOTS:
        folder = tempfile.mkdtemp(prefix="rowmill-")
        if sc is not None:
            sc.setCheckpointDir(folder)
        _LOCAL_ROOTS[key] = folder
    return _LOCAL_ROOTS[key]


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the work root, for one run of ``name``."""
    return f"{work_root(spark)}/rowmill-work/{name}/{uuid.uuid4().hex}"
