"""Where jobs keep the tables they store.

Stored statistics, snapshots, quarantine tables and streaming checkpoints
live under one shared folder that every executor can reach.  The folder is
taken from the session: ``vacancyscope.store.dir`` if the caller set it,
otherwise the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
with neither setting gets a fresh folder of its own (and uses it as its
checkpoint folder too), so nothing ever lands on a machine-local disk of a
real cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "vacancyscope.store.dir"
RUN_CONF = "vacancyscope.store.run"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", None) or ""
    return master == "local" or master.startswith("local[")


def store_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = _checkpoint_dir(spark)
    if checkpoint:
        return checkpoint.rstrip("/") + "/vacancyscope"
    if not _is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir (or vacancyscope.store.dir) to a folder "
            "shared by all executors before running stored jobs")
    folder = tempfile.mkdtemp(prefix="vacancyscope-")
    try:
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    except Exception:
        pass
    spark.conf.set(STORE_CONF, os.path.join(folder, "store"))
    return os.path.join(folder, "store")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """The folder for one run of ``job``.

    By default no earlier run has used it.  With ``vacancyscope.store.run`` set,
    runs of that name share it: a job then replaces the tables it stored before,
    and a stream resumes from its checkpoint.
    """
    run = spark.conf.get(RUN_CONF, None) or f"run-{uuid.uuid4().hex}"
    return f"{store_root(spark)}/{job}/{run}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: set the checkpoint folder if unset.

    Uses ``vacancyscope.store.dir`` when given; otherwise only a local-mode
    session gets a folder of its own (see :func:`store_root`).
    """
    if _checkpoint_dir(spark):
        return
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured.rstrip("/") + "/checkpoints")
        return
    store_root(spark)
    if not _checkpoint_dir(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
