"""Where jobs write their stage tables.

Jobs that persist intermediate or final tables write below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  The setting is read from the session;
only a local session without it gets a fresh private folder, so tests and laptops work
without configuration while a cluster always writes to shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="foldwise-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing in it exists before the run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/foldwise/{job}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_parent(path: str) -> None:
    """Create the parent folder of a local path (remote stores need no folders)."""
    if is_local_path(path):
        os.makedirs(os.path.dirname(path.replace("file://", "")) or ".", exist_ok=True)
