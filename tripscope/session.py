"""Where jobs keep the tables they write between steps.

Intermediate tables go under the shared folder the cluster names in
``spark.checkpoint.dir``.  A local session without that setting keeps them below
its warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set for local sessions only when unset."""
    context = spark.sparkContext
    if context.getCheckpointDir():  # a folder of its own below the one that was set
        return context.getCheckpointDir().rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for the tables they write between steps")
    context.setCheckpointDir(root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    return checkpoint_root(spark)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing is ever reused or removed."""
    return f"{checkpoint_root(spark)}/tripscope/{job}/{uuid.uuid4().hex}"


def published_root(spark: SparkSession) -> str:
    """Where published tables and fitted models live, so that a later run replaces them and others find them.

    The session's ``spark.tripscope.published``, or else one fixed folder below
    the checkpoint folder.
    """
    return spark.conf.get("spark.tripscope.published", None) or f"{checkpoint_root(spark)}/tripscope/published"


def table_path(folder: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
