"""Tables that a job writes once and reads back, so that later steps start from files."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripscope.session import new_run_folder, table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a table folder."""
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below the session's checkpoint folder and read back.

    Later steps then read finished files: nothing is computed twice, and a
    lost executor costs only the tasks it was running.
    """
    path = f"{new_run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Return freed memory to the system; for the end of tasks, since Python workers live on and share an executor's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which grows with the data a cluster is set up for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
