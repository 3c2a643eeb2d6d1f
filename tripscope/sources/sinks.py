"""Writers: Parquet tables, headerless TSV word counts and JDBC warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.session import new_run_folder


def metrics_table(spark: SparkSession, rows: Sequence[tuple], schema: str | T.StructType) -> DataFrame:
    """A small driver-side result (model metrics) as a table with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), compression: str | None = None) -> None:
    """Replace the Parquet table at ``path``, compressed as the session says unless told; vector columns are kept as vectors."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below the session's checkpoint folder and read back.

    Later steps then read finished files: nothing is computed twice, and a
    lost executor costs only the tasks it was running.
    """
    path = f"{new_run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sink_tsv(df: DataFrame, path: str, word: str = "word", count: str = "count") -> None:
    """Write headerless ``word<TAB>count`` lines; fails if ``path`` exists.

    Rows keep the DataFrame's order: a sorted input gives part files whose
    concatenation is sorted.
    """
    lines = df.select(F.concat_ws("\t", F.col(word), F.col(count).cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(path)


def quote_table(name: str) -> str:
    """Quote a warehouse table name so hyphens and case survive."""
    return '"' + name.replace('"', '""') + '"'


def sink_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batchsize: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Replace a warehouse table over JDBC.

    The name is quoted, credentials come from the caller's ``properties`` and
    ``batchsize`` / ``num_partitions`` bound the load on the database.
    """
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", quote_table(table))
    writer = writer.option("batchsize", str(batchsize))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
