"""Reading raw trip files and text into DataFrames."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.time import utc_wall_clock
from tripscope.schema import RAW_TRIP_SCHEMA

log = logging.getLogger(__name__)

_TYPE_NAMES = {
    T.IntegerType(): "int",
    T.LongType(): "bigint",
    T.DoubleType(): "double",
    T.FloatType(): "float",
    T.StringType(): "string",
    T.TimestampType(): "timestamp",
    T.TimestampNTZType(): "timestamp_ntz",
    T.BooleanType(): "boolean",
    T.ShortType(): "smallint",
    T.ByteType(): "tinyint",
}


def type_name(dt: T.DataType) -> str:
    """Short SQL name of a column type (int, bigint, double, string, timestamp, ...)."""
    return _TYPE_NAMES.get(dt, dt.simpleString())


def scan_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a Parquet file or folder (or several) as one table."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def scan_text(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every line of every text file under ``path`` as ``value``, optionally filtered by file name."""
    reader = spark.read.option("wholetext", False)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path)


def _find(df: DataFrame, name: str) -> str | None:
    lowered = name.lower()
    for c in df.columns:
        if c.lower() == lowered:
            return c
    return None


def conform_raw_trips(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast one raw trip file to the standard 19-column schema.

    Column names match regardless of case (``airport_fee`` fills
    ``Airport_fee``).  Codes stored as bigint become int, whole doubles
    become bigint, and instant timestamps become their UTC wall-clock
    reading; nulls stay null, and a value the standard type cannot hold
    (NaN or out of range) becomes null.  A missing standard column is an
    error.  Columns in ``keep`` follow unchanged.
    """
    cols = []
    for field in RAW_TRIP_SCHEMA.fields:
        found = _find(df, field.name)
        if found is None:
            raise ValueError(f"raw trip file lacks column {field.name!r}; found {df.columns}")
        src = df.schema[found].dataType
        col = F.col(f"`{found}`")
        if isinstance(field.dataType, T.TimestampNTZType) and isinstance(src, T.TimestampType):
            col = utc_wall_clock(col)
        elif src != field.dataType:
            col = col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols, *keep)


def month_file_name(dataset: str, year: int, month: int) -> str:
    """The file name of one month of a data set, e.g. ``yellow_tripdata_2023-07.parquet``."""
    return f"{dataset}{year:04d}-{month:02d}.parquet"


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when no file is there."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def scan_monthly_files(
    spark: SparkSession,
    files: Iterable[tuple[str, str]],
) -> tuple[DataFrame, list[str]]:
    """Read the chosen monthly files into one standard-schema table.

    ``files`` pairs a month label with its path.  A month whose file does not
    exist is reported (returned and logged) and skipped.  Each file is cast
    to the standard schema before the union, because schema merging does not
    reconcile numeric types.
    """
    frames: list[DataFrame] = []
    missing: list[str] = []
    for label, path in files:
        found = read_if_present(spark, path)
        if found is None:
            log.warning("no raw trip file for %s at %s; skipped", label, path)
            missing.append(label)
            continue
        frames.append(conform_raw_trips(found))
    if not frames:
        raise FileNotFoundError(f"none of the requested months has a file: {missing}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, missing


def check_raw_schema(spark: SparkSession, sources: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One row per source and standard column: the matching column and its type.

    ``matches`` is true only when the name and the type are identical.  Only
    file footers are read; no data is scanned.
    """
    rows = []
    for source, df in sources:
        for field in RAW_TRIP_SCHEMA.fields:
            found = _find(df, field.name)
            found_type = type_name(df.schema[found].dataType) if found else None
            rows.append(
                (
                    source,
                    field.name,
                    found,
                    found_type,
                    found == field.name and found_type == type_name(field.dataType),
                )
            )
    schema = "source_table string, column_name string, found_name string, found_type string, matches boolean"
    return spark.createDataFrame(rows, schema)


def require_standard_columns(df: DataFrame, source: str) -> None:
    """Stop the load of a file that lacks a standard column."""
    lacking = [f.name for f in RAW_TRIP_SCHEMA.fields if _find(df, f.name) is None]
    if lacking:
        raise ValueError(f"{source}: missing standard trip columns {lacking}")


def ingest_to_lake(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Land raw input in the lake, failing and changing nothing if ``target`` exists."""
    df.write.mode("errorifexists").format(fmt).save(target)


def scan_monthly_dataset(
    spark: SparkSession,
    base: str,
    datasets: Sequence[str],
    years: Sequence[int],
    months: Sequence[int],
) -> tuple[DataFrame, list[str]]:
    """Read ``{base}/{dataset}{year}-{month}.parquet`` for every combination.

    Missing files are reported and skipped; each file is conformed to the
    standard schema before the union.
    """
    files = [
        (f"{d}{y:04d}-{m:02d}", f"{base.rstrip('/')}/{month_file_name(d, y, m)}")
        for d in datasets
        for y in years
        for m in months
    ]
    return scan_monthly_files(spark, files)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``word<TAB>count`` lines back as ``word, count`` (split at the first tab)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.substring_index(F.col("value"), "\t", 1).alias("word"),
        F.substring(F.col("value"), F.instr(F.col("value"), "\t") + 1, 1 << 30).cast("long").alias("count"),
    )
