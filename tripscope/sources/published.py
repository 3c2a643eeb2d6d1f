"""Tables that are replaced as a whole while others read them.

Plain Parquet folders have no atomic switch, so what is published has two
places.  New content goes to the place that holds the older one, and counts only
once a one-row note beside it, written last, says so.  Readers take the place
with the higher number, which stays whole during the next replacement; a stop in
the middle leaves the content before it.

Several tables can be published together: one note then puts all of them in
place.  A table can also be made of parts, such as one for each month, that many
jobs write; every part has notes of its own.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from tripscope.sources.files import read_if_present
from tripscope.sources.sinks import sink_parquet

NOTE = "part string, number bigint, place int, origin string, edition bigint"
ROWS = "rows"


def _notes(spark: SparkSession, pattern: str) -> list[Row]:
    """The notes at ``pattern``, read once more if one was just being replaced."""
    for last_try in (False, True):
        try:
            found = read_if_present(spark, pattern, NOTE)
            return found.collect() if found else []
        except PySparkException:
            if last_try:
                raise
    return []


def _latest(notes: list[Row]) -> Row | None:
    return max(notes, key=lambda note: note["number"], default=None)


@dataclass(frozen=True)
class Version:
    """Content that does not count yet, to be put in place once it is written in full."""

    spark: SparkSession
    folder: str
    note: tuple[str, int, int, str | None, int]

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table of this version and return it read back, for tables that derive from it.

        Random ids fill most of the trip tables; zstd halves them, while Spark's
        default compression leaves them as they are.
        """
        path = f"{self.folder}/content-{self.note[2]}/{name}"
        sink_parquet(df, path, compression="zstd")
        return self.spark.read.parquet(path)

    def put_in_place(self) -> None:
        """Make this what readers find; all its tables change at once."""
        note = self.spark.createDataFrame([self.note], NOTE)
        sink_parquet(note.coalesce(1), f"{self.folder}/note-{self.note[2]}")


def next_version(spark: SparkSession, folder: str, origin: str | None = None) -> Version:
    """The next version of what is published at ``folder``, with no table written yet."""
    latest = _latest(_notes(spark, f"{folder}/note-*"))
    number, place = (0, 0) if latest is None else (latest["number"] + 1, 1 - latest["place"])
    return Version(spark, folder, ("", number, place, origin, 0))


def write_version(tables: Mapping[str, DataFrame], folder: str, origin: str | None = None) -> Version:
    """Write ``tables`` as the next version of what is published at ``folder``, for ``Version.put_in_place``."""
    version = next_version(next(iter(tables.values())).sparkSession, folder, origin)
    for name, df in tables.items():
        version.write(name, df)
    return version


def read_version(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """The current tables of what is published at ``folder``, all of the same version.

    They stay readable while the next version is written and put in place, until
    the one after that is written.
    """
    latest = _latest(_notes(spark, f"{folder}/note-*"))
    if latest is None:
        raise FileNotFoundError(f"nothing has been published at {folder}")
    return {name: spark.read.parquet(f"{folder}/content-{latest['place']}/{name}") for name in names}


def replace_published(df: DataFrame, table: str, origin: str | None = None) -> None:
    """Make ``df`` the content of ``table``.

    ``origin`` names where the content comes from, such as one micro-batch of a
    stream.  Nothing is written if the current content has the same origin, so
    a step that runs again after a failure does no harm.
    """
    latest = _latest(_notes(df.sparkSession, f"{table}/note-*"))
    if latest is None or origin is None or latest["origin"] != origin:
        write_version({ROWS: df}, table, origin).put_in_place()


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The current content of ``table``; fails if nothing has been published."""
    return read_version(spark, table, [ROWS])[ROWS]


def _latest_parts(spark: SparkSession, table: str) -> dict[str, Row]:
    """The latest note of every part, those included that a replacement of the whole table has ended."""
    notes: dict[str, list[Row]] = {}
    for note in _notes(spark, f"{table}/*/note-*"):
        notes.setdefault(note["part"], []).append(note)
    return {part: _latest(found) for part, found in notes.items()}


def replace_part(df: DataFrame, table: str, part: str, alone: bool = False) -> None:
    """Make ``df`` the part ``part`` of ``table``, or with ``alone`` all of the table.

    Other parts are not touched, so several jobs can write parts at once; none
    should while a table is replaced as a whole.
    """
    latest = _latest_parts(df.sparkSession, table)
    edition = max((note["edition"] for note in latest.values()), default=0) + alone
    number, place = (latest[part]["number"] + 1, 1 - latest[part]["place"]) if part in latest else (0, 0)
    sink_parquet(df, f"{table}/{part}/content-{place}")
    Version(df.sparkSession, f"{table}/{part}", (part, number, place, None, edition)).put_in_place()


def read_parts(spark: SparkSession, table: str) -> DataFrame:
    """All parts of ``table`` together; fails if there are none."""
    latest = _latest_parts(spark, table)
    if not latest:
        raise FileNotFoundError(f"nothing has been published at {table}")
    edition = max(note["edition"] for note in latest.values())
    current = {part: note["place"] for part, note in sorted(latest.items()) if note["edition"] == edition}
    return spark.read.parquet(*[f"{table}/{part}/content-{place}" for part, place in current.items()])
