"""Order MinHash fingerprints, built from SQL functions only.

A text becomes its overlapping word pairs, each numbered by how often it has
come before, so that repeats differ.  Hashes of these spread them over 64
buckets.  Each bucket keeps its two smallest hashes, puts them in the order in
which they stand in the text, and hashes that sequence; one that holds a single
pair takes the first of the next bucket as well.  Two texts share such a
component when they share both pairs in the same order, so the fingerprint
follows edit distance and not just the set of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.tables import partitions

SPACE = "[\\x20\\x09-\\x0D]+"
BUCKET_BITS = 6
POSITION = (1 << 24) - 1  # a packed value ends in the 24 bits of a word position
FIRST_ID = -(1 << 63)


def add_components(df: DataFrame, text: str, column: str) -> DataFrame:
    """``df`` with the fingerprint components of ``text`` in ``column``, an array of long.

    A component holds its bucket above 32 bits of hash.  A text with fewer than
    two words has one component; null counts as the empty text.  Beyond 16
    million words, the order within a bucket is that of the low position bits.
    """
    words, pairs, starts, numbered, picks = (f"{column}_{x}" for x in ("words", "pairs", "starts", "numbered", "picks"))
    high = lambda v: F.shiftright(v, 24)
    bucket = lambda v: F.shiftright(v, 64 - BUCKET_BITS)
    pack = lambda h, position: h.bitwiseAND(~POSITION).bitwiseOR(position.bitwiseAND(POSITION))
    at = lambda array, i: F.get(F.col(array), i)

    def pair(i: Column) -> Column:
        return pack(F.xxhash64(at(words, i), at(words, i + 1)), i.cast("long"))

    def run(start: Column, k: Column) -> Column:
        """The equal pairs from ``start`` on in sorted order, each hashed with its number."""
        end = F.coalesce(at(starts, k + 1), F.size(pairs)) - 1
        number = lambda i: pack(F.xxhash64(high(at(pairs, start)), i - start), at(pairs, i))
        return F.transform(F.sequence(start, end), number)

    def component(v: Column, k: Column) -> Column:
        other = F.coalesce(at(picks, k + 1), at(picks, F.lit(0)))
        in_order = v.bitwiseAND(POSITION) < other.bitwiseAND(POSITION)
        tupled = F.when(in_order, F.xxhash64(high(v), high(other))).otherwise(F.xxhash64(high(other), high(v)))
        own = F.shiftleft(bucket(v).bitwiseAND((1 << BUCKET_BITS) - 1), 32).bitwiseOR(tupled.bitwiseAND(0xFFFFFFFF))
        return F.when((k == 0) | (bucket(at(picks, k - 1)) != bucket(v)), own)

    first = lambda i: (i == 0) | (high(at(pairs, i)) != high(at(pairs, i - 1)))
    two = lambda v, i: (i < 2) | (bucket(at(numbered, i - 2)) != bucket(v))
    return (
        df.withColumn(words, F.split(F.coalesce(F.col(text), F.lit("")), SPACE))
        .withColumn(pairs, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0))), pair)))
        .withColumn(starts, F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), first))
        .withColumn(numbered, F.sort_array(F.flatten(F.transform(starts, run))))
        .withColumn(picks, F.filter(numbered, two))
        .withColumn(column, F.array_compact(F.transform(picks, component)))
        .drop(words, pairs, starts, numbered, picks)
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal components among the buckets that either fingerprint fills, 0 to 1."""
    filled = F.array_distinct(F.transform(F.concat(a, b), lambda v: F.shiftright(v, 32)))
    return F.size(F.array_intersect(a, b)) / F.size(filled)


def as_text(components: Column) -> Column:
    """A fingerprint as a string of ten hexadecimal digits for each component."""
    return F.array_join(F.transform(components, lambda v: F.lpad(F.hex(v), 10, "0")), "")


def with_next(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """``df`` with values of the row that follows by ascending ``key``; the first follows the last.

    ``columns`` maps each new column to the one it takes.  Rows are dealt to
    ranges of the key, and the first row of a range also stands at the end of
    the range before, so each range is sorted on its own.  A null key comes first.
    """
    n = partitions(df.sparkSession)
    at = F.coalesce(F.col(key), F.lit(FIRST_ID))
    shares = F.array(*[F.lit(i / n) for i in range(n)])
    found = df.select(F.percentile_approx(at, shares, F.lit(100 * n))).first()[0]
    starts = sorted(set(found or [0]))
    begins = F.array(*[F.lit(s).cast("long") for s in starts])
    own = F.size(F.filter(begins, lambda s: s <= at))
    before = F.when(own == 1, F.lit(len(starts))).otherwise(own - 1)
    places = F.array(F.struct(own.alias("range"), F.lit(0).alias("guard")))
    guard = F.array(F.struct(before.alias("range"), F.lit(1).alias("guard")))
    dealt = df.withColumn("place", F.explode(F.when(F.array_contains(begins, at), F.concat(places, guard)).otherwise(places)))
    order = Window.partitionBy("place.range").orderBy("place.guard", at)
    return (
        dealt.select("*", *[F.lead(c).over(order).alias(new) for new, c in columns.items()])
        .where("place.guard = 0")
        .drop("place")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    The edited text ends in the start of the next document instead of its own
    last quarter.  ``near_edited`` compares a document with its edited text,
    ``near_next`` with the next document.  A null text counts as empty.  Repeated
    rows each give a row, and follow each other.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    rows = with_next(add_components(rows, "text", "own"), "doc_id", {"next_text": "text", "next": "own"})
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - quarter), F.substring(F.col("next_text"), F.lit(1), quarter))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited_text"), "own", "next")
    return add_components(rows, "edited_text", "edited").select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited_text"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
