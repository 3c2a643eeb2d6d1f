"""The document by n-gram incidence matrix, held in blocks of n-grams.

A document's distinct n-gram hashes are dealt to blocks by their top bits.  For
each block, every Spark task writes few rows that pack many documents' entries
as bytes, so billions of entries shuffle as wide rows.  Each block is then
sorted on its own: n-grams that only one document has are dropped there, and
the others go back to the documents, packed by document bucket.

Where it only matters whether an earlier document has the n-gram, a task sends
the first of its own holders to the block and settles the others itself.  An
n-gram that a third of all documents hold then costs its block one entry for
each million entries read, not one for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm import words
from tripscope.llm.tables import give_back_memory, partitions

FLUSH_ENTRIES = 1_000_000
PACKED = "block int, bucket int, docs binary, counts binary, low binary, high binary"
ENTRIES = pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("grams", pa.binary()), ("extra", pa.binary())])


def block_bits(df: DataFrame) -> int:
    """Bits that number the blocks: at least twice as many blocks as the session has shuffle partitions."""
    return max(4, (2 * partitions(df.sparkSession) - 1).bit_length())


def bucket_of(docs: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each document id."""
    return ((docs ^ docs >> 7 ^ docs >> 17) % buckets).astype(np.int32)


def bucket_column(doc_id: Column, buckets: int) -> Column:
    """The same bucket as a column; 0 for null."""
    id = F.coalesce(doc_id, F.lit(0)).cast("long")
    return F.pmod(id.bitwiseXOR(F.shiftright(id, 7)).bitwiseXOR(F.shiftright(id, 17)), F.lit(buckets)).cast("int")


def row_grams(texts: pa.Array, n: int, lower: bool, whole_short: bool) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, in row order.

    With ``whole_short``, a text of fewer than ``n`` words has one entry, its whole word sequence.
    """
    for _, data, bounds in words.pieces(texts):
        hashes, counts = words.word_hashes(data, bounds, lower)
        grams, sizes = words.ngram_hashes(hashes, counts, n)
        at, word_at = np.append(0, np.cumsum(sizes)), np.append(0, np.cumsum(counts))
        for i, count in enumerate(counts):
            if 0 < count < n and whole_short:
                yield words.sequence_hash(hashes[word_at[i] : word_at[i + 1]]).reshape(1)
            else:
                yield np.unique(grams[at[i] : at[i + 1]])


def first_holders(docs: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries are the first of their n-gram by document, and which have an earlier document before them."""
    order = np.lexsort((docs, grams))
    docs, grams = docs[order], grams[order]
    new = np.append(True, grams[1:] != grams[:-1])[: len(grams)]
    first = docs[new][np.cumsum(new) - 1]
    firsts, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    firsts[order], later[order] = new, docs != first
    return firsts, later


def _packer(n: int, lower: bool, whole_short: bool, bits: int, buckets: int, sizes: bool, settle: bool):
    def flush(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        docs, counts = np.array(ids, np.int64), np.array([len(s) for s in sets], np.int64)
        grams = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        row = np.repeat(np.arange(len(docs), dtype=np.uint32), counts)
        rows = []
        if settle:
            firsts, later = first_holders(docs[row], grams)
            held = grams[later]
            for r in spread(docs[row[later]], held, np.zeros(len(held), np.uint8), buckets):
                rows.append((-1 - r["bucket"], r["bucket"], r["docs"], r["counts"], r["grams"], b""))
            row, grams = row[firsts], grams[firsts]
        block = (grams >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
        order = np.argsort(block, kind="stable")
        row, grams = row[order], grams[order]
        cuts = np.searchsorted(block[order], np.arange((1 << bits) + 1))
        for b in range(1 << bits):
            part = slice(cuts[b], cuts[b + 1])
            if cuts[b] < cuts[b + 1]:
                held, per_row = np.unique(row[part], return_counts=True)
                low, high = grams[part].astype(np.uint32), (grams[part] >> np.uint64(32)).astype(np.uint32)
                rows.append((b, 0, docs[held].tobytes(), per_row.astype(np.uint32).tobytes(), low.tobytes(), high.tobytes()))
        if sizes:  # the size of each document's set goes straight to its bucket
            bucket = bucket_of(docs, buckets)
            for b in np.unique(bucket):
                rows.append((-1 - int(b), int(b), docs[bucket == b].tobytes(), counts[bucket == b].astype(np.uint32).tobytes(), b"", b""))
        names = ["block", "bucket", "docs", "counts", "low", "high"]
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        sets: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc, grams in zip(batch.column(0).to_pylist(), row_grams(batch.column(1), n, lower, whole_short)):
                ids.append(doc)
                sets.append(grams)
                held += len(grams)
                if held >= FLUSH_ENTRIES:
                    yield flush(ids, sets)
                    ids, sets, held = [], [], 0
        if ids:
            yield flush(ids, sets)
        del ids, sets
        give_back_memory()

    return pack


def joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    """The packed values of several rows as one array."""
    return np.frombuffer(b"".join(v.as_py() for v in column), kind)


def spread(docs: np.ndarray, grams: np.ndarray, extra: np.ndarray, buckets: int) -> Iterator[dict]:
    """Entries packed as one row for each document bucket, documents together."""
    bucket = bucket_of(docs, buckets)
    order = np.lexsort((docs, bucket))
    docs, grams, extra, bucket = docs[order], grams[order], extra[order], bucket[order]
    for b in np.unique(bucket):
        part = slice(np.searchsorted(bucket, b), np.searchsorted(bucket, b, "right"))
        held, counts = np.unique(docs[part], return_counts=True)
        yield {
            "bucket": int(b),
            "docs": held.tobytes(),
            "counts": counts.astype(np.uint32).tobytes(),
            "grams": grams[part].tobytes(),
            "extra": extra[part].tobytes(),
        }


def _sorter(bits: int, buckets: int, choose: Callable):
    def sort(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py() if len(table) else 0
        if block < 0:  # sizes, or entries that are settled already
            rows = [
                {"bucket": r["bucket"], "docs": r["docs"], "counts": r["counts"], "grams": r["low"] or None, "extra": None}
                for r in table.to_pylist()
            ]
            return pa.Table.from_pylist(rows, ENTRIES)
        docs = np.repeat(joined(table["docs"], np.int64), joined(table["counts"], np.uint32))
        low, high = joined(table["low"], np.uint32), joined(table["high"], np.uint32)
        grams = low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32)
        order = np.lexsort((docs, grams))
        docs, grams = docs[order], grams[order]
        new = np.ones(len(docs), bool)  # a document given twice counts once
        new[1:] = (docs[1:] != docs[:-1]) | (grams[1:] != grams[:-1])
        docs, grams = docs[new], grams[new]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, np.int64)
        held = np.diff(np.append(starts, len(grams)))
        keep, extra = choose(docs, np.repeat(docs[starts], held), np.repeat(held, held))
        out = pa.Table.from_pylist(list(spread(docs[keep], grams[keep], extra[keep], buckets)), ENTRIES)
        del docs, low, high, grams, order, new, starts, held, keep, extra
        give_back_memory()
        return out

    return sort


def shared_entries(
    docs: DataFrame,
    n: int,
    choose: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    lower: bool = False,
    whole_short: bool = False,
    sizes: bool = False,
    settle: bool = False,
) -> DataFrame:
    """The entries that ``choose`` keeps, packed by document bucket.

    ``docs`` has ``doc_id`` (not null) and ``text``.  For the entries of a
    block, sorted by n-gram and document, ``choose`` gets the documents, the
    first document that holds the same n-gram and the number of its holders;
    it returns which entries to keep and a value for each.  An n-gram is named
    by its whole 64-bit hash.  With ``sizes``, rows without ``grams`` hold the
    number of distinct n-grams of every document.  With ``settle``,
    entries with an earlier holder in the same task are kept without asking
    ``choose``, which then sees only the first holder of each task; an entry may
    come twice if a document does.
    """
    bits, buckets = block_bits(docs), partitions(docs.sparkSession)
    packed = docs.select("doc_id", "text").mapInArrow(_packer(n, lower, whole_short, bits, buckets, sizes, settle), PACKED)
    schema = "bucket int, docs binary, counts binary, grams binary, extra binary"
    return packed.groupBy("block").applyInArrow(_sorter(bits, buckets, choose), schema)

