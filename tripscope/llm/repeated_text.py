"""Cutting passages that an earlier document already has.

Every run of 13 words is looked up among the runs of all documents (see
``incidence``): a run that also stands in a document with a smaller id is
repeated, and so is every word it covers.  Overlapping runs join, so whatever
stands in both documents over at least that length goes as one maximal span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.llm import words
from tripscope.llm.incidence import bucket_column, joined, shared_entries
from tripscope.llm.tables import give_back_memory, partitions, saved

BUCKET = "repeated_text_bucket"


def _earlier(docs: np.ndarray, first: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return docs != first, np.zeros(len(docs), np.uint8)


def covered(flags: np.ndarray, n: int, length: int) -> np.ndarray:
    """Which of ``length`` words lie in a flagged run; ``flags`` has one entry for each run of ``n`` words."""
    change = np.zeros(length + 1, np.int64)
    change[: len(flags)] += flags
    change[n : n + len(flags)] -= flags
    return np.cumsum(change[:length]) > 0


def _cutter(n: int, names: list[str], rejoin: bool, counts: bool):
    def cut(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        docs = docs.select(names).combine_chunks()
        owner = np.repeat(joined(repeated["docs"], np.int64), joined(repeated["counts"], np.uint32))
        grams = joined(repeated["grams"], np.uint64)
        order = np.lexsort((grams, owner))
        owner, grams = owner[order], grams[order]
        texts: list[str | None] = docs["text"].to_pylist()
        ids = docs["doc_id"].to_pylist()
        n_words, n_removed = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for first, data, bounds in words.pieces(docs["text"]):
            hashes, sizes = words.word_hashes(data, bounds)
            runs, run_sizes = words.ngram_hashes(hashes, sizes, n)
            at = np.append(0, np.cumsum(run_sizes))
            n_words[first : first + len(sizes)] = sizes
            for i, size in enumerate(sizes.tolist()):
                row, gone = first + i, None
                if ids[row] is not None:
                    own = grams[np.searchsorted(owner, ids[row]) : np.searchsorted(owner, ids[row], "right")]
                    if len(own):
                        gone = covered(np.isin(runs[at[i] : at[i + 1]], own), n, size)
                        n_removed[row] = gone.sum()
                if n_removed[row] or rejoin:
                    kept = (texts[row] or "").encode().split()
                    if n_removed[row]:
                        kept = [w for w, g in zip(kept, gone.tolist()) if not g]
                    texts[row] = b" ".join(kept).decode()
        at = names.index("text")
        out = docs.set_column(at, "text", pa.array(texts, pa.string()))
        if counts:
            out = out.append_column("n_words", pa.array(n_words)).append_column("n_removed", pa.array(n_removed))
        texts.clear()
        give_back_memory()
        return out

    return cut


def cut_repeats(docs: DataFrame, n: int = 13, rejoin: bool = False, counts: bool = False) -> DataFrame:
    """``docs`` without the words that lie in a run of ``n`` words of a document with a smaller ``doc_id``.

    Runs are judged on the texts as given.  A changed text has its words joined
    by single spaces, as has every text with ``rejoin``; otherwise other texts
    stay as they are.  ``counts`` adds ``n_words`` and ``n_removed``.
    Repeated rows of one document do not count as earlier; rows without an id
    neither lose words nor count for others, and a null text has no words.
    """
    buckets = partitions(docs.sparkSession)
    rows = docs.where(F.col("doc_id").isNotNull())
    repeated = saved(shared_entries(rows, n, _earlier, settle=True).select("bucket", "docs", "counts", "grams"), "repeated-runs")
    schema = T.StructType(list(docs.schema.fields))
    if counts:
        schema = schema.add("n_words", "long").add("n_removed", "long")
    dealt = docs.withColumn(BUCKET, bucket_column(F.col("doc_id"), buckets))
    cut = _cutter(n, docs.columns, rejoin, counts)
    return dealt.groupBy(BUCKET).cogroup(repeated.groupBy("bucket")).applyInArrow(cut, schema)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Word counts of every document and the digest of what is left of it."""
    kept = cut_repeats(docs.select("doc_id", "text"), rejoin=True, counts=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
