"""Alignment of the tokens that two tokenizers make of the same text.

Which bytes a token covers is a row of a sparse matrix.  The product of one
tokenizer's matrix with the transpose of the other's counts the bytes that two
tokens share.  Where tokens of both sides end at the same byte, the text is cut
into groups; the product of the matrices that say which tokens close which
group links them.  One of two linked tokens is the end of the other, so the
two vocabularies alone bound the number of linked id pairs, whatever the corpus.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.bpe import WORDS
from tripscope.llm.tables import saved

SLICE_TOKENS = 100_000
CHUNK_CHARS = 1 << 20
HELD_PAIRS = 4_000_000
LONG_GAP = regex.compile(r"\p{White_Space}{1000,}")


class Csr(NamedTuple):
    """A sparse 0/1 matrix: row ``i`` has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each one."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def covering(lengths: np.ndarray) -> Csr:
    """Tokens by bytes, for tokens that follow each other."""
    starts = np.append(0, np.cumsum(lengths))
    return Csr(starts, np.arange(starts[-1]))


def transposed(m: Csr, width: int) -> Csr:
    """``m``, which has ``width`` columns, with rows and columns exchanged."""
    order = np.argsort(m.columns, kind="stable")
    return Csr(np.append(0, np.cumsum(np.bincount(m.columns, minlength=width))), m.rows()[order])


def product(a: Csr, b: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the entries of ``a`` times ``b``, row by row.

    A row of the product is the sum of those rows of ``b`` that the row of ``a`` names.
    """
    widths = np.diff(b.starts)[a.columns]
    ends = np.cumsum(widths)
    place = np.repeat(b.starts[a.columns] - ends + widths, widths) + np.arange(ends[-1] if len(ends) else 0)
    rows, columns = np.repeat(a.rows(), widths), b.columns[place]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    if not (columns[1:] >= columns[:-1])[~(rows[1:] != rows[:-1])].all():
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
        new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    first = np.flatnonzero(new)
    return rows[first], columns[first], np.diff(np.append(first, len(rows)))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, and how many: places in ``a`` and ``b``, which cover the same bytes.

    Tokens are given by where they end.  Those of ``a`` are multiplied in slices, so memory stays small for long texts.
    """
    found = []
    for begin in range(0, len(a_ends), SLICE_TOKENS):
        ends = a_ends[begin : begin + SLICE_TOKENS]
        low, high = a_ends[begin - 1] if begin else 0, ends[-1]
        first, last = np.searchsorted(b_ends, low, "right"), np.searchsorted(b_ends, high) + 1
        a = covering(np.diff(ends, prepend=low))
        b = covering(np.diff(np.minimum(b_ends[first:last], high), prepend=low))
        rows, columns, shared = product(a, transposed(b, high - low))
        found.append((rows + begin, columns + first, shared))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def closing(is_end: np.ndarray) -> Csr:
    """Tokens by groups: each group's last token."""
    return Csr(np.append(0, np.cumsum(is_end)), np.arange(int(is_end.sum())))


def end_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens that end at the same byte; each closes a group of tokens that cover the same bytes."""
    a, b, _ = overlaps(a_ends, b_ends)
    together = a_ends[a] == b_ends[b]
    closes_a, closes_b = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    closes_a[a[together]], closes_b[b[together]] = True, True
    a, b, _ = product(closing(closes_a), transposed(closing(closes_b), int(closes_b.sum())))
    return a, b


class Tokenizers:
    """A byte-level vocabulary of merge ranks (a) and a piece vocabulary (b), with the bytes of each token."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        made = lambda name, pattern: tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})
        self.words, self.gaps = made("words", WORDS.pattern), made("gaps", r"[\s\S]+")
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.a_bytes[rank] = token
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        ]
        self.lengths = [np.array([len(t) for t in tokens], np.int64) for tokens in (self.a_bytes, self.b_bytes)]

    def a(self, text: str) -> list[int]:
        """Ids of the byte-level tokens.  Very long white space, on which the word pattern would fail, is one word of its own."""
        ids, begin = [], 0
        for gap in LONG_GAP.finditer(text):
            end = gap.end() if gap.end() == len(text) else gap.end() - 1  # the last sign may belong to the next word
            ids += self.words.encode_ordinary(text[begin : gap.start()]) + self.gaps.encode_ordinary(text[gap.start() : end])
            begin = end
        return ids + self.words.encode_ordinary(text[begin:])

    def both(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Tokens of each text after a space; none if either side does not give back its bytes."""
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1)):
            a, whole = self.a(f" {text}") if text else [], f" {text}".encode()
            same = text and b"".join(map(self.a_bytes.__getitem__, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b))
            yield (a, b) if same else ([], [])


def group_lists(a_ids: np.ndarray, b_ids: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all tokens group by group, first ``a`` then ``b``, and the sign after each: 0 ``,``, 1 ``|``, 2 ``;``."""
    a_place = np.arange(len(a_ids)) + np.append(0, b_last + 1)[np.searchsorted(a_last, np.arange(len(a_ids)))]
    b_place = np.arange(len(b_ids)) + (a_last + 1)[np.searchsorted(b_last, np.arange(len(b_ids)))]
    ids, signs = (np.zeros(len(a_ids) + len(b_ids), np.int64) for _ in range(2))
    ids[a_place], ids[b_place] = a_ids, b_ids
    signs[a_place[a_last]], signs[b_place[b_last]] = 1, 2
    return ids, signs


FIGURES = "n_a long, n_b long, n_groups long, groups_sha256 string, pairs binary"


def _aligner(files):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*files.value)
        size = max(map(len, tokenizers.lengths))
        written = [f"{i}{sign}".encode() for sign in ",|;" for i in range(size)]

        def aligned(texts: list[str]) -> Iterator[tuple]:
            sides = list(zip(*tokenizers.both(texts)))
            counts = [np.array([len(ids) for ids in side]) for side in sides]
            ids = [np.fromiter((i for side_ids in side for i in side_ids), np.int64, n.sum()) for side, n in zip(sides, counts)]
            a, b = end_links(*(np.cumsum(lengths[i]) for lengths, i in zip(tokenizers.lengths, ids)))
            listed, signs = group_lists(*ids, a, b)
            codes = (listed + size * signs).tolist()
            pairs = ids[0][a] * len(tokenizers.b_bytes) + ids[1][b]
            ends_a, ends_b = map(np.cumsum, counts)
            links = np.searchsorted(a, ends_a)
            for i, (n_a, n_b, end) in enumerate(zip(*counts, links)):
                begin, last = links[i - 1] if i else 0, ends_a[i] + ends_b[i]
                groups = b"".join(map(written.__getitem__, codes[last - n_a - n_b : last]))[:-1]
                yield n_a, n_b, end - begin, hashlib.sha256(groups).hexdigest() if n_a else "", pairs[begin:end].astype(np.uint32).tobytes()

        for batch in batches:
            texts, begin = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()], 0
            while begin < len(texts):
                end, chars = begin, 0
                while end < len(texts) and chars < CHUNK_CHARS:
                    chars, end = chars + len(texts[end]), end + 1
                names = [f.split()[0] for f in FIGURES.split(", ")]
                types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*aligned(texts[begin:end])), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), *columns], names=["doc_id", *names])
                begin = end

    return align


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many links of a task hold each pair."""
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(np.concatenate([*waiting, np.zeros(0, np.uint32)]), return_counts=True)
        both, at = np.unique(np.concatenate([pairs, new.astype(np.int64)]), return_inverse=True)
        return both, np.bincount(at, np.concatenate([counts, n]), len(both)).astype(np.int64)

    for batch in batches:
        waiting += [np.frombuffer(p, np.uint32) for p in batch.column(0).to_pylist()]
        if sum(map(len, waiting)) > HELD_PAIRS:
            pairs, counts = merged()
            waiting.clear()
    pairs, counts = merged()
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "links"])


def _scorer(known):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = known.value
        for batch in batches:
            names = batch.schema.names
            packed = batch.column(names.index("pairs")).to_pylist()
            at = np.searchsorted(pairs, np.frombuffer(b"".join(packed), np.uint32))
            ends = np.append(0, np.cumsum([len(p) // 4 for p in packed]))
            sums = [np.append(0, np.cumsum(v[at]))[ends] for v in (best.astype(np.int64), links)]
            columns = [batch.column(i) for i, name in enumerate(names) if name != "pairs"]
            new = [pa.array(np.diff(s)) for s in sums]
            yield pa.RecordBatch.from_arrays([*columns, *new], names=[*[n for n in names if n != "pairs"], "n_best", "count_sum"])

    return score


def align_documents(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, one row for each row of ``docs``.

    ``ranks`` is the path of a byte-level vocabulary of merge ranks, ``pieces``
    that of a piece model that puts a space before a text.  ``n_a`` and ``n_b``
    count a text's tokens, ``n_groups`` its shortest groups of tokens that cover
    the same bytes, ``n_links`` the pairs of tokens that end together.
    ``count_sum`` adds up how many links of the corpus hold each link's pair of
    ids, and ``n_best`` counts links whose pair is the most frequent one of its
    ``b`` id.  ``groups_sha256`` is a digest of the groups.  Null and empty
    texts, and those that a tokenizer changes, have no tokens.
    """
    context = docs.sparkSession.sparkContext
    files = []
    for path in (ranks, pieces):
        with open(path, "rb") as f:
            files.append(f.read())
    widths = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size(), len(files[0].splitlines())
    if widths[0] * (widths[1] + 1) >= 1 << 32:
        raise ValueError("the vocabularies are too large for pairs of 32 bits")
    aligned = docs.select("doc_id", "text").mapInArrow(_aligner(context.broadcast(tuple(files))), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FIGURES}")
    aligned = saved(aligned, "aligned-tokens")
    counts = aligned.select("pairs").mapInArrow(_pair_counts, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    highest = F.max("links").over(Window.partitionBy(F.col("pair") % widths[0]))
    known = counts.select("pair", "links", (F.col("links") == highest).alias("best")).toPandas().sort_values("pair")
    arrays = tuple(known[c].to_numpy() for c in ("pair", "links", "best"))
    figures = ", ".join(f for f in FIGURES.split(", ") if not f.startswith("pairs"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {figures}, n_best long, count_sum long"
    scored = aligned.mapInArrow(_scorer(context.broadcast(arrays)), schema)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
