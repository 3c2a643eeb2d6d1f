"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Text streams through in chunks that end where no word can go on.  Within a
word, a token is stable once no later byte can change it.  No token is longer
than the longest result of the merge list, so every later encoding breaks
somewhere in the last that many bytes.  Once the encodings up to all of
these places share their first tokens, those are emitted and forgotten: the
transducer never holds more than this lookahead and the tokens still in doubt.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.tables import give_back_memory

#: The split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
GAP = regex.compile(r"(?<=\S)\s")
CHUNK_CHARS = 1 << 16
CACHED_WORDS = 250_000
ID_BITS = 24
NO_MERGE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 signs stand for themselves; the other bytes have the letters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Bpe(dict):
    """A byte-level vocabulary with its merges; as a dict, a bounded cache from words to packed token ids."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.ids = {as_bytes(t): i for t, i in vocabulary.items()}
        self.bytes_of = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.merges: dict[int, int] = {}  # pair of ids -> rank and id of the result
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocabulary[a] << ID_BITS | vocabulary[b]] = rank << ID_BITS | vocabulary[a + b]
        self.lookahead = max(map(len, self.ids))
        self.splits = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.fits: dict[tuple[int, int], bool] = {}

    def merged(self, word: bytes) -> list[int]:
        """The tokens of a word that is wholly in view: the first merge of the list that applies, leftmost, until none does."""
        get = self.merges.get
        parts = [self.single[b] for b in word]
        found = [get(a << ID_BITS | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while found and (best := min(found)) != NO_MERGE:
            i = found.index(best)
            token = parts[i] = best & (1 << ID_BITS) - 1
            del parts[i + 1], found[i]
            if i:
                found[i - 1] = get(parts[i - 1] << ID_BITS | token, NO_MERGE)
            if i < len(found):
                found[i] = get(token << ID_BITS | parts[i + 1], NO_MERGE)
        return parts

    def adjacent(self, a: int, b: int) -> bool:
        """Whether ``b`` may follow ``a``: their bytes alone encode to just these two."""
        if (a, b) not in self.fits:
            if len(self.fits) >= CACHED_WORDS:
                self.fits.clear()
            self.fits[a, b] = self.merged(self.bytes_of[a] + self.bytes_of[b]) == [a, b]
        return self.fits[a, b]

    def stream(self, word: bytes) -> Iterator[int]:
        """The tokens of a word of any length, each as soon as it is stable.

        ``last`` has the last token of the encoding up to each place that may
        still matter; following these back gives that encoding whole.
        """
        last: dict[int, int] = {}
        begin_of = lambda end: end - len(self.bytes_of[last[end]])
        done = 0
        for end in range(1, len(word) + 1):
            for begin in range(max(done, end - self.lookahead), end):
                token = self.ids.get(word[begin:end])
                if token is not None and (begin not in last or self.adjacent(last[begin], token)):
                    last[end] = token
                    break
            if end - done >= 4 * self.lookahead or end == len(word):
                open_ends = {end} if end == len(word) else set(range(max(done, end - self.lookahead), end + 1))
                while len(open_ends) > 1:  # back to where all of these encodings meet
                    latest = max(open_ends)
                    open_ends.remove(latest)
                    open_ends.add(begin_of(latest))
                stable = at = open_ends.pop()
                tokens = []
                while at > done:
                    tokens.append(last[at])
                    at = begin_of(at)
                yield from reversed(tokens)
                done = stable
                last = {place: token for place, token in last.items() if place >= done}

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        if len(data) > self.lookahead:
            return np.fromiter(self.stream(data), np.int32).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        packed = self[word] = array("i", self.merged(data)).tobytes()
        return packed

    def _plain(self, text: str) -> Iterator[bytes]:
        begin = 0
        while begin < len(text):
            gap = GAP.search(text, begin + CHUNK_CHARS) if len(text) - begin > CHUNK_CHARS else None
            end = gap.start() if gap else len(text)
            yield b"".join(map(self.__getitem__, WORDS.findall(text[begin:end])))
            begin = end

    def encode(self, text: str) -> bytes:
        """The token ids of a text, packed as 32-bit integers.  Special tokens in the text are recognised."""
        if self.splits is None or self.splits.search(text) is None:
            return b"".join(self._plain(text))
        out, begin = [], 0
        for found in self.splits.finditer(text):
            out += [*self._plain(text[begin : found.start()]), np.int32(self.special[found[0]]).tobytes()]
            begin = found.end()
        return b"".join([*out, *self._plain(text[begin:])])

    def decode(self, ids: list[int]) -> str:
        """The text of token ids.

        Bytes wait in the decoder until their character is complete; bytes that
        no character can begin or go on with become U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        out = []
        for i in range(0, len(ids), CHUNK_CHARS):
            out.append(decoder.decode(b"".join(map(self.bytes_of.__getitem__, ids[i : i + CHUNK_CHARS]))))
        return "".join([*out, decoder.decode(b"", True)])


def _id_lists(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(ends), values)


def _coder(definition, encodes: bool, decodes: bool):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Bpe(definition.value)  # for this task only, so that an idle worker holds no words
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                names, columns = list(part.schema.names), list(part.columns)
                if encodes:
                    columns.append(_id_lists([bpe.encode(t or "") for t in columns[names.index("text")].to_pylist()]))
                    names.append("token_ids")
                if decodes:
                    ids = columns[names.index("token_ids")]
                    columns.append(pa.array([bpe.decode(i.values.to_numpy().tolist() if i.is_valid else []) for i in ids], pa.string()))
                    names.append("decoded")
                yield pa.RecordBatch.from_arrays(columns, names=names)
            give_back_memory()

    return code


def _definition(df: DataFrame, tokenizer: str):
    """The tokenizer file as a broadcast string; a vocabulary is a few megabytes whatever the data."""
    with open(tokenizer, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(df: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """``df`` (with ``text``) plus ``token_ids``; null and empty texts have no tokens.

    ``tokenizer`` is the path of a byte-level BPE definition in JSON.  With
    ``decoded``, the same pass decodes the ids again into a column of that
    name.  Columns of ``df`` with these names are replaced.
    """
    df = df.drop("token_ids", "decoded")
    more = [F.array(F.lit(0)).alias("token_ids"), *[F.lit("").alias("decoded")] * decoded]
    return df.mapInArrow(_coder(_definition(df, tokenizer), True, decoded), df.select("*", *more).schema)


def decode(df: DataFrame, tokenizer: str) -> DataFrame:
    """``df`` (with ``token_ids``) plus ``decoded``, the text of the ids; null ids give the empty text."""
    df = df.drop("decoded")
    return df.mapInArrow(_coder(_definition(df, tokenizer), False, True), df.select("*", F.lit("").alias("decoded")).schema)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of every document."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode(docs.select("doc_id", "text"), tokenizer, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
