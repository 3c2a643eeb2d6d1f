"""Language identification with a convolutional network over bytes, in numpy.

Filters of several widths slide over fixed windows of bytes; the strongest
response of each filter in a window goes through a softmax layer.  A filter's
response to a byte is a table lookup, so no vocabulary is needed.  A text is
read in whole, window after window, and its windows are averaged by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.tables import give_back_memory

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
BATCH_WINDOWS = 128
UNKNOWN = "und"
#: Where the letters of some scripts begin: Greek, Cyrillic, Hebrew, Arabic, Devanagari, Thai, Hangul, Kana, Han.
SCRIPTS = (0x391, 0x410, 0x5D0, 0x620, 0x905, 0xE01, 0xAC00, 0x3041, 0x4E00)


class ByteCnn:
    """Weights of the network: a table for each filter position, and the softmax layer."""

    def __init__(self, classes: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        self.classes = classes
        self.tables = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.layer = random.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(classes))).astype(np.float32)

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of each filter in each window (with a constant 1), and all responses."""
        every = []
        for table in self.tables:
            places = windows.shape[1] - len(table) + 1
            r = table[0].take(windows[:, :places], axis=0)
            for i in range(1, len(table)):
                r += table[i].take(windows[:, i : i + places], axis=0)
            every.append(r)
        strongest = [np.maximum(r.max(axis=1), 0) for r in every]
        return np.concatenate([*strongest, np.ones((len(windows), 1), np.float32)], axis=1), every

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each class for each window."""
        return softmax(self.responses(windows)[0] @ self.layer)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 6) -> None:
        """Fit the weights with Adam on cross-entropy; the same input gives the same weights."""
        random = np.random.default_rng(seed)
        weights = [*self.tables, self.layer]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for begin in range(0, len(order), 64):
                x, y = windows[order[begin : begin + 64]], labels[order[begin : begin + 64]]
                strongest, every = self.responses(x)
                error = softmax(strongest @ self.layer)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = error @ self.layer.T * (strongest > 0)
                slopes = []
                for k, (table, r) in enumerate(zip(self.tables, every)):
                    at, slope = r.argmax(axis=1), np.zeros_like(table)
                    own = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for i in range(len(table)):
                        np.add.at(slope[i], (np.take_along_axis(x, at + i, axis=1), np.arange(FILTERS)), own)
                    slopes.append(slope)
                slopes.append(strongest.T @ error)
                step += 1
                for w, g, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def softmax(x: np.ndarray) -> np.ndarray:
    """Rows of scores as probabilities."""
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def byte_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, filled up with zeros; how many each text has, and the bytes in each window."""
    data = [t.encode() for t in texts]
    counts = np.array([max(1, -(-len(d) // WINDOW)) for d in data])
    joined = b"".join([d.ljust(n * WINDOW, b"\0") for d, n in zip(data, counts.tolist())])
    held = np.full(counts.sum(), WINDOW)
    held[np.cumsum(counts) - 1] = [len(d) - (n - 1) * WINDOW for d, n in zip(data, counts.tolist())]
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), counts, held


def labelled_sample(docs: DataFrame, usable: Column, for_each: int) -> DataFrame:
    """``doc_id, lang, text, order`` of about twice ``for_each`` labelled texts of each language, or all if there are fewer.

    They are chosen by a hash of their ids where they are read, so few rows of a
    language that most documents have are ever moved.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull())
    counts = labelled.groupBy("lang").count().collect()  # a row for each class that the network will have
    held = F.create_map(*[F.lit(x) for r in counts for x in r]) if counts else F.create_map(F.lit(""), F.lit(1))
    order = F.xxhash64("doc_id")
    chosen = labelled.where((F.pmod(order, held[F.col("lang")]) < 2 * for_each) & F.col("text").rlike("\\p{L}"))
    return chosen.select("doc_id", "lang", "text", order.alias("order"))


def foreign(texts: list[str], seed: int = 8) -> list[str]:
    """The texts in languages that do not exist: the letters of each exchanged, half of them for those of another script."""
    random, out = np.random.default_rng(seed), []
    for i, text in enumerate(texts):
        letters = sorted({c for c in text.lower() if c.isalpha()})
        if i % 2:
            new = [chr(random.choice(SCRIPTS) + random.integers(64)) for _ in letters]
        else:
            new = random.permutation(list("abcdefghijklmnopqrstuvwxyz" + "ąčęėłńøőřšůžåäß"))[: len(letters)].tolist()
        out.append(text.lower().translate(dict(zip(map(ord, letters), new))))
    return out


def learn(docs: DataFrame, usable: Column, for_each: int = 600, strangers: bool = False) -> ByteCnn | None:
    """A network trained on ``text`` and ``lang`` of the rows for which ``usable`` holds.

    Training takes one window from each of at most ``for_each`` documents of a
    language, chosen by a hash of their ids.  With ``strangers`` it also learns
    to tell texts in other languages, as ``und``, from foreign versions of these
    windows.  None without a labelled text.
    """
    begin = F.pmod(F.col("order"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1).cast("int") + 1
    sample = labelled_sample(docs, usable, for_each).select("lang", "order", F.substring(F.col("text"), begin, F.lit(WINDOW)).alias("text"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    rows = sample.withColumn("n", first).where(F.col("n") <= for_each).orderBy("lang", "n").collect()
    if not rows:
        return None
    texts, langs = [r["text"] for r in rows], [r["lang"] for r in rows]
    if strangers:
        texts, langs = texts + foreign(texts), langs + [UNKNOWN] * len(texts)
    classes = sorted(set(langs))
    network = ByteCnn(classes)
    network.train(np.stack([byte_windows([t])[0][0] for t in texts]), np.array([classes.index(lang) for lang in langs]))
    return network


def _predictor(network: ByteCnn | None):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                texts = [t or "" for t in part.column(part.schema.get_field_index("text")).to_pylist()]
                if network is None:
                    langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                else:
                    windows, counts, held = byte_windows(texts)
                    groups = range(0, len(windows), BATCH_WINDOWS)
                    found = np.concatenate([network.probabilities(windows[i : i + BATCH_WINDOWS]) for i in groups])
                    weight = np.maximum(held, 1)[:, None]
                    starts = np.cumsum(counts) - counts
                    mean = np.add.reduceat(found * weight, starts) / np.add.reduceat(weight, starts)
                    langs, scores = [network.classes[i] for i in mean.argmax(axis=1)], mean.max(axis=1)
                columns = [*part.columns, pa.array(langs, pa.string()), pa.array(np.clip(scores, 0, 1), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "lang_pred", "score"])
        give_back_memory()

    return predict


def identify(docs: DataFrame, network: ByteCnn | None) -> DataFrame:
    """``docs`` (with ``text``) plus ``lang_pred`` and its probability ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a network.  Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    found = docs.mapInArrow(_predictor(network), schema)
    return found.withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN)).withColumn(
        "score", F.when(letters, F.col("score")).otherwise(0.0)
    )


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def identify_documents(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    found = identify(docs.select("doc_id", "text"), learn(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
