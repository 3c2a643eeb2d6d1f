"""From raw documents to the token ids of a training mix, in five stages.

Each stage takes the session, the documents that the stage before it left, and
the folder of tables.  ``run`` writes every stage's result as Parquet and starts
the next one from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import bpe, language_id, mixing, ngram_join, repeated_text
from tripscope.llm.queries import tokenizer_file
from tripscope.llm.tables import read, saved


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after texts have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in.

    Texts in which the network sees another language go, as do those without letters.
    """
    network = language_id.learn(docs, F.lit(True), strangers=True)
    if network is None:  # no label to learn from, so nothing to reject by
        return docs
    return language_id.identify(docs, network).where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return ngram_join.first_of_each_component(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return _measured(repeated_text.cut_repeats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights, documents repeated as the mix takes them."""
    return _measured(mixing.repeat_documents(docs))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_file(), decoded=True)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("decodes")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
