"""The operations of this package over a folder of tables; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripscope.llm import (
    bpe,
    fingerprints,
    language_id,
    learned_partitions,
    mixing,
    ngram_join,
    page_text,
    prefix_tree,
    repeated_text,
    sharding,
    token_alignment,
    topk_search,
    web_archives,
)
from tripscope.llm.tables import read


def tokenizer_folder_file(name: str) -> str:
    """The path of a file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_file() -> str:
    """The byte-level BPE definition."""
    return tokenizer_folder_file("byte_bpe_50k.json")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return topk_search.search_embeddings(read(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if one more were added."""
    return sharding.shard_documents(read(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by the similarity of their word 5-grams."""
    return ngram_join.similar_components(read(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    return bpe.round_trip(read(spark, folder, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.identify_documents(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The web archive record of every page, as read back."""
    return web_archives.archive_pages(read(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of an edited copy."""
    return fingerprints.fingerprint_documents(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    return repeated_text.remove_repeated_passages(read(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a weighted mix of the sources takes of every document."""
    return mixing.mix_documents(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(read(spark, folder, "pages"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty highest inner products of every twentieth embedding, found through learned partitions."""
    return learned_partitions.search_embeddings(read(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    files = map(tokenizer_folder_file, ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return token_alignment.align_documents(read(spark, folder, "documents"), *files)


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of the beginnings that branched conversations share."""
    return prefix_tree.conversation_tree(read(spark, folder, "conversations"))
