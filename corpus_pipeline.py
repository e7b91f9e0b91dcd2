"""From a raw corpus to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all that the stage before it kept, and
returns documents with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wlmlens.llm.mixing import mixed_documents
from wlmlens.llm.ngram_join import drop_similar
from wlmlens.llm.packing import pack_documents
from wlmlens.llm.quality import clean_documents
from wlmlens.llm.rows import read_table
from wlmlens.llm.secrets import mask_secrets
from wlmlens.llm.token_ids import tokenizer_file
from wlmlens.session import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that fail or lose too much by it."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_similar(docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials."""
    return mask_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its weight asks for."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("secret scans", secrets),
    ("mixing sources", mixing),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each result is stored and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
