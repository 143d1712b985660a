"""From raw documents to token ids: a pipeline of text operators.

Low-quality documents, exact copies, near copies and documents that hold benchmark items are
removed in turn; what is left is encoded.  Each stage is written as Parquet before the next one
reads it, so a later failure repeats no earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import decontamination, exact_dedup, ngram_join, piece_encoding, quality_model
from farebox.llm.catalog import tokenizer_file
from farebox.llm.text import read
from farebox.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_model.keep_good(docs, quality_model.train(docs, read(spark, sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the source byte of each piece."""
    return piece_encoding.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "ids", "starts")


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("benchmark decontamination", clean_documents),
    ("SentencePiece encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; each stage's result is kept under the session's work folder."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
