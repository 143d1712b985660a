"""Named jobs over a folder of text tables.

Each function takes a session and the folder holding the tables (`<folder>/<table>.parquet`), runs
one operator over its whole table and returns the result.  Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import chat_format, decontamination, exact_dedup, license_scan, ngram_join, personal_data, piece_encoding, quality_model, secret_scan, substring_dedup, token_files
from farebox.llm.text import read
from farebox.session import work_dir


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered conversations, without snapshots of longer ones."""
    return chat_format.format_chats(read(spark, folder, "conversations"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files, read these back and list each document's place and checksum."""
    path = f"{work_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode(), path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents and their decoding, as digests."""
    return piece_encoding.digests(piece_encoding.encode_pieces(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of near duplicates."""
    return ngram_join.near_duplicates(read(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases in all documents."""
    return license_scan.scan_licenses(read(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy that stays."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages that stand elsewhere too are removed."""
    found = substring_dedup.remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, changed numbers, names and units included."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_scan.scan_secrets(read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier on labelled documents and score all."""
    docs = read(spark, folder, "documents")
    return quality_model.score_quality(docs, quality_model.train(docs, read(spark, folder, "labels")))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Train the field that finds personal data in unusual spellings, and scan all documents."""
    docs = read(spark, folder, "documents")
    return personal_data.span_digests(personal_data.find_personal_data(docs, personal_data.train(docs)))
