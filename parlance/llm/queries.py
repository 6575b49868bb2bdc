"""The operators with production parameters, each over its whole table."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.llm import (html_text, mixing, packing, piece_tokenizer, quality_classifier, quality_rules, secrets,
                          simhash, token_alignment, token_files, vector_dedup, warc)
from parlance.llm.storage import written
from parlance.session import new_work_dir
from parlance.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and list what they hold: one row per page."""
    folder = new_work_dir(spark, "warc")
    written = warc.write_archives(warc.plan_records(read_table(spark, tables_dir, "pages")), f"{folder}/crawl",
                                  date="2026-01-01T00:00:00Z")
    records = warc.read_records(warc.normalise_archives(written, f"{folder}/archive"))
    page = partial(F.regexp_extract, pattern=r"(-?\d+)$", idx=1)
    return records.select(
        page("record_id").try_cast("long").alias("page_id"), "payload_bytes",
        F.col("digest").alias("payload_digest"), "record_type",
        page("refers_to").try_cast("long").alias("refers_to"), F.col("target").alias("target_uri"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string that could be a secret, with the filter's verdict; the value itself only as a digest."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
                        "probability", "is_secret")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most four bits."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, votes and verdict of each document."""
    return quality_rules.quality_verdicts(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into a mix of all sources, and to which shards."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trained scorer's verdict on each document."""
    return quality_classifier.classify_quality(read_table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: ids, and the length and digest of the decoded text."""
    model = tokenizer_path(PIECE_MODEL)
    encoded = piece_tokenizer.encode_pieces(read_table(spark, tables_dir, "documents"), model)
    return (piece_tokenizer.decode_pieces(encoded, model)
            .select("doc_id", "n_tokens", "n_differing", F.length("text").cast("long").alias("decoded_chars"),
                    F.md5("text").alias("decoded_md5"), "token_ids"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = f"{new_work_dir(spark, 'tokens')}/documents"
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path(WORD_TOKENIZER), END_ID)
    return token_files.read_token_files(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups among vectors of the same label with a cosine of at least 0.93."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document, or each piece of a long one, lies in training sequences of 4096 tokens."""
    pieces = written(packing.cut_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(WORD_TOKENIZER), END_ID),
                     "pieces")
    crc32 = F.arrow_udf(_id_checksums, "long")
    return packing.place_pieces(pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                                              "part", "nth", crc32("token_ids").alias("ids_crc32")))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its links are in the corpus."""
    aligned = token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER),
                                           tokenizer_path(PIECE_MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    supported = token_alignment.link_support(written(aligned.withColumn("groups", digest), "aligned"))
    return supported.withColumnRenamed("groups", "groups_sha256")


def _id_checksums(ids: pa.Array) -> pa.Array:
    values = memoryview(ids.flatten().to_numpy().astype("<u4")).cast("B")
    ends = (4 * np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])).tolist()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({**{c: batch.column(c) for c in ("doc_id", "start", "n_tokens")},
                               "ids_crc32": _id_checksums(batch.column("token_ids"))})
