"""From raw documents to token ids for training.

Documents of poor quality go, one of each group of near-duplicates stays, secrets
are blanked out, sources are mixed to their target weights, and what is left is
encoded.  Each stage takes what the one before kept, as read back from its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlance.llm.mixing import mixed_documents
from parlance.llm.piece_tokenizer import encode_pieces
from parlance.llm.quality_classifier import classify_quality
from parlance.llm.queries import PIECE_MODEL, tokenizer_path
from parlance.llm.secrets import redact_secrets
from parlance.llm.simhash import near_duplicates
from parlance.llm.storage import written
from parlance.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier does not accept."""
    return _without(docs, classify_quality(docs).where("not accepted"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that link as near-duplicates, keep the one with the smallest id."""
    return _without(docs, near_duplicates(docs, shingle_words=4, max_bits=4).where("doc_id != component_id"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share; rows come shuffled by shard."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document of the mix."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", blank_out_secrets),
    ("mixing", mix_to_weights),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; the ids are written first, so that few of them need no shuffle of texts."""
    ids = written(dropped.select("doc_id").distinct().withColumnRenamed("doc_id", "dropped_id"), "dropped")
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")
