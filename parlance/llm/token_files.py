"""Token ids of a corpus as Parquet files for selective reads.

Each document is one row: its id, number of tokens, first position within the
file set and the ids as a list column.  Rows are in ascending id order, row
groups and pages have a set size, and the page indexes that Spark's writer adds
let a reader fetch the tokens of a few documents, or only the narrow columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlance.llm.batches import text_slices
from parlance.llm.word_tokenizer import load_encoder

SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, token_ids array<int>"


@dataclass(frozen=True)
class TokenFileLayout:
    """How the files are laid out.

    ``encoding`` is "dictionary" (small for text, whose ids repeat) or "delta"
    (for ids without repetition).  Sizes are in bytes.
    """
    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}")
        return {
            "parquet.enable.dictionary": str(self.encoding == "dictionary").lower(),
            "parquet.dictionary.page.size": str(1 << 20),
            "parquet.writer.version": "v2",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "compression": self.compression,
        }


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text",
                      layout: TokenFileLayout = TokenFileLayout()) -> None:
    """Encode whole texts and write them to ``path`` in ascending document order.

    No special tokens are added but ``end_id`` after each document, so an empty or
    null text is that one id.  Rows without an id come first.  Other columns are
    not written.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .withColumn("shard", F.spark_partition_id()))
    (ordered.mapInArrow(partial(_encode, tokenizer_file, end_id), SCHEMA)
     .write.options(**layout.options()).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents with ``start``: how many ids all earlier documents have together.

    ``doc_id``, ``start``, ``n_tokens``, ``token_ids``; a query that leaves the ids
    out does not read them.  The start of each shard follows from one row per shard.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(starts), "shard")
            .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "token_ids"))


def _encode(tokenizer_file: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode sorted documents; ``shard_start`` counts the ids before them in the partition."""
    encoder = load_encoder(tokenizer_file)
    start = 0
    for batch in text_slices(batches, "text", 5_000_000):
        ids = encoder.encode(pc.fill_null(batch.column("text"), ""))
        ends = ids.offsets.to_numpy()
        ids = np.insert(ids.values.to_numpy(), ends[1:], end_id)
        ends = ends + np.arange(len(ends))
        sizes = np.diff(ends).astype(np.int64)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "shard": batch.column("shard"),
            "shard_start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes,
            "token_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))})
        start += int(sizes.sum())
