"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to unit length, so their distance follows from their cosine.
A hash is a random projection plus an offset, cut into cells of fixed width; a
table's bucket is a tuple of such cells.  Vectors that share a bucket in any
table are compared exactly.  With the default parameters two vectors at cosine
0.93 share a bucket with probability 0.97, closer ones nearly always.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm.components import connected_components
from parlance.llm.groups import sorted_groups
from parlance.llm.storage import written

KEYS = ["scope", "table", "bucket", "low", "high"]


@dataclass(frozen=True)
class VectorHashing:
    """Cosine limit and hashing parameters.

    More ``projections`` make smaller buckets, which a larger table needs, and
    more ``tables`` make up for the pairs this parts.  ``tile_rows`` bounds what
    one comparison holds: a larger bucket is cut into tiles, and every pair of
    tiles is compared on its own.
    """
    cosine: float = 0.93
    tables: int = 24
    projections: int = 12
    cell_width: float = 2.0
    tile_rows: int = 1000
    seed: int = 7


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           within_col: str = "label", params: VectorHashing = VectorHashing()) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Only vectors with equal, non-null ``within_col`` link.  A vector that is null,
    empty or zero, or holds a null or non-finite component, has no links, as has a
    row without an id; vectors of different lengths never link.  ``n_links`` counts
    the other ids linked; of rows that share an id, the one with the smallest group and
    vector is compared, and all get its result.  ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the one vector that stays of each group.
    Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                          F.col(within_col).alias("within"))
    usable = rows.where(
        "vec_id is not null and within is not null and size(vector) > 0"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(vector, x -> x != 0)")
    usable = (usable.groupBy("vec_id").agg(F.min(F.struct("within", "vector")).alias("row"))
              .select("vec_id", "row.vector", "row.within"))
    found = written(_linked(usable, params), "vector_links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select("vec_id", "least"))
    return (rows.select("vec_id")
            .join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept")))


def _linked(rows: DataFrame, params: VectorHashing) -> DataFrame:
    """Per bucket and vector with links: ``vec_id``, ``n_links`` new here, ``least`` id linked here."""
    scoped = rows.select("vec_id", "vector", F.xxhash64("within", F.size("vector")).alias("scope"))
    vector_type = scoped.schema["vector"].dataType.simpleString()
    hashed = scoped.mapInArrow(partial(_hash_vectors, params),
                               f"vec_id long, vector {vector_type}, scope long, buckets array<int>")
    copies = hashed.select("*", F.posexplode("buckets").alias("table", "bucket"))
    large = (copies.groupBy("scope", "table", "bucket").count().where(F.col("count") > params.tile_rows)
             .withColumn("tiles", F.ceil(F.col("count") / params.tile_rows).cast("int")).drop("count"))
    tiled = (copies.join(large, ["scope", "table", "bucket"], "left")
             .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")))
    return (tiled.select(*KEYS, "tile", "vec_id", "vector", "buckets")
            .repartition(*KEYS).sortWithinPartitions(*KEYS)
            .mapInArrow(partial(_compare_groups, params), "vec_id long, n_links long, least long"))


def _unit(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _hash_vectors(params: VectorHashing, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's bucket in every table."""
    size = params.tables * params.projections
    for batch in batches:
        vectors = batch.column(1)
        lengths = vectors.value_lengths().to_numpy()
        buckets = np.zeros((batch.num_rows, params.tables), np.int32)
        for dims in np.unique(lengths):
            own = np.flatnonzero(lengths == dims)
            random = np.random.default_rng([params.seed, int(dims)])
            directions = random.standard_normal((dims, size))
            offsets = random.uniform(0, params.cell_width, size)
            mix = random.integers(1, 2**62, params.projections)
            unit = _unit(vectors.take(pa.array(own)).flatten().to_numpy().reshape(-1, dims))
            cells = np.floor((unit @ directions + offsets) / params.cell_width).astype(np.int64)
            buckets[own] = (cells.reshape(len(own), params.tables, -1) * mix).sum(axis=2) >> 32
        offsets = np.arange(0, buckets.size + 1, params.tables, dtype=np.int32)
        yield pa.record_batch({
            "vec_id": batch.column(0), "vector": vectors, "scope": batch.column(2),
            "buckets": pa.ListArray.from_arrays(offsets, buckets.ravel())})


def _compare_groups(params: VectorHashing, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each bucket or pair of tiles by exact cosine.

    A link counts in the first table whose bucket both vectors share, so that
    adding up the tables counts each link once.
    """
    for group in sorted_groups(batches, len(KEYS)):
        group = group.combine_chunks()
        table, low, high = (group.column(i)[0].as_py() for i in (1, 3, 4))
        tile, ids = group.column("tile").to_numpy(), group.column("vec_id").to_numpy()
        unit = _unit(group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        near = unit @ unit.T >= params.cosine
        np.fill_diagonal(near, False)
        if low != high:
            near &= tile[:, None] != tile[None, :]
        a, b = np.nonzero(near)
        if not len(a):
            continue
        buckets = group.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        new = ~(buckets[a, :table] == buckets[b, :table]).any(axis=1)
        links = np.bincount(a[new], minlength=len(ids))
        least = _least_linked(ids, a, b)
        some = np.unique(a)
        yield pa.record_batch({"vec_id": ids[some], "n_links": links[some].astype(np.int64),
                               "least": least[some]})


def _least_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the links a-b of its group."""
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        if (least == before).all():
            return least
