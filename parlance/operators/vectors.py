"""Vector search and clustering over insight vectors.

Similar vectors are found group by group: a group is a search scope, an inverted
list or a block of one user's documents.  Both sides of a group are cut into tiles
of bounded size and every pair of tiles is scored by one matrix product, so
neither a large index nor a user who holds much of it makes a task grow.

* ``knn_exact``: top-k cosine neighbours per request, optionally within one user.
* ``knn_lists``: the same for requests over all users by inverted lists: documents
  are filed under their nearest centroid, and a request visits its nearest lists.
* ``kmeans_clusters``: Spark ML k-means run to convergence, with centroids
  recomputed as means of their members so the result is a fixed point.
* ``near_duplicate_pairs``: exact blocking by centroids: a document is filed
  under its nearest centroid and probes every centroid within its nearest
  distance plus twice the pair radius, which by the triangle inequality
  covers every pair within the radius.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.functions.columns import folded_user
from parlance.operators.index import INDEX_DIMENSION, mean_vector, valid_vectors
from parlance.session import new_work_dir

# Two tiles of 1,536-element vectors and their scores take about 80 MB.
TILE_ROWS = 2000
TILES_PER_TASK = 8

_SCORED = T.StructType([T.StructField("query_id", T.LongType()),
                        T.StructField("doc_id", T.StringType()),
                        T.StructField("score", T.DoubleType())])


def _matrix(series: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series]) if len(series) else \
        np.zeros((0, 0))


def _unit(series: pd.Series) -> np.ndarray:
    """The vectors scaled to unit length; zero vectors stay zero."""
    rows = _matrix(series)
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1.0)


def tile_groups(left: DataFrame, right: DataFrame, keys: list[str], left_id: str, right_id: str,
                tile_rows: int = TILE_ROWS):
    """Cogroup two sides on ``keys``, each group in pairs of tiles of about ``tile_rows`` rows.

    Every row of one side meets every row of the other side of its group exactly once.
    Rows whose group has no other side are dropped before any vector is shuffled.  There
    are as many tasks as it takes for each to read a few tiles.
    """
    def tiles(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{name}_rows"))
                .withColumn(name, F.ceil(F.col(f"{name}_rows") / tile_rows).cast("int")))

    def own(id_col: str, count: str) -> Column:
        return F.pmod(F.xxhash64(id_col), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    spark = left.sparkSession
    folder = new_work_dir(spark, "tiles")
    tiles(left, "_lefts").join(tiles(right, "_rights"), keys).write.parquet(folder)
    counted = spark.read.parquet(folder)
    copies = F.col("_lefts_rows") * F.col("_rights") + F.col("_rights_rows") * F.col("_lefts")
    tasks = math.ceil((counted.agg(F.sum(copies)).first()[0] or 0) / (TILES_PER_TASK * tile_rows))
    sizes = counted.drop("_lefts_rows", "_rights_rows")
    group = [*keys, "_left", "_right"]
    a = (left.join(sizes, keys).withColumn("_left", own(left_id, "_lefts"))
         .withColumn("_right", every("_rights")).drop("_lefts", "_rights"))
    b = (right.join(sizes, keys).withColumn("_right", own(right_id, "_rights"))
         .withColumn("_left", every("_lefts")).drop("_lefts", "_rights"))
    # Both sides may come from one table; fresh columns keep them apart.
    b = b.select(*[F.col(c).alias(c) for c in b.columns])
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        a, b = a.repartition(tasks, *group), b.repartition(tasks, *group)
    return a.groupBy(*group).cogroup(b.groupBy(*group))


def _top_k_block(queries: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
    """Top k (score desc, doc_id asc) of one request block against one document block."""
    if queries.empty or docs.empty:
        return pd.DataFrame({"query_id": pd.Series([], dtype="int64"),
                             "doc_id": pd.Series([], dtype=object),
                             "score": pd.Series([], dtype="float64")})
    q = _matrix(queries["query_vector"])
    d = _matrix(docs["vector"])
    qn = np.linalg.norm(q, axis=1)
    dn = np.linalg.norm(d, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = (q @ d.T) / np.outer(qn, dn)
    doc_ids = docs["doc_id"].to_numpy()
    id_rank = np.argsort(np.argsort(doc_ids, kind="stable"), kind="stable")
    out_q, out_d, out_s = [], [], []
    for i, (qid, k) in enumerate(zip(queries["query_id"].to_numpy(), queries["k"].to_numpy())):
        row = np.where(np.isnan(scores[i]), -np.inf, scores[i])
        take = min(int(k), len(row))
        if take <= 0:
            continue
        order = np.lexsort((id_rank, -row))[:take]
        out_q.extend([qid] * take)
        out_d.extend(doc_ids[order])
        out_s.extend(scores[i][order])
    return pd.DataFrame({"query_id": np.asarray(out_q, dtype="int64"),
                         "doc_id": np.asarray(out_d, dtype=object),
                         "score": np.asarray(out_s, dtype="float64")})


def _scope(user: Column) -> Column:
    """Scope of a request or document copy: '' for all users, else '=' + user."""
    return F.when(user.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), user))


def _rank(scored: DataFrame, requests: DataFrame) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return (scored.join(requests.select("query_id", "k"), "query_id")
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= F.col("k"))
            .select("query_id", "rank", "doc_id", "score"))


def _search(requests: DataFrame, docs: DataFrame, tile_rows: int) -> DataFrame:
    """Top k of every pair of tiles within a scope, merged to the top k per request."""
    scored = tile_groups(requests, docs.select("scope", "doc_id", "vector"), ["scope"], "query_id", "doc_id",
                         tile_rows).applyInPandas(_top_k_block, schema=_SCORED)
    return _rank(scored, requests.select("query_id", "k").distinct())


def prepare_documents(index_docs: DataFrame, dimension: int = INDEX_DIMENSION) -> DataFrame:
    """Valid vectors with normalised user: doc_id, user, vector."""
    return valid_vectors(index_docs, dimension).select(
        "doc_id", folded_user("user_id").alias("user"), F.col("conversation_vector").alias("vector"))


def prepare_requests(search_requests: DataFrame) -> DataFrame:
    return search_requests.select("query_id", "k", "query_vector",
                                  _scope(folded_user("user_id")).alias("scope"))


def knn_exact(search_requests: DataFrame, index_docs: DataFrame, dimension: int = INDEX_DIMENSION,
              tile_rows: int = TILE_ROWS) -> DataFrame:
    """Exact top-k cosine neighbours per request: query_id, rank, doc_id, score."""
    docs = prepare_documents(index_docs, dimension).withColumn(
        "scope", F.explode(F.array(F.lit(""), _scope(F.col("user")))))
    return _search(prepare_requests(search_requests), docs, tile_rows)


def _distances(vectors: pd.Series, centroids: np.ndarray) -> np.ndarray:
    """Euclidean distance of each vector, scaled to unit length, to each centroid."""
    unit = _unit(vectors)
    squares = (unit ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1) - 2 * unit @ centroids.T
    return np.sqrt(np.maximum(squares, 0.0))


def nearest_centroids(vector: Column, centroids: np.ndarray, margin: float = 0.0) -> Column:
    """Indexes of the centroids within the nearest distance plus ``margin``, nearest first."""
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def nearest(vs: pd.Series) -> pd.Series:
        if vs.empty:
            return pd.Series([], dtype=object)
        dist = _distances(vs, centroids)
        order = np.argsort(dist, axis=1, kind="stable")
        return pd.Series([o[row[o] <= row[o[0]] + margin].astype(np.int32) for o, row in zip(order, dist)])

    return nearest(vector)


def lists_to_visit(vector: Column, k: Column, centroids: np.ndarray, sizes: np.ndarray, probes: int,
                   candidates: float) -> Column:
    """The ``probes`` nearest lists, and further ones until they hold ``candidates`` x k documents."""
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def visited(vs: pd.Series, ks: pd.Series) -> pd.Series:
        if vs.empty:
            return pd.Series([], dtype=object)
        order = np.argsort(_distances(vs, centroids), axis=1, kind="stable")
        nearer = np.cumsum(sizes[order], axis=1) - sizes[order]
        chosen = (np.arange(len(sizes)) < probes) | (nearer < candidates * ks.to_numpy()[:, None])
        return pd.Series([o[c].astype(np.int32) for o, c in zip(order, chosen)])

    return visited(vector, k)


def fit_centroids(docs: DataFrame, count: int, dimension: int, training_rows: int = 50_000,
                  seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of the unit vectors and about how many documents are nearest to each.

    They are fitted on a random sample of about ``training_rows`` documents.
    """
    total = docs.count()
    if not total:
        return np.zeros((1, dimension)), np.zeros(1)
    sample = docs if total <= training_rows else docs.sample(training_rows / total, seed)
    unit = with_unit(sample, "vector", "unit").select(F.col("unit").alias("vector"))
    model = kmeans_model(unit, min(count, distinct_vectors(unit, "vector")), seed, max_iter=10)
    sizes = np.array(model.summary.clusterSizes, dtype=float)
    return np.array(model.clusterCenters()), sizes * total / sizes.sum()


def distinct_vectors(df: DataFrame, col: str) -> int:
    """Number of distinct vectors, counted on 64-bit hashes (8 bytes shuffled per row)."""
    return df.agg(F.count_distinct(F.xxhash64(col))).collect()[0][0]


def kmeans_model(vectors: DataFrame, k: int, seed: int = 7, max_iter: int = 20,
                 tol: float = 1e-4):
    """Spark ML k-means on an ``array<float>`` column named ``vector``."""
    data = vectors.select(array_to_vector("vector").alias("features"))
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                  predictionCol="cluster").fit(data)


def knn_lists(search_requests: DataFrame, index_docs: DataFrame, lists: int = 32, probes: int = 8,
              candidates: float = 4.0, dimension: int = INDEX_DIMENSION, tile_rows: int = TILE_ROWS, seed: int = 7) -> DataFrame:
    """Approximate top-k cosine neighbours per request by inverted lists.

    A request over all users is compared with the documents of its ``probes`` nearest
    of ``lists`` lists, about that share of the index, and with further ones while
    these hold fewer than ``candidates`` x k documents.  Only visited lists are
    shuffled.  A larger index takes more lists at the same number of probes.  A
    request within one user is compared with all documents of that user.
    """
    docs = prepare_documents(index_docs, dimension)
    centroids, sizes = fit_centroids(docs, lists, dimension, seed=seed)

    def listed(number: Column) -> Column:
        return F.concat(F.lit("#"), number.cast("string"))

    home = nearest_centroids(F.col("vector"), centroids)[0]
    filed = docs.withColumn("scope", F.explode(F.array(listed(home), _scope(F.col("user")))))
    requests = prepare_requests(search_requests)
    visits = F.transform(lists_to_visit(F.col("query_vector"), F.col("k"), centroids, sizes, probes, candidates),
                         listed)
    general = requests.where("scope = ''").withColumn("scope", F.explode(visits))
    return _search(general.unionByName(requests.where("scope != ''")), filed, tile_rows)


def with_unit(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: ``src`` scaled to unit length (float array); zero vectors stay zero.

    The norm is computed once per row as its own column, not inside the
    per-element lambda.
    """
    norm = F.sqrt(F.aggregate(src, F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    return (df.withColumn("_norm", norm)
            .withColumn(out, F.transform(src, lambda x: F.when(F.col("_norm") > 0, x / F.col("_norm"))
                                         .otherwise(F.lit(0.0)).cast("float")))
            .drop("_norm"))


def kmeans_clusters(index_docs: DataFrame, k: int = 12, dimension: int = INDEX_DIMENSION,
                    seed: int = 7) -> DataFrame:
    """doc_id, cluster, distance to the cluster centroid, for every valid document.

    Centroids are recomputed from the final assignment (an aggregate with
    map-side partial sums), labels are made dense, and distances are to
    those centroids.
    """
    docs = prepare_documents(index_docs, dimension)
    distinct = distinct_vectors(docs, "vector")
    rounds = 200
    while True:  # until a round moves no centroid
        model = kmeans_model(docs, max(1, min(k, distinct)), seed, max_iter=rounds, tol=0.0)
        if model.summary.numIter < rounds:
            break
        rounds *= 2
    assigned = (model.transform(docs.withColumn("features", array_to_vector("vector")))
                .select("doc_id", "vector", "cluster"))
    dense = Window.orderBy("cluster")
    labels = assigned.select("cluster").distinct().withColumn(
        "label", (F.dense_rank().over(dense) - 1).cast("int"))
    means = assigned.groupBy("cluster").agg(mean_vector(F.col("vector")).alias("centroid"))
    dist = F.sqrt(F.aggregate(F.zip_with("vector", "centroid",
                                         lambda a, b: (a.cast("double") - b) * (a.cast("double") - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return (assigned.join(means, "cluster").join(labels, "cluster")
            .select("doc_id", F.col("label").alias("cluster"), dist.alias("distance")))


def near_duplicate_pairs(index_docs: DataFrame, threshold: float = 0.98, blocks: int = 16,
                         dimension: int = INDEX_DIMENSION, tile_rows: int = TILE_ROWS,
                         seed: int = 7) -> DataFrame:
    """Pairs of one user's documents with cosine similarity >= threshold.

    Vectors are normalised; cosine >= t means distance <= d = sqrt(2 - 2t).
    Each document is filed under its nearest centroid and probes all
    centroids within (nearest distance + 2d), so every qualifying pair meets
    under the first document's centroid, where the exact cosine decides.
    Only pairs that pass leave a task.
    """
    # A little slack covers rounding of the distances.
    margin = 2 * math.sqrt(max(0.0, 2.0 - 2.0 * threshold)) + 1e-6
    docs = prepare_documents(index_docs, dimension)
    centroids, _ = fit_centroids(docs, blocks, dimension, seed=seed)
    near = docs.withColumn("near", nearest_centroids(F.col("vector"), centroids, margin))
    home = near.select("user", F.col("near")[0].alias("block"), "doc_id", "vector")
    probe = near.select("user", F.explode("near").alias("block"), "doc_id", "vector")

    def close(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        scores = _unit(a["vector"]) @ _unit(b["vector"]).T if len(a) and len(b) else np.zeros((0, 0))
        i, j = np.nonzero(scores >= threshold)
        pairs = pd.DataFrame({"doc_id_a": a["doc_id"].to_numpy()[i], "doc_id_b": b["doc_id"].to_numpy()[j],
                              "user_id": a["user"].to_numpy()[i], "score": scores[i, j]})
        return pairs[pairs["doc_id_a"] < pairs["doc_id_b"]]

    return tile_groups(home, probe, ["user", "block"], "doc_id", "doc_id", tile_rows).applyInPandas(
        close, "doc_id_a string, doc_id_b string, user_id string, score double")
