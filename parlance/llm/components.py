"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.llm.storage import written

STAR = "node long, root long"


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns, one row per undirected link; repeated links,
    self-links and nulls are harmless.  Returns ``node``, ``component`` for each
    node with a link to another one (an empty table if there is none).

    Each task first joins up the links of its own partition and passes on one
    row per node.  Stars then grow by aggregations and joins on the node, so no
    component is ever gathered in one place.  Every join is a merge join:
    a broadcast would take the nodes through the driver in each round.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("root"))
    stars = written(pairs.mapInArrow(_local_forest, STAR).distinct(), "links")
    while not _settled(stars):
        stars = written(_small_star(_large_star(stars)), "links")
    roots = stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return stars.select("node", F.col("root").alias("component")).union(roots)


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = stars.union(stars.select("root", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return (both.join(least.hint("merge"), "node").where("other > node")
            .select(F.col("other").alias("node"), "root").distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    moved = stars.join(least.hint("merge"), "node").where("root > least").select("root", "least")
    return moved.union(least).toDF("node", "root").distinct()


def _settled(stars: DataFrame) -> bool:
    """Whether each node has one parent and no parent has a parent."""
    ends = (stars.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(stars.select("root", F.lit(0), F.lit(1))))
    loose = (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
             .where("up > 1 or (up = 1 and down = 1)"))
    return loose.isEmpty()


def _local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one partition: (node, smallest node it reaches here)."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        pairs = pa.Table.from_batches([batch]).drop_null()
        ends = np.stack([c.to_numpy() for c in pairs.columns], axis=1)
        ends = ends[ends[:, 0] != ends[:, 1]]
        for a, b in ends.tolist():
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    rows = [(x, top) for x in parent if (top := find(x)) != x]
    for i in range(0, len(rows), 100_000):
        node, root = zip(*rows[i:i + 100_000])
        yield pa.record_batch({"node": pa.array(node, pa.int64()), "root": pa.array(root, pa.int64())})
