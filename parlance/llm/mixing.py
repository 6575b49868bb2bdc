"""Mixing sources to target weights.

Every source gets a target in words.  Its documents are put in a random order and
cut into blocks, and the blocks are drawn in that order, in a second pass again,
until the target is met.  How many blocks of each source go to each output shard
is settled by a splitting tree: a node's quotas are dealt to its two halves as if
its blocks were drawn blindly, down to single shards.  A shard then takes the next
blocks of each source, so no two shards share a draw, and its rows are shuffled.
All of it runs in DataFrame functions; no step needs a source in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlance.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """How to mix.

    ``weights`` go to the sources in order of their names' code points (null last),
    repeating.  The mix has ``share`` of all words, and no source gives more than
    ``max_passes`` times its own (two at most).  ``block_docs`` is the usual size of a block.
    """
    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    share: float = 1.5
    max_passes: float = 2.0
    shards: int = 16
    block_docs: int = 256
    seed: int = 11


def source_targets(sizes: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Per ``source``: ``place``, ``source_size``, ``n_docs`` and ``target`` in words.

    Targets follow the weights; what a source can't give goes to the others by
    weight.  With sources in order of how soon they are used up, the words left per
    weight rise while sources fall short and sink after that; the highest level holds.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, mixture.weights))
    placed = (totals.withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.get(weights, F.col("place") % len(mixture.weights)))
              .withColumn("most", F.col("source_size") * mixture.max_passes))
    everyone = Window.partitionBy()
    by_need = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) * mixture.share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    return (placed.withColumn("level", level)
            .withColumn("level", F.max("level").over(everyone))
            .select("source", "place", "source_size", "n_docs",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture(), id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``shards``.

    ``size`` is the number of words; ``shards`` has the output shard of each time the
    document is in the mix (none, one or two), and ``taken`` is the size times that.
    A null or empty text has size 0 and may be drawn like any other.  Rows that share a
    source and an id, or a text where they have no id, are drawn together.  The same table
    gives the same mix.  Other columns are ignored.
    """
    sizes, units = _drawn_units(docs, mixture, id_col, text_col, source_col)
    return (sizes.join(units, "unit")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.size("shards")).alias("taken"), "shards"))


def mixed_documents(docs: DataFrame, mixture: Mixture = Mixture(), id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as the mix takes them, shard after shard and shuffled within each.

    A document drawn twice comes twice.
    """
    _, units = _drawn_units(docs, mixture, id_col, text_col, source_col)
    drawn = units.select("unit", F.explode("shards").alias("shard"))
    rows = docs.select(F.struct("*").alias("row"), _unit(id_col, text_col, source_col).alias("unit"))
    return (rows.join(drawn, "unit").withColumn("order", F.xxhash64("unit", "shard", F.lit(mixture.seed)))
            .repartitionByRange("shard", "order").sortWithinPartitions("shard", "order").select("row.*"))


def _unit(id_col: str, text_col: str, source_col: str) -> Column:
    """What is drawn as one: the rows of a source with this id, or with this text and no id."""
    own = F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col))
    return F.xxhash64(own, F.col(source_col).cast("string"))


def _drawn_units(docs: DataFrame, mixture: Mixture, id_col: str, text_col: str,
                 source_col: str) -> tuple[DataFrame, DataFrame]:
    """The size of each row, and per unit its source's figures and the shards it is drawn for."""
    sizes = written(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _unit(id_col, text_col, source_col).alias("unit")), "sizes")
    targets = written(source_targets(sizes, mixture), "targets")
    units = sizes.groupBy("unit", "source").agg(F.sum("size").alias("size"))
    placed = (units.join(targets, units.source.eqNullSafe(targets.source))
              .withColumn("block", F.pmod(F.xxhash64("unit", F.lit(mixture.seed)),
                                          F.ceil(F.col("n_docs") / mixture.block_docs)))
              .select("unit", "size", "source_size", "target", "place", "block"))
    draws = written(_draws(placed), "draws")
    ends = _shard_ends(draws.groupBy("place").count(), mixture)
    sharded = draws.join(ends, "place").withColumn(
        "shard", F.size(F.filter("ends", lambda end: end <= F.col("draw"))))
    whole = sharded.where("room is null").groupBy("place", "block").agg(F.sort_array(F.collect_list("shard")).alias("whole"))
    parts = (_fill(placed.join(sharded.where("room is not null"), ["place", "block"]), mixture.seed)
             .groupBy("unit").agg(F.sort_array(F.collect_list("shard")).alias("part")))
    none = F.array().cast("array<int>")
    shards = F.concat(F.coalesce("whole", none), F.coalesce("part", none))
    return sizes, (placed.join(whole, ["place", "block"], "left").join(parts, "unit", "left")
                   .select("unit", "source_size", "target", shards.alias("shards")))


def _draws(placed: DataFrame) -> DataFrame:
    """The blocks each source gives: ``place``, ``block``, ``draw`` (0, 1, ...), ``room``.

    ``room`` is null for a whole block, else the words still wanted of the last one.
    """
    blocks = placed.groupBy("place", "block", "source_size", "target").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("place").orderBy("block")
    once = F.least("target", F.col("source_size").cast("double"))
    wanted = F.array(F.struct(F.lit(0).alias("again"), once.alias("wanted")),
                     F.struct(F.lit(1).alias("again"), (F.col("target") - once).alias("wanted")))
    room = F.col("wanted") - F.col("before")
    return (blocks.withColumn("before", F.sum("words").over(so_far) - F.col("words"))
            .withColumn("nth", F.row_number().over(so_far) - 1)
            .withColumn("n_blocks", F.count("*").over(Window.partitionBy("place")))
            .select("*", F.inline(wanted))
            .where((room > 0) | ((F.col("again") == 0) & (room >= F.col("words"))))
            .select("place", "block", (F.col("nth") + F.col("again") * F.col("n_blocks")).alias("draw"),
                    F.when(room < F.col("words"), room).alias("room")))


def _fill(members: DataFrame, seed: int) -> DataFrame:
    """Of each block that is drawn in part, the documents that fit, tried in random order.

    The smallest one left out comes too if the block then ends nearer to its room.
    """
    order = F.xxhash64("unit", "draw", F.lit(seed))
    tried = members.groupBy("place", "draw", "shard", "room").agg(
        F.array_sort(F.collect_list(F.struct(order.alias("order"), "unit", "size"))).alias("docs"))
    none = F.lit(None).cast("struct<size:bigint,unit:bigint>")
    start = F.struct(F.col("room"), F.array().cast("array<bigint>").alias("taken"), none.alias("least"))

    def try_next(done: Column, doc: Column) -> Column:
        fits = doc["size"] <= done["room"]
        left_out = F.struct(doc["size"].alias("size"), doc["unit"].alias("unit"))
        return F.struct(
            F.when(fits, done["room"] - doc["size"]).otherwise(done["room"]).alias("room"),
            F.when(fits, F.concat(done["taken"], F.array(doc["unit"]))).otherwise(done["taken"]).alias("taken"),
            F.when(fits, done["least"]).otherwise(F.least(done["least"], left_out)).alias("least"))

    def finish(done: Column) -> Column:
        nearer = done["least"]["size"] < 2 * done["room"]
        return F.when(nearer, F.concat(done["taken"], F.array(done["least"]["unit"]))).otherwise(done["taken"])

    return tried.select("place", "shard", F.explode(F.aggregate("docs", start, try_next, finish)).alias("unit"))


def _shard_ends(quotas: DataFrame, mixture: Mixture) -> DataFrame:
    """The splitting tree: per ``place``, after how many of its draws each shard ends.

    ``quotas`` has the number of blocks (``count``) that each source gives in all.
    """
    listed = F.array_sort(F.collect_list(F.struct("place", "count")))
    nodes = quotas.agg(listed.alias("sources")).select(
        F.lit(0).alias("first"), F.lit(mixture.shards).alias("shards"),
        F.transform("sources", lambda s: s["place"]).alias("places"),
        F.transform("sources", lambda s: s["count"]).alias("quotas"))
    for _ in range((mixture.shards - 1).bit_length()):
        half = F.floor(F.col("shards") / 2).cast("int")
        split = nodes.withColumn("half", half).withColumn("left", _deal(mixture.seed))
        nodes = split.select("places", F.inline(F.array(
            F.struct(F.col("first"), F.col("half").alias("shards"), F.col("left").alias("quotas")),
            F.struct((F.col("first") + F.col("half")).alias("first"), (F.col("shards") - F.col("half")).alias("shards"),
                     F.zip_with("quotas", "left", lambda all_, left: all_ - left).alias("quotas"))))).where("shards > 0")
    up_to = Window.partitionBy("place").orderBy("first")
    return (nodes.select("first", F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("quotas").alias("quota"))))
            .withColumn("end", F.sum("quota").over(up_to))
            .groupBy("place").agg(F.sort_array(F.collect_list("end")).alias("ends")))


def _deal(seed: int) -> Column:
    """Blocks of each source that fall to the left half of a node, as in a blind draw.

    Each block in turn goes left with the chance (places left there) / (blocks to come),
    which gives the multivariate hypergeometric distribution.
    """
    total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda a, b: a + b)
    start = F.struct(F.floor(total * F.col("half") / F.col("shards")).alias("room"), total.alias("to_come"),
                     F.array().cast("array<bigint>").alias("dealt"))

    def source(done: Column, quota: Column) -> Column:
        own = F.struct(done["room"].alias("room"), done["to_come"].alias("to_come"))

        def block(state: Column, i: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(seed), "first", "shards", state["to_come"]), F.lit(1 << 40)) / (1 << 40)
            left = (i > 0) & (chance * state["to_come"] < state["room"])
            return F.struct((state["room"] - left.cast("bigint")).alias("room"),
                            (state["to_come"] - (i > 0).cast("bigint")).alias("to_come"))

        after = F.aggregate(F.sequence(F.lit(0).cast("bigint"), quota), own, block)
        return F.struct(after["room"].alias("room"), (done["to_come"] - quota).alias("to_come"),
                        F.concat(done["dealt"], F.array(done["room"] - after["room"])).alias("dealt"))

    return F.aggregate("quotas", start, source, lambda done: done["dealt"])
