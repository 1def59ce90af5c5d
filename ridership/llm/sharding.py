"""Sharding by a hierarchical weighted hash tree.

Shards hang in racks and racks in regions. A key descends from the root: among the children
of a node it goes to the one with the least draw, an exponential number at the rate of the
weights below that child. So every node receives keys in proportion to its weight. A draw
depends on the key, the node's place and its weight alone: where a weight changes, keys
move only in or out of that subtree and within it. A shard in a region of its own takes
its keys from all others and moves none between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridership.llm.storage import read_table, written

#: Regions of racks of (shard, weight).
Tree = Sequence[Sequence[Sequence[tuple[int, float]]]]


def even_tree(shards: int, rack: int = 2, racks: int = 2) -> Tree:
    """Shards 0 to ``shards - 1`` of equal weight, filled into racks, the racks into regions."""
    groups = [[(s, 1.0) for s in range(i, min(i + rack, shards))] for i in range(0, shards, rack)]
    return [groups[i : i + racks] for i in range(0, len(groups), racks)]


def with_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own."""
    return [*tree, [[(shard, weight)]]]


def _descend(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """What hangs below the child with the least draw; ``children`` has each one's weight and content."""
    draws = []
    for place, (weight, below) in children.items():
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(place)), 11)
        draw = -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(weight)
        draws.append(F.struct(draw.alias("draw"), below.alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def tree_shard(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` descends to; null keys share one shard. Shards without weight get none."""
    regions = {}
    for i, racks in enumerate(tree):
        held = {}
        for j, rack in enumerate(racks):
            shards = {f"{i}/{j}/{shard}": (weight, F.lit(shard)) for shard, weight in rack if weight > 0}
            if shards:
                held[f"{i}/{j}"] = (sum(w for w, _ in shards.values()), _descend(key, shards))
        if held:
            regions[f"{i}"] = (sum(w for w, _ in held.values()), _descend(key, held))
    return _descend(key, regions)


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Each document's shard, its place in the shard, and its shard in the tree ``grown``.

    Takes ``doc_id`` and ``text`` and ignores other columns. ``size`` is the text's UTF-8
    length plus one, and a null text counts as empty. ``slot`` numbers the rows of a shard
    from 0 without gaps. Rows with equal or null ``doc_id`` share a shard and get slots of
    their own. An empty table gives an empty table.

    Slots come from counts per shard and input partition, so no task ever holds more of
    a shard than one input partition does.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            tree_shard(F.col("doc_id"), tree).alias("shard"),
            tree_shard(F.col("doc_id"), grown).alias("grown_shard"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shards",
    ).withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "part").orderBy("row")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "part"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("start") + F.col("place")).alias("slot"),
            "grown_shard",
        )
    )


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """All documents in ``shards`` equal shards, and where one more shard would put them."""
    docs = read_table(spark, sf_dir, "documents")
    tree = even_tree(shards)
    return shard_documents(docs, tree, with_region(tree, shards))
