import zlib
from collections import Counter

from pyspark.sql import functions as F

from ridership.llm.sharding import even_tree, shard_documents, tree_shard, with_region


def test_rows_sizes_and_gapless_slots(odd_docs):
    docs = odd_docs("one", "two")
    rows = shard_documents(docs, even_tree(3), even_tree(4)).collect()
    given = docs.collect()
    size = Counter((r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in given)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == size
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_a_new_shard_only_takes_rows(spark):
    keys = spark.range(20_000)
    for n in (1, 5, 8):
        moves = keys.select(tree_shard(F.col("id"), even_tree(n)).alias("a"), tree_shard(F.col("id"), with_region(even_tree(n), n)).alias("b"))
        assert moves.where("a != b and b != " + str(n)).count() == 0
        share = moves.where(f"b = {n}").count() / 20_000
        assert abs(share - 1 / (n + 1)) < 0.02


def test_weights_steer_shares_and_confine_movement(spark):
    keys = spark.range(20_000)
    before = [[[(0, 1.0), (1, 2.0)]], [[(2, 1.0)], [(3, 4.0)]]]
    after = [[[(0, 1.0), (1, 2.0)]], [[(2, 1.0)], [(3, 8.0)]]]
    rows = keys.select(tree_shard(F.col("id"), before).alias("a"), tree_shard(F.col("id"), after).alias("b"))
    shares = {r["a"]: r["count"] / 20_000 for r in rows.groupBy("a").count().collect()}
    for shard, weight in ((0, 1), (1, 2), (2, 1), (3, 4)):
        assert abs(shares[shard] - weight / 8) < 0.02
    # Keys come into the heavier region, and within it only into the heavier rack.
    assert rows.where("a != b and b < 2").count() == 0
    assert rows.where("a >= 2 and a != b and b != 3").count() == 0
    assert rows.where("a < 2 and b = 2").count() > 0


def test_trees_of_other_shape_place_keys_elsewhere(spark):
    flat, deep = [[[(s, 1.0) for s in range(4)]]], even_tree(4)
    rows = spark.range(10_000).select(tree_shard(F.col("id"), flat).alias("a"), tree_shard(F.col("id"), deep).alias("b"))
    assert 0.6 < rows.where("a != b").count() / 10_000 < 0.9
    for side in "ab":
        assert all(abs(r["count"] - 2500) < 250 for r in rows.groupBy(side).count().collect())


def test_empty_table(no_docs):
    assert shard_documents(no_docs, even_tree(8), even_tree(9)).count() == 0
