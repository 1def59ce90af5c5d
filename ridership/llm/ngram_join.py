"""Similarity join of documents on their word n-grams.

Two texts are linked if the Jaccard similarity of their n-gram sets reaches a threshold.
MinHash signatures are cut into bands; texts that agree in a band are candidates, and the
number of bands and rows follows from the wanted recall. Candidates form groups, within
which full n-gram sets are compared, block by block: a group of any size is spread over
many tasks, and pairs are counted there instead of being written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.llm import texts
from ridership.llm.components import connected_components
from ridership.llm.storage import map_batches, read_table, written

N = 5
SIMILARITY = 0.8
RECALL = 0.9999
#: Texts of one candidate group that are compared with each other in one step.
BLOCK_TEXTS = 512


def banding(similarity: float, recall: float, rows: int = 6) -> tuple[int, int]:
    """Bands, and rows of each, that find a pair of this similarity with the wanted recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)), rows


def ngrams(column: pa.Array, n: int = N) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of each text in turn, and the row offsets.

    Words are lower-cased and split at white space. A text of fewer than ``n`` words is
    one n-gram; a text without words has none.
    """
    data, at = texts.text_bytes(column)
    data = texts.LOWER[data]
    starts, ends, word_at = texts.words(data, at, texts.NOT_SPACE)
    hashes = texts.word_hashes(data, starts, ends)
    first, grams = texts.window_hashes(hashes, word_at, n)
    sizes = np.diff(word_at)
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    whole = texts.span_hashes(texts.prefix_hashes(hashes), word_at[short], word_at[short + 1])
    row = np.concatenate([np.searchsorted(word_at, first, "right") - 1, short])
    grams = np.concatenate([grams, whole])
    order = np.lexsort((grams, row))
    row, grams = row[order], grams[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def signatures(grams: np.ndarray, at: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash per band of each non-empty set's MinHash signature."""
    starts = at[:-1][at[1:] > at[:-1]]
    out = np.zeros((len(starts), bands), np.uint64)
    seeds = np.random.default_rng(11).integers(0, 2**32, (bands * rows, 2), np.uint32)
    low = (grams >> np.uint64(32)).astype(np.uint32)
    for i, (shift, factor) in enumerate(seeds):
        least = np.minimum.reduceat((low ^ shift) * (factor | np.uint32(1)), starts) if len(starts) else np.zeros(0, np.uint32)
        out[:, i // rows] = texts.mix(out[:, i // rows] + least.astype(np.uint64) + np.uint64(i + 1))
    return out


def compare(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between the texts of side 0 and those of side 1, or among side 0 if it is alone.

    Returns for every text how many it is linked to and the least text that it is connected
    with here. Shared n-grams are counted by products of incidence matrices, from which
    n-grams that only one text has are left out.
    """
    group = group.drop_duplicates("node").sort_values("node", ignore_index=True)
    nodes, side = group["node"].to_numpy(), group["side"].to_numpy()
    sets = [np.frombuffer(g, np.uint64) for g in group["grams"]]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, first, number, times = np.unique(np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True)
    place = np.empty(len(first), np.int64)  # n-grams in the order of their first text, the single ones last
    place[np.argsort(np.where(times > 1, first, len(owner)), kind="stable")] = np.arange(len(first))
    common = times[number] > 1
    owner, column = owner[common], place[number[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        a, b = np.searchsorted(column, [start, start + 1024])
        used, row = np.unique(owner[a:b], return_inverse=True)
        part = np.zeros((len(used), 1024), np.float32)
        part[row, column[a:b] - start] = 1
        shared[np.ix_(used, used)] += part @ part.T
    linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if side.any():
        linked &= side[:, None] != side[None, :]
    root = np.arange(len(nodes))
    while True:
        after = np.minimum(root, np.where(linked, root[None, :], len(nodes)).min(1))
        after = after[after]
        if (after == root).all():
            return pd.DataFrame({"node": nodes, "links": linked.sum(1), "root": nodes[root]})
        root = after


def candidate_groups(nodes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the nodes that share a band with another one."""
    banded = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    shared = banded.groupBy("band", "hash").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return connected_components(banded.join(shared, ["band", "hash"]).select(F.col("node").alias("a"), F.col("leader").alias("b")))


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class and links of every row of ``docs``.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id``, ``same``
    (the text's checksum), ``class_id`` (the ``doc_id`` of the first row connected through
    equal texts and links), ``first`` (whether this row is that one, or equal to it in id
    and text) and ``n_links`` (the number of other texts that are similar enough; equal
    texts count once). A text without words is alone in its class. An empty table gives an
    empty table.
    """
    bands, rows = banding(similarity, recall)
    kind = dict(docs.dtypes)["doc_id"]
    keyed = docs.select("doc_id", "text", F.md5("text").alias("same"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.chunks(batch):
                grams, at = ngrams(part.column("text"))
                hashes, full = signatures(grams, at, bands, rows).astype(np.int64), np.diff(at) > 0
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(full * bands)]), pa.int32()), pa.array(hashes.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("same"), lists], ["doc_id", "same", "bands"])

    signed = written(map_batches(keyed, sign, f"doc_id {kind}, same string, bands array<bigint>"), "signatures").withColumn(
        "row", F.monotonically_increasing_id()
    )
    nodes = written(
        signed.where(F.size("bands") > 0)
        .groupBy("same")
        .agg(F.min(F.struct("row", "doc_id")).alias("first"), F.first("bands").alias("bands"))
        .select("same", F.col("first.row").alias("node"), F.col("first.doc_id").alias("doc_id"), "bands"),
        "distinct_texts",
    )
    groups = candidate_groups(nodes)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    small = sizes.where(F.col("n") <= BLOCK_TEXTS).agg(F.sum("n")).first()[0] or 0
    bins = F.lit(max(1, 4 * small // BLOCK_TEXTS))
    large = F.col("n") > BLOCK_TEXTS
    blocks = F.when(large, F.ceil(F.col("n") / BLOCK_TEXTS)).otherwise(1).cast("int")
    members = (
        groups.join(sizes, "component")
        .join(nodes.select("same", "node", "doc_id"), "node")
        .select(
            "node",
            "same",
            F.col("doc_id").alias("id"),
            F.when(large, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), bins)).alias("bin"),
            blocks.alias("blocks"),
            F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"),
        )
    )

    def collect_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.chunks(batch):
                grams, at = ngrams(part.column("text"))
                sets = pa.array([grams[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("node", "bin", "blocks", "block")), sets], ["node", "bin", "blocks", "block", "grams"])

    held = keyed.join(members, (keyed["same"] == members["same"]) & keyed["doc_id"].eqNullSafe(members["id"]))
    found = map_batches(
        held.select("node", "bin", "blocks", "block", "text"), collect_grams, "node bigint, bin bigint, blocks int, block int, grams binary"
    )
    paired = found.select("node", "bin", "grams", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "node",
        "bin",
        F.least("block", "other").alias("i"),
        F.greatest("block", "other").alias("j"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
        "grams",
    )
    compared = written(
        paired.groupBy("bin", "i", "j").applyInPandas(lambda g: compare(g, similarity), "node bigint, links bigint, root bigint"), "ngram_links"
    )
    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    roots = nodes.select("same", "node", "doc_id").join(classes, "node", "left").join(links, "node", "left")
    firsts = nodes.select(F.col("node").alias("component"), F.col("doc_id").alias("class_id"), F.col("same").alias("class_same"))
    placed = (
        roots.withColumn("component", F.coalesce("component", "node"))
        .join(firsts, "component")
        .select("same", "class_id", "class_same", F.coalesce("links", F.lit(0)).alias("links"))
    )
    alone = F.size("bands") == 0
    return signed.join(placed, "same", "left").select(
        "doc_id",
        "same",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("same") == F.col("class_same")))).alias("first"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )


def first_of_each_class(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row of each class of ``docs``, with all its columns; texts without words all stay."""
    firsts = join_similar(docs, similarity, recall).where("first and same is not null").select("doc_id", "same").distinct()
    held = docs.select(F.struct("*").alias("doc"), F.md5("text").alias("same"), F.col("doc_id").alias("id"))
    worded = F.coalesce(F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    met = held.where(worded).join(firsts, (held["same"] == firsts["same"]) & held["id"].eqNullSafe(firsts["doc_id"]), "left_semi")
    one = met.groupBy("same", "id").agg(F.first("doc").alias("doc")).select("doc.*")
    return one.unionByName(docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))))


def document_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near duplicates and the number of other texts it is linked to."""
    return join_similar(read_table(spark, sf_dir, "documents")).select("doc_id", "class_id", "n_links")
