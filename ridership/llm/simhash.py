"""Near-duplicate groups by SimHash fingerprints, found without missing a pair.

A text's fingerprint has a bit for each bit of its shingles' hashes, set where most hashes
have it. Texts are linked if their fingerprints differ in few bits. Covering masks find
the links: each bit gets a number, and the mask of ``v`` takes the bits whose number has
an odd count of ones in common with ``v``. For any few bits some mask avoids them all, so
two fingerprints that differ only there fall into one bucket of that mask's table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridership.llm import texts
from ridership.llm.components import connected_components
from ridership.llm.shingles import joined_words
from ridership.llm.storage import map_batches, read_table, written

WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints of one bucket that are compared with each other; those of larger buckets
#: are linked through the fingerprints halfway between them.
BUCKET = 1024

_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of each text in turn, repeats included, and the row offsets.

    A text of fewer than ``words`` words is one shingle, a text without words has none.
    """
    data, at = texts.text_bytes(column)
    data = texts.LOWER[data]
    starts, ends, word_at = texts.words(data, at, texts.NOT_SPACE)
    joined, begin = joined_words(data, starts, ends)
    n = np.diff(word_at)
    counts = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    shingle_at = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(n)), counts)
    first = word_at[row] + np.arange(len(row)) - shingle_at[row]
    last = first + np.minimum(n, words)[row]
    raw = joined.tobytes()
    shingles = (raw[a:b] for a, b in zip(begin[first].tolist(), (begin[last] - 1).tolist(), strict=True))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(row)), shingle_at


def majority_bits(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each row, the bits that over half of its hashes have; zero for a row without any."""
    n = np.diff(at)
    blocks = -(-n // 255)  # a byte of a sum counts one bit over that many hashes
    block_at = np.concatenate([[0], np.cumsum(blocks)])
    row = np.repeat(np.arange(len(n)), blocks)
    starts = at[row] + (np.arange(len(row)) - block_at[row]) * 255
    full = np.flatnonzero(n)
    bits = np.zeros((len(n), 64), bool)
    for i in range(8 if len(full) else 0):
        sums = np.add.reduceat((hashes >> np.uint64(i)) & _LANES, starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), block_at[:-1][full], axis=0)
        bits[full, i::8] = 2 * counts > n[full, None]
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of 64 bits such that any ``radius`` bits lie outside one of them, as signed numbers."""
    size = 2 ** (radius + 1)
    number = [1 + bit % (size - 1) for bit in range(64)]
    masks = [sum(1 << bit for bit in range(64) if (number[bit] & v).bit_count() % 2) for v in range(1, size)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (bigint) of every row's ``text``; null and empty give 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.chunks(batch):
                bits = majority_bits(*shingle_hashes(part.column("text"), words))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {dict(docs.dtypes)['doc_id']}, fingerprint bigint")


def compare_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with the least one that it is connected with inside its bucket."""
    for batch in batches:
        found = []
        for bucket in batch.column("members"):
            member = np.unique(bucket.values.to_numpy())
            near = np.bitwise_count(member[:, None] ^ member[None, :]) <= radius
            root = np.arange(len(member))
            while True:
                after = np.where(near, root[None, :], len(member)).min(1)
                after = after[after]
                if (after == root).all():
                    break
                root = after
            moved = root != np.arange(len(member))
            found.append((member[moved], member[root[moved]]))
        a, b = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(2))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def linked_halfway(members: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints of ``members`` within ``radius`` bits.

    Two fingerprints are that close exactly if some value is within half the radius of
    both. Every fingerprint lists these values, and those with a value in common are linked
    to the least of them: the work grows with their number, not with that of their pairs.
    """
    flips = [sum(1 << bit for bit in bits) for k in range(radius // 2 + 1) for bits in combinations(range(64), k)]
    masks = F.lit(np.array(flips, np.uint64).view(np.int64).tolist())
    around = members.select("fingerprint", F.explode(masks).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    least = around.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return around.join(least, "middle").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect the fingerprints of ``distinct`` as all close pairs do.

    ``radius`` is even and at most 4. No bucket is cut short: one of more than ``bucket``
    fingerprints is linked by ``linked_halfway``.
    """
    tables = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(covering_masks(radius))])
    dealt = distinct.select("fingerprint", F.explode(tables).alias("bucket"))
    shared = written(dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "fingerprint_buckets")
    small = dealt.join(shared.where(F.col("n") <= bucket), "bucket").groupBy("bucket").agg(F.collect_list("fingerprint").alias("members"))
    links = map_batches(small.select("members"), lambda batches: compare_buckets(batches, radius), "a bigint, b bigint")
    crowded = dealt.join(shared.where(F.col("n") > bucket), "bucket").select("fingerprint").distinct()
    return links.unionByName(linked_halfway(crowded, radius))


def group_near_duplicates(docs: DataFrame, words: int = WORDS, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every row of ``docs``.

    Takes ``doc_id`` and ``text`` and ignores other columns. ``component_id`` is the least
    ``doc_id`` reachable over links, which join fingerprints that differ in ``radius`` bits
    or fewer. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows get equal results. A null ``doc_id`` is never the least one, unless a group
    has no other. An empty table gives an empty table.
    """
    marked = written(fingerprints(docs, words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    components = connected_components(fingerprint_links(distinct, radius, bucket)).withColumnRenamed("node", "fingerprint")
    component = F.coalesce("component", "fingerprint").alias("component")
    placed = written(distinct.join(components, "fingerprint", "left").select("fingerprint", component, "first"), "fingerprint_components")
    # Written first, so that Spark splits a component of very many fingerprints in the join.
    least = written(placed.groupBy("component").agg(F.min("first").alias("component_id")), "least_documents")
    known = placed.join(least, "component").select("fingerprint", "component_id")
    return marked.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits, and its group of near duplicates."""
    found = group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
