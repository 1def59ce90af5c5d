"""Removal of long passages that repeat anywhere in a corpus.

A byte goes if some string of ``LENGTH`` bytes over it also starts elsewhere. Suffixes
agree on such a string exactly if they stay together when all suffixes of all shards are
interleaved by ever longer prefixes. Two observations keep that affordable:

- Every string of ``LENGTH`` bytes holds an anchor, its ``SEED`` bytes with the least hash.
  Equal strings have equal anchors at equal places, so shards list anchors only, about
  one for every hundred bytes, with the stretch of text that each one stands for.
- Refinement goes in rounds, each only for what the last one left together: by anchor, by
  whole stretch, by blocks of ``BLOCK`` neighbouring strings where stretches of one anchor
  differ, and by single string where blocks that share their common bytes differ.

Most of a corpus stands alone after the first round and is never looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.llm import texts
from ridership.llm.storage import map_batches, read_table, written

LENGTH = 400
SEED = 200
#: Neighbouring strings that are judged together before each is judged alone.
BLOCK = 16

KEY = ["key", "size"]


def unseen(part: pa.RecordBatch, seen: set[tuple[int, int]]) -> pa.RecordBatch:
    """The rows of ``part`` whose text isn't in ``seen`` yet; adds them.

    A task looks at equal texts once, so that a text with very many copies doesn't fill the
    lists of its anchors.
    """
    keys = list(zip(*(part.column(k).to_pylist() for k in KEY), strict=True))
    new = [key not in seen and not seen.add(key) for key in keys]
    return part.filter(pa.array(new, pa.bool_()))


def anchors(data: np.ndarray, at: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Row, first and last string start, place, hash, and hash of the stretch of every anchor.

    An anchor stands for the strings in a row of starts, relative to their text, whose
    least seed it is; its stretch is all that these strings cover.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none, none
    prefixes = texts.prefix_hashes(texts.byte_symbols(data))
    start = np.arange(len(data) - seed + 1)
    hashes = texts.span_hashes(prefixes, start, start + seed)
    bits = np.uint64(int(len(hashes)).bit_length())
    ranked = (hashes >> bits << bits) | start.astype(np.uint64)  # equal hashes: the first
    width = length - seed + 1
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(data) - length + 1
    least = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & ((np.uint64(1) << bits) - np.uint64(1))
    lengths = np.diff(at)
    row = np.repeat(np.arange(len(lengths)), lengths)[:n]
    valid = np.flatnonzero(start[:n] + length <= at[row + 1])
    if not len(valid):
        return none, none, none, none, none, none
    seed_at = least[valid].astype(np.int64)
    new = np.append(True, (seed_at[1:] != seed_at[:-1]) | (row[valid[1:]] != row[valid[:-1]]))
    first, last = valid[new], valid[np.append(new[1:], True)]
    seed_at, row = seed_at[new], row[first]
    stretch = texts.span_hashes(prefixes, first, last + length)
    stretch = texts.mix(stretch + ((seed_at - first) * length + last - first).astype(np.uint64))
    return row, first - at[row], last - at[row], seed_at - at[row], hashes[seed_at].astype(np.int64), stretch.astype(np.int64)


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes from each start to its end."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    taken = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken)])


def repeated_strings(blocks: DataFrame) -> DataFrame:
    """``first`` and ``last`` start of the strings of ``blocks`` that other stretches hold too.

    Blocks with the same core and margins are repeated as they are. Where margins differ,
    one block of each kind is taken apart: a string is the core with the margin's next
    bytes, fewer before it the more come after.
    """
    kinds = blocks.groupBy("core", "kind").agg(F.min("stretch").alias("keeper"), F.max("stretch").alias("other"))
    cores = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"))
    known = kinds.join(cores, "core").where("kinds > 1 or keeper <> other").drop("core")
    judged = written(blocks.join(known, "kind"), "judged_blocks")
    strings = written(
        judged.where("kinds > 1 and stretch = keeper")
        .withColumn("ahead", F.explode(F.sequence(BLOCK - 1 - F.length("after"), F.length("before"))))
        .select(
            *KEY,
            (F.col("first") + F.length("before") - F.col("ahead")).alias("start"),
            F.expr(f"xxhash64(core, ahead, substring(before, length(before) - ahead + 1, ahead), substring(after, 1, {BLOCK - 1} - ahead))").alias("string"),
            "stretch",
            (~F.col("whole") & (F.col("keeper") == F.col("other"))).alias("open"),
        ),
        "strings",
    )
    several = strings.groupBy("string").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b")).where("a <> b").select("string")
    single = strings.where("open").join(several, "string").select(*KEY, F.col("start").alias("first"), F.col("start").alias("last"))
    return judged.where("not whole and keeper <> other").select(*KEY, "first", "last").unionByName(single)


def repeated_spans(keyed: DataFrame, length: int, seed: int) -> DataFrame:
    """``key``, ``size`` and the ``spans`` (start, end) of repeated strings of each text that has any.

    Equal texts repeat each other as a whole. One of them is enough to find what other
    texts repeat.
    """
    long = keyed.where(F.col("size") >= length)
    copied = long.groupBy(KEY).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copied = copied.select(*KEY, F.lit(0).cast("long").alias("first"), (F.col("size") - length).cast("long").alias("last"))

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for part in texts.chunks(unseen(batch, seen)):
                row, *columns = anchors(*texts.text_bytes(part.column("text")), length, seed)
                keys = [part.column(k).take(pa.array(row)) for k in KEY]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns)], [*KEY, "first", "last", "seed", "anchor", "stretch"])

    listed = written(
        map_batches(
            long.select(*KEY, "text"),
            list_anchors,
            "key bigint, size int, first bigint, last bigint, seed bigint, anchor bigint, stretch bigint",
        ),
        "anchors",
    )
    # What is joined with these lists is written first: Spark then splits an anchor that near
    # copies have in common over many tasks.
    shared = written(listed.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor"), "repeated_anchors")
    left = written(listed.join(shared, "anchor"), "shared_anchors")
    stretches = left.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(*KEY)).alias("keeper"))
    differing = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches"))
    kinds = written(stretches.join(differing, "anchor"), "stretches")
    judged = written(
        left.join(kinds, ["anchor", "stretch"]).select(
            *KEY,
            "first",
            "last",
            "seed",
            "stretch",
            (F.col("times") > 1).alias("whole"),
            ((F.col("stretches") > 1) & ((F.col("times") == 1) | (F.struct(*KEY) == F.col("keeper")))).alias("split"),
        ),
        "judged_stretches",
    )

    def list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for part in texts.chunks(unseen(batch, seen)):
                data, at = texts.text_bytes(part.column("text"))
                prefixes = texts.prefix_hashes(texts.byte_symbols(data))
                parts = part.column("parts")
                row = np.repeat(np.arange(len(part)), np.diff(parts.offsets.to_numpy()))
                first, last, place, stretch, whole = (parts.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(5))
                # Equal strings have their anchor equally far ahead, and so fall into equal blocks.
                least, most = place - last, place - first
                n = most // BLOCK - least // BLOCK + 1
                of = np.repeat(np.arange(len(n)), n)
                begin = (least // BLOCK - np.cumsum(n) + n)[of] * BLOCK + np.arange(n.sum()) * BLOCK
                low, high = np.maximum(least[of], begin), np.minimum(most[of], begin + BLOCK - 1)
                base = at[row[of]] + place[of]
                start, end = base - begin, base - begin + length - BLOCK + 1
                core = texts.span_hashes(prefixes, start, end).astype(np.int64)
                keys = [part.column(k).take(pa.array(row[of])) for k in KEY]
                margins = [slices(data, base - high, start), slices(data, end, base - low + length)]
                columns = map(pa.array, (place[of] - high, place[of] - low, core, stretch[of], whole[of]))
                yield pa.RecordBatch.from_arrays([*keys, *columns, *margins], [*KEY, "first", "last", "core", "stretch", "whole", "before", "after"])

    parts = (
        judged.where("split").groupBy(KEY).agg(F.collect_set(F.struct("first", "last", "seed", "stretch", "whole")).alias("parts"))
    )
    blocks = written(
        map_batches(
            keyed.join(parts, KEY).select(*KEY, "text", "parts"),
            list_blocks,
            "key bigint, size int, first bigint, last bigint, core bigint, stretch bigint, whole boolean, before binary, after binary",
        ).withColumn("kind", F.xxhash64("core", "before", "after")),
        "blocks",
    )
    spans = judged.where("whole").select(*KEY, "first", "last").unionByName(repeated_strings(blocks)).unionByName(copied)
    return spans.groupBy(KEY).agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of every document.

    Takes ``doc_id`` and ``text`` and ignores other columns. A byte is removed if a string
    of ``length`` bytes over it also starts anywhere else, be it in the same text. Texts
    are UTF-8 bytes and strings don't cross texts; null, empty and shorter texts lose
    nothing. Repeated rows repeat each other. An empty table gives an empty table.
    ``length`` is ``BLOCK`` at least.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"), F.octet_length(text).alias("size"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.chunks(batch):
                data, at = texts.text_bytes(part.column("text"))
                spans, kept = [], []
                for row, found in enumerate(part.column("spans")):
                    own = data[at[row] : at[row + 1]]
                    if not found.is_valid:
                        spans.append([])
                        kept.append(own.tobytes())
                        continue
                    edge = np.zeros(len(own) + 1, np.int32)
                    first, last = (found.values.field(i).to_numpy() for i in range(2))
                    np.add.at(edge, first, 1)
                    np.add.at(edge, last + length, -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    starts, ends = texts.runs(gone, np.array([0, len(own)]))
                    spans.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
                    kept.append(own[~gone].tobytes())
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(at)), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"]
                )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    spans = written(repeated_spans(keyed, length, seed), "repeated_spans")
    return map_batches(keyed.join(spans, KEY, "left").select("doc_id", "text", "spans"), cut, schema)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses to passages of 400 bytes or more that repeat."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("has_repeats"),
    )
