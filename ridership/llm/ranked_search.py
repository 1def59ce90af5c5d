"""Ranked search over compressed postings, after the MaxScore method with block maxima.

The index is stored in shards. A term's postings lie in blocks of ``BLOCK`` documents, each
with the most that a term can add to a score there. A search splits a query's lists: those
whose bounds together stay below the tenth best score so far can't bring up a document
alone, so only the other, essential lists are read as a whole. What these find is checked
against the blocks of the rest, and most blocks are never decompressed. Every task keeps
the best documents of the shards it has seen; the tasks' lists are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridership.llm import texts
from ridership.llm.storage import map_batches, read_table, written

BLOCK = 64
#: Words of a shard; a shard ends with the batch that reaches them.
SHARD_WORDS = 2_000_000
#: Queries searched for in one go, and bytes of their texts; more of them are several goes.
QUERIES = 2_000
QUERY_BYTES = 4 << 20
BEST = 10

ARRAYS = {"lengths": np.int32, "terms": np.uint64, "df": np.int32, "first": np.int32, "begin": np.int32, "most": np.int32, "least": np.int32, "postings": np.uint8}
INDEX = "doc_id array<{id}>, n_docs bigint, n_terms bigint, " + ", ".join(f"{a} binary" for a in ARRAYS)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2**35 in as few bytes as their size needs, and where each one begins."""
    size = np.ones(len(values), np.int64)
    for bits in (7, 14, 21, 28):
        size += values >= 1 << bits
    at = np.concatenate([[0], np.cumsum(size)])
    out = np.zeros(at[-1], np.uint8)
    for i in range(5):
        longer = np.flatnonzero(size > i)
        more = np.where(size[longer] > i + 1, 128, 0)
        out[at[longer] + i] = (values[longer] >> (7 * i)) & 127 | more
    return out, at


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    if not len(data):
        return np.zeros(0, np.int64)
    ends = np.flatnonzero(data < 128) + 1
    starts = np.concatenate([[0], ends[:-1]])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts)


def build_postings(hashes: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of a shard from its documents' terms in turn and their numbers.

    ``df`` counts the documents of each of the sorted ``terms``. Each block has its
    ``first`` document, where it begins in ``postings``, the most often that its term stands
    in a document, and the least length of its documents.
    """
    doc = np.repeat(np.arange(len(lengths)), lengths)
    order = np.argsort(hashes, kind="stable")
    hashes, doc = hashes[order], doc[order]
    new_term = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    new = new_term.copy()
    new[1:] |= doc[1:] != doc[:-1]
    at = np.flatnonzero(new)
    doc, times = doc[at], np.diff(np.append(at, len(hashes)))
    term_at = np.flatnonzero(new_term[at])
    df = np.diff(np.append(term_at, len(at)))
    place = np.arange(len(at)) - np.repeat(term_at, df)
    starts = np.flatnonzero(place % BLOCK == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[starts] = 0
    packed, byte_at = pack(np.stack([gaps, times], 1).ravel())
    most, least = (f.reduceat(x, starts) if len(starts) else x for f, x in ((np.maximum, times), (np.minimum, lengths[doc])))
    found = {
        "lengths": lengths, "terms": hashes[at[term_at]], "df": df, "first": doc[starts], "begin": np.append(byte_at[:-1:2][starts], len(packed)),
        "most": most, "least": least, "postings": packed,
    }
    return {name: found[name].astype(kind) for name, kind in ARRAYS.items()}


def build_index(docs: DataFrame) -> DataFrame:
    """The index shards of ``docs`` (``doc_id`` and ``text``; other columns are ignored)."""
    kind = dict(docs.dtypes)["doc_id"]

    def shard(ids: list[pa.Array], hashes: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
        n = np.concatenate(lengths)
        arrays = build_postings(np.concatenate(hashes), n)
        ids = pa.concat_arrays(ids)
        columns = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([int((n > 0).sum())]), pa.array([int(n.sum())])]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array([a.tobytes()]) for a in arrays.values())], ["doc_id", "n_docs", "n_terms", *arrays])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, lengths = [], [], []
        for batch in batches:
            for part in texts.chunks(batch):
                data, at = texts.text_bytes(part.column("text"))
                data = texts.LOWER[data]
                starts, ends, word_at = texts.words(data, at, texts.ALPHANUMERIC)
                ids.append(part.column("doc_id"))
                hashes.append(texts.word_hashes(data, starts, ends))
                lengths.append(np.diff(word_at))
                if sum(map(len, hashes)) >= SHARD_WORDS:
                    yield shard(ids, hashes, lengths)
                    ids, hashes, lengths = [], [], []
        if ids:
            yield shard(ids, hashes, lengths)

    return map_batches(docs.select("doc_id", "text"), run, INDEX.format(id=kind))


@dataclass(frozen=True)
class Statistics:
    """Documents with terms, and all their terms, of the whole index."""

    docs: int
    terms: int

    def part(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight."""
        m = 10 + (90 * lengths.astype(np.int64) * self.docs) // self.terms
        return (1_000_000_000 * times.astype(np.int64)) // (1000 * times.astype(np.int64) + 8 * m)

    def weights(self, df: np.ndarray) -> np.ndarray:
        """The weights of terms that stand in ``df`` documents."""
        return np.floor(1000 * np.log((2 * self.docs + 2) / (2 * df + 1))).astype(np.int64)


@dataclass
class Shard:
    """One shard, and the lists of it that were read as a whole."""

    arrays: dict[str, np.ndarray]
    stats: Statistics
    known: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.block_at = np.concatenate([[0], np.cumsum(-(-self.arrays["df"].astype(np.int64) // BLOCK))])
        self.bounds = self.stats.part(self.arrays["most"], self.arrays["least"])

    def read(self, term: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in these blocks of a term, and what it adds for each unit of weight."""
        begin = self.arrays["begin"]
        raw = [self.arrays["postings"][begin[b] : begin[b + 1]] for b in blocks]
        pairs = unpack(np.concatenate(raw)).reshape(-1, 2)
        counts = np.minimum(BLOCK, self.arrays["df"][term] - (blocks - self.block_at[term]) * BLOCK)
        start = np.cumsum(counts) - counts
        steps = np.cumsum(pairs[:, 0])
        docs = steps + np.repeat(self.arrays["first"][blocks] - steps[start], counts)
        return docs, self.stats.part(pairs[:, 1], self.arrays["lengths"][docs])

    def whole(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """All of a term's documents, as ``read`` gives them."""
        if term not in self.known:
            self.known[term] = self.read(term, np.arange(self.block_at[term], self.block_at[term + 1]))
        return self.known[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may score ``least`` or more, with their scores; others may be left out."""
        bounds = weights * np.array([self.bounds[self.block_at[t] : self.block_at[t + 1]].max() for t in terms])
        order = np.argsort(bounds, kind="stable")
        terms, weights, sums = terms[order], weights[order], np.cumsum(bounds[order])
        essential = int(np.searchsorted(sums, least))
        scores = np.zeros(len(self.arrays["lengths"]), np.int64)
        for term, weight in zip(terms[essential:], weights[essential:], strict=True):
            docs, part = self.whole(term)
            scores[docs] += weight * part
        left = np.flatnonzero(scores)
        for i in range(essential - 1, -1, -1):
            left = left[scores[left] + sums[i] >= least]
            if not len(left):
                break
            low, high = self.block_at[terms[i]], self.block_at[terms[i] + 1]
            block = low + np.maximum(np.searchsorted(self.arrays["first"][low:high], left, "right") - 1, 0)
            able = scores[left] + weights[i] * self.bounds[block] + (sums[i - 1] if i else 0) >= least
            left, block = left[able], block[able]
            if len(left):
                docs, part = self.read(terms[i], np.unique(block))
                place = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
                scores[left] += np.where(docs[place] == left, weights[i] * part[place], 0)
        left = left[scores[left] >= max(least, 1)]
        return left, scores[left]


def query_terms(queries: list[tuple[object, str]]) -> dict[object, np.ndarray]:
    """The distinct term hashes of each query; texts of one id are one query."""
    data, at = texts.text_bytes(pa.array([t for _, t in queries], pa.string()))
    data = texts.LOWER[data]
    starts, ends, word_at = texts.words(data, at, texts.ALPHANUMERIC)
    hashes = texts.word_hashes(data, starts, ends)
    found: dict[object, np.ndarray] = {}
    for (item, _), a, b in zip(queries, word_at[:-1], word_at[1:], strict=True):
        found[item] = np.union1d(found.get(item, hashes[:0]), hashes[a:b])
    return found


def document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents of the whole index each of the sorted ``terms`` stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(len(terms), np.int64)
        for batch in batches:
            for listed, n in zip(batch.column("terms"), batch.column("df"), strict=True):
                listed, n = np.frombuffer(listed.as_buffer(), np.uint64), np.frombuffer(n.as_buffer(), np.int32)
                _, mine, theirs = np.intersect1d(terms, listed, assume_unique=True, return_indices=True)
                df[mine] += n[theirs]
        mine = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(mine), pa.array(df[mine])], ["term", "df"])

    found = map_batches(index.select("terms", "df"), count, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    out = np.zeros(len(terms), np.int64)
    out[found.column("term").to_numpy()] = found.column("df").to_numpy()
    return out


def leading(ids: pa.Array, scores: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` highest scores, equal ones by ascending id, null ids last."""
    able = np.flatnonzero(scores >= np.partition(scores, -best)[-best]) if len(scores) > best else np.arange(len(scores))
    keys = pa.table({"score": scores[able], "id": ids.take(pa.array(able))})
    return able[pc.sort_indices(keys, [("score", "descending"), ("id", "ascending")]).to_numpy()[:best]]


def search_index(index: DataFrame, queries: list[tuple[object, str]], stats: Statistics, best: int, item: str) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of each query's best documents in every task's shards."""
    asked = query_terms(queries)
    terms = np.unique(np.concatenate(list(asked.values())))
    weights = stats.weights(document_counts(index, terms))
    wanted = [np.searchsorted(terms, a) for a in asked.values()]
    items = pa.array(list(asked))
    kind = index.schema["doc_id"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.Array, np.ndarray] | None] = [None] * len(wanted)
        for batch in batches:
            for row in range(len(batch)):
                ids = batch.column("doc_id")[row].values
                shard = Shard({a: np.frombuffer(batch.column(a)[row].as_buffer(), kind) for a, kind in ARRAYS.items()}, stats)
                if not len(shard.arrays["terms"]):
                    continue
                place = np.minimum(np.searchsorted(shard.arrays["terms"], terms), len(shard.arrays["terms"]) - 1)
                there = (shard.arrays["terms"][place] == terms) & (weights > 0)
                for q, mine in enumerate(wanted):
                    mine = mine[there[mine]]
                    if not len(mine):
                        continue
                    full = held[q] is not None and len(held[q][1]) == best
                    docs, scores = shard.search(place[mine], weights[mine], int(held[q][1].min()) if full else 0)
                    found = ids.take(pa.array(docs))
                    if held[q] is not None:
                        found, scores = pa.concat_arrays([held[q][0], found]), np.concatenate([held[q][1], scores])
                    top = leading(found, scores, best)
                    held[q] = found.take(pa.array(top)), scores[top]
        for q, kept in enumerate(held):
            if kept is not None and len(kept[1]):
                yield pa.RecordBatch.from_arrays([items.take(pa.array([q] * len(kept[1]))), kept[0], pa.array(kept[1])], ["item_id", "doc_id", "score"])

    return map_batches(index, run, f"item_id {item}, doc_id {kind}, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, at_once: int = QUERIES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other
    columns are ignored. Terms are runs of letters, digits and characters beyond ASCII, in
    lower case. A rare term weighs more, and a term adds more to a short text and if it is
    repeated. Equal scores are ranked by ascending ``doc_id``, null ids last. Null and empty
    texts have no terms and are never found; a query without terms, or without an id, finds
    nothing; texts of one ``item_id`` are one query. Repeated rows are ranked one by one.
    Empty tables give an empty table.
    """
    index = written(build_index(docs), "search_index")
    total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    known = queries.where("item_id is not null and text is not null").select("item_id", "text")
    item, kind = dict(known.dtypes)["item_id"], dict(docs.dtypes)["doc_id"]
    found = docs.sparkSession.createDataFrame([], f"item_id {item}, doc_id {kind}, score bigint")
    n, size = known.agg(F.count("text"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    if n and total[1]:
        blocks = max(1, -(-n // at_once), -(-size // QUERY_BYTES))
        for block in range(blocks):
            mine = [tuple(r) for r in known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
            if any(len(t) for t in query_terms(mine).values()):
                found = found.unionByName(written(search_index(index, mine, Statistics(*total), best, item), "search_results"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
