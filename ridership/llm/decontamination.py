"""Benchmark passages found in training documents through a positional inverted index.

The index is stored in segments, one for every few megabytes of documents. A segment lists,
for each word, the positions at which it stands. A search reads a passage's lists from the
rarest word on: shifted by the word's place in the passage, the lists must meet in one
start position. Segments are searched where they lie, so no posting is ever shuffled, and a
common word costs nothing where a rarer one of the passage is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.llm import texts
from ridership.llm.storage import map_batches, read_table, written

WINDOW = 10
#: Passages searched for in one go; a larger benchmark is searched for in several.
BLOCK_ITEMS = 20_000

SEGMENT = "doc_id {id}, words array<bigint>, terms binary, ends binary, positions binary"

FOUND = ["doc_id", "words", "terms", "ends", "positions", "items", "hit"]


@dataclass(frozen=True)
class Segment:
    """Postings of some documents: ``positions`` grouped by the sorted ``terms``, up to ``ends``.

    Positions count the words of all documents in turn; ``at`` is the first of each document.
    """

    terms: np.ndarray
    ends: np.ndarray
    positions: np.ndarray
    at: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> Segment:
        """The postings of a column of texts."""
        data, at = texts.text_bytes(column)
        data = texts.LOWER[data]
        starts, ends, word_at = texts.words(data, at, texts.ALPHANUMERIC)
        hashes = texts.word_hashes(data, starts, ends)
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) if len(ordered) else np.zeros(0, np.int64)
        return Segment(ordered[last], (last + 1).astype(np.int32), order.astype(np.int32), word_at)

    def postings(self, term: int) -> np.ndarray:
        """The positions of the term with this number."""
        return self.positions[self.ends[term - 1] if term else 0 : self.ends[term]]

    def find(self, windows: np.ndarray, slop: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """The number of each window that occurs, and the positions of its words, a row per occurrence.

        ``windows`` has a row of term hashes per window. With ``slop`` every word may stand
        up to that many words from its place, counted from the window's rarest word.
        """
        if not len(self.terms):
            return
        number = np.minimum(np.searchsorted(self.terms, windows), len(self.terms) - 1)
        there = np.flatnonzero((self.terms[number] == windows).all(1))
        sizes = np.diff(self.ends, prepend=0)
        for w in there:
            rare = np.argsort(sizes[number[w]], kind="stable")
            starts = self.postings(number[w, rare[0]]).astype(np.int64) - rare[0]
            row = np.searchsorted(self.at, starts + rare[0], "right") - 1
            inside = (starts >= self.at[row]) & (starts + windows.shape[1] <= self.at[row + 1])
            starts, row = starts[inside], row[inside]
            for place in rare[1:]:
                if not len(starts):
                    break
                _, met = self.near(number[w, place], starts + place, row, slop)
                starts, row = starts[met], row[met]
            if len(starts):
                found = starts[:, None] + np.arange(windows.shape[1])
                for place in rare[1:] if slop else ():
                    found[:, place], _ = self.near(number[w, place], starts + place, row, slop)
                yield int(w), found

    def near(self, term: int, places: np.ndarray, row: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """A position of the term for each of ``places``, and whether it lies in its document within ``slop``.

        It is the place itself if the term stands there, and else the first position in reach.
        """
        listed = self.postings(term)
        low = np.maximum(places - slop, self.at[row])
        high = np.minimum(places + slop, self.at[row + 1] - 1)
        near = listed[np.minimum(np.searchsorted(listed, low), len(listed) - 1)]
        if slop:
            exact = listed[np.minimum(np.searchsorted(listed, places), len(listed) - 1)]
            near = np.where(exact == places, exact, near)
        return near, (near >= low) & (near <= high)


def build_index(docs: DataFrame) -> DataFrame:
    """The index segments of ``docs`` (``doc_id`` and ``text``; other columns are ignored)."""
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.chunks(batch):
                s = Segment.of(part.column("text"))
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("doc_id"))
                blobs = [pa.array([x.tobytes()]) for x in (s.terms, s.ends, s.positions)]
                yield pa.RecordBatch.from_arrays([ids, pa.array([s.at]), *blobs], ["doc_id", "words", "terms", "ends", "positions"])

    return map_batches(docs.select("doc_id", "text"), run, SEGMENT.format(id=f"array<{kind}>"))


def passage_windows(items: list[tuple[str, str]], n: int = WINDOW) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Distinct windows of ``n`` words by their length, each with the number of its item.

    An item of fewer words is one window, an item without words none.
    """
    data, at = texts.text_bytes(pa.array([t for _, t in items], pa.string()))
    data = texts.LOWER[data]
    starts, ends, word_at = texts.words(data, at, texts.ALPHANUMERIC)
    hashes = texts.word_hashes(data, starts, ends)
    found: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, (a, b) in enumerate(zip(word_at[:-1], word_at[1:], strict=True)):
        size = min(n, b - a)
        if size:
            found.setdefault(int(size), []).extend((i, hashes[s : s + size]) for s in range(a, b - size + 1))
    return {size: (np.stack([w for _, w in ws]), np.array([i for i, _ in ws])) for size, ws in found.items()}


def search(index: DataFrame, benchmark: DataFrame, slop: int = 0) -> DataFrame:
    """Each indexed document's word count, hit words and the benchmark items found in it.

    ``benchmark`` has ``item_id`` and ``text``. Words of a window of an item that occurs in
    a document are hit; with ``slop`` the window's words may be that far from their places.
    Items without id or text are not searched for, and items of one id count as one.
    """
    known = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    blocks = max(1, -(-known.count() // BLOCK_ITEMS))
    kind = index.schema["doc_id"].dataType.elementType.simpleString()
    hits = index.select("*", F.array().cast("array<array<string>>").alias("items"), F.lit(b"").alias("hit"))

    def searcher(items: list[tuple[str, str]], last: bool):
        windows = passage_windows(items, WINDOW)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    one = batch.slice(row, 1)
                    at = one.column("words")[0].values.to_numpy()
                    terms, ends, positions, hit = (one.column(c)[0].as_py() for c in ("terms", "ends", "positions", "hit"))
                    segment = Segment(np.frombuffer(terms, np.uint64), np.frombuffer(ends, np.int32), np.frombuffer(positions, np.int32), at)
                    marks = np.frombuffer(hit, bool).copy() if hit else np.zeros(at[-1], bool)
                    names = [set(x) for x in one.column("items")[0].as_py()] or [set() for _ in at[1:]]
                    for hashes, owner in windows.values():
                        for w, places in segment.find(hashes, slop):
                            marks[places.ravel()] = True
                            for doc in np.unique(np.searchsorted(at, places[:, 0], "right") - 1):
                                names[doc].add(items[owner[w]][0])
                    lists = pa.array([sorted(x) for x in names], pa.list_(pa.string()))
                    if last:
                        before = np.concatenate([[0], np.cumsum(marks)])
                        counts = [pa.array(np.diff(at)), pa.array(before[at[1:]] - before[at[:-1]])]
                        yield pa.RecordBatch.from_arrays([one.column("doc_id")[0].values, *counts, lists], ["doc_id", "n_words", "n_hit", "items"])
                    else:
                        of_all = pa.ListArray.from_arrays(pa.array([0, len(lists)], pa.int32()), lists)
                        yield pa.RecordBatch.from_arrays([*(one.column(c) for c in FOUND[:5]), of_all, pa.array([marks.tobytes()])], FOUND)

        return run

    for block in range(blocks):
        mine = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        last = block == blocks - 1
        schema = f"doc_id {kind}, n_words bigint, n_hit bigint, items array<string>" if last else hits.schema
        hits = map_batches(hits, searcher([tuple(r) for r in mine.collect()], last), schema)
        if not last:  # written, so that neither the driver nor a task holds more than one block
            hits = written(hits, "passage_hits")
    return hits


def find_contaminated(docs: DataFrame, benchmark: DataFrame, slop: int = 0) -> DataFrame:
    """``search`` over a stored index of ``docs``; one row per row of ``docs``.

    Null and empty texts have no words and no hits. Repeated rows are reported alike. An
    empty table gives an empty table, and an empty benchmark hits nothing.
    """
    return search(written(build_index(docs), "word_postings"), benchmark, slop)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in benchmark passages, and in which items'."""
    found = find_contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark window occurs.

    Rows are told apart by ``doc_id`` and the text's checksum, so equal rows leave together.
    """
    keyed = docs.select(F.struct("doc_id", F.md5("text").alias("same")).alias("doc_id"), "text")
    hit = find_contaminated(keyed, benchmark).where("n_hit > 0").select("doc_id.*").distinct()
    same = F.md5(docs["text"]) == hit["same"]
    return docs.join(hit, same & docs["doc_id"].eqNullSafe(hit["doc_id"]), "left_anti")
