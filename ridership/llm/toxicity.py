"""Toxicity scores from a sparse linear model over hashed word n-grams.

A logistic regression reads which words, word pairs and pairs with one word skipped occur
in a text. FTRL-proximal learning gives every coordinate its own rate and keeps a weight
at zero until its gradients outgrow the L1 penalty, so few weights remain and the model
travels to the executors as two small arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridership.llm import texts
from ridership.llm.storage import first_by_hash, map_batches, read_table, written

BITS = 22
THRESHOLD = 0.7
#: Features of all texts that a model is fitted on, at most: 4 bytes each.
MAX_FEATURES = 50_000_000


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct feature numbers of each text, one after the other, and the row offsets."""
    data, at = texts.text_bytes(column)
    data = texts.LOWER[data]
    starts, ends, word_at = texts.words(data, at, texts.ALPHANUMERIC)
    h = texts.word_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(word_at))
    keys = [h]
    rows = [row]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        pair = texts.mix(h[:-gap] * np.uint64(2 * gap + 1) + texts.mix(h[gap:] + np.uint64(gap)))
        keys.append(pair[same])
        rows.append(row[gap:][same])
    found = (np.concatenate(rows) << np.uint64(BITS)) | (np.concatenate(keys) >> np.uint64(64 - BITS))
    found.sort()  # np.unique fills a hash table first, which takes far longer where most features are distinct
    first = np.ones(len(found), bool)
    first[1:] = found[1:] != found[:-1]
    found = found[first]
    offsets = np.searchsorted(found, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(BITS))
    return (found & np.uint64(2**BITS - 1)).astype(np.int32), offsets


@dataclass(frozen=True)
class SparseModel:
    """Sorted ``features`` with their non-zero ``weights``, and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of each text."""
        found, at = features(column)
        if len(self.features):
            place = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            worth = np.where(self.features[place] == found, self.weights[place], 0.0)
        else:
            worth = np.zeros(len(found))
        total = np.concatenate([[0.0], np.cumsum(worth)])
        return 1 / (1 + np.exp(-np.clip(total[at[1:]] - total[at[:-1]] + self.bias, -35, 35)))


def train_ftrl(
    rows: list[np.ndarray], labels: np.ndarray, alpha: float = 0.3, beta: float = 1.0, l1: float = 2.0, l2: float = 0.1, epochs: int = 6
) -> SparseModel:
    """FTRL-proximal logistic regression over rows of feature numbers.

    The bias has no penalty. Without rows every text scores 0.5.
    """
    z, n, bias_z, bias_n = np.zeros(2**BITS), np.zeros(2**BITS), 0.0, 0.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            x = rows[i]
            w, bias = weights(z[x], n[x]), -bias_z * alpha / (beta + np.sqrt(bias_n))
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - labels[i]
            z[x] += g - (np.sqrt(n[x] + g * g) - np.sqrt(n[x])) / alpha * w
            n[x] += g * g
            bias_z += g - (np.sqrt(bias_n + g * g) - np.sqrt(bias_n)) / alpha * bias
            bias_n += g * g
    used = np.flatnonzero(np.abs(z) > l1)
    return SparseModel(used.astype(np.int32), weights(z[used], n[used]), float(-bias_z * alpha / (beta + np.sqrt(bias_n))))


def calibrated_model(rows: list[np.ndarray], labels: np.ndarray) -> SparseModel:
    """A model whose scores reach ``THRESHOLD`` where its errors on unseen rows are fewest.

    Four fifths of the rows train the model and the rest calibrate it. Features of under
    three rows can't outgrow the penalty by much and are left out.
    """
    times = np.zeros(2**BITS, np.int32)
    for r in rows:
        times[r] += 1
    rows = [r[times[r] > 2] for r in rows]
    unseen = np.arange(len(rows)) % 5 == 4
    model = train_ftrl([r for r, u in zip(rows, unseen, strict=True) if not u], labels[~unseen])
    truth = labels[unseen] > 0.5
    if truth.all() or not truth.any():
        return model
    weights = np.zeros(2**BITS)
    weights[model.features] = model.weights
    odds = np.array([weights[r].sum() + model.bias for r, u in zip(rows, unseen, strict=True) if u])
    cuts = np.sort(np.unique(odds))
    middles = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts
    below, above = np.sort(odds[truth]), np.sort(odds[~truth])
    errors = np.searchsorted(below, middles) + len(above) - np.searchsorted(above, middles)
    cut = float(np.median(middles[errors == errors.min()]))
    return SparseModel(model.features, model.weights, model.bias - cut + float(np.log(THRESHOLD / (1 - THRESHOLD))))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def within_total(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """``rows`` whose arrays in ``column`` have at most ``limit`` elements together: the longest are left out."""
    sizes = rows.select(F.size(column).alias("n")).groupBy("n").agg(F.sum("n").alias("all"))
    running = sizes.select("n", F.sum("all").over(Window.orderBy("n")).alias("all"))
    longest = running.where(F.col("all") <= limit).agg(F.max("n")).first()[0]
    return rows.where(F.size(column) <= (-1 if longest is None else longest))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000, max_features: int = MAX_FEATURES) -> SparseModel:
    """A model from up to ``max_rows`` labelled documents that aren't held out, the first by hash.

    Should these have over ``max_features`` features together, the longest are left out: the
    model is fitted in one process. Rows without id or label take no part.
    """
    known = (
        labels.where("doc_id is not null and toxic is not null")
        .where(~held_out(F.col("doc_id")))
        .select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    )
    some = first_by_hash(known, "doc_id", max_rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.chunks(batch):
                found, at = features(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(found))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), lists], ["doc_id", "toxic", "features"])

    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    kind = dict(docs.dtypes)["doc_id"]
    found = map_batches(rows.select("doc_id", "text", "toxic"), extract, f"doc_id {kind}, toxic double, features array<int>")
    table = within_total(written(found, "toxicity_features"), "features", max_features).toArrow()
    order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
    lists = table["features"].combine_chunks()
    return calibrated_model([lists[int(i)].values.to_numpy() for i in order], table["toxic"].to_numpy()[order])


def score_documents(docs: DataFrame, model: SparseModel) -> DataFrame:
    """``doc_id`` and the toxicity ``score`` of every document, empty and null texts included.

    Takes ``doc_id`` and ``text`` and ignores other columns. An empty table gives an empty
    table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.chunks(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))], ["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled ones that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
