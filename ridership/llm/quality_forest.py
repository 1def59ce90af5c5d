"""Quality rules judged by an isolation forest.

Every document gets rule statistics: its shares of symbols, capitals, repeated passages,
repeated lines and words said again soon. Two
plain rules reject very short and very repetitive texts. An isolation forest judges the
rest: random splits isolate an unusual document after few steps, so a short mean path
marks an anomaly. Some trees split on one statistic and others on all, as a text that is odd
in one way only would be lost in a mean over all. Trees are grown on statistics of all accepted
labelled documents, and the scores beyond which a document is rejected are calibrated on
all labelled documents of both kinds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.llm import texts
from ridership.llm.storage import map_batches, read_table, written

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 8
#: The features that the forest splits on.
FEATURES = ("symbols", "repeat_words", "capitals", "dup_lines", "again_words")
#: The features that each group of trees splits on: every one alone, then all.
GROUPS = (*[(i,) for i in range(len(FEATURES))], tuple(range(len(FEATURES))))
#: Words said again are counted within blocks of so many words, as any long text reuses its words.
BLOCK = 100
#: How far beyond a node's rows splits reach, as a share of the range of all labelled rows.
REACH = 0.1
#: Scores are told apart in so many steps when thresholds are set.
STEPS = 1 << 14
_SYMBOLS = texts.byte_class(b"#*$%&|<>")
_UPPER = texts.byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_CHARACTER = np.array([b < 128 or b >= 192 for b in range(256)])


def _per_row(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[at[1:]] - total[at[:-1]]


def _repeated(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash stands twice or more in its row, and whether it is a later one."""
    keys = texts.mix(hashes + row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] |= same
    any_[order[:-1]] |= same
    return any_, later


def statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``FEATURES`` of each text."""
    data, at = texts.text_bytes(column)
    starts, ends, word_at = texts.words(data, at, texts.NOT_SPACE)
    n_words = np.diff(word_at)
    hashes = texts.word_hashes(data, starts, ends)

    windows, window_keys = texts.window_hashes(hashes, word_at, WINDOW)
    row = np.repeat(np.arange(len(column)), n_words)
    twice, _ = _repeated(row[windows], window_keys)
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, windows[twice], 1)
    np.add.at(edge, windows[twice] + WINDOW, -1)
    covered = np.cumsum(edge[:-1]) > 0

    blocks = np.append(0, np.cumsum(-(-n_words // BLOCK)))
    _, again = _repeated(blocks[row] + (np.arange(len(hashes)) - word_at[row]) // BLOCK, hashes)

    line_starts, line_ends = texts.runs(data != 10, at)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_at = np.searchsorted(line_starts, at)
    _, later = _repeated(np.repeat(np.arange(len(column)), np.diff(line_at)), texts.word_hashes(data, line_starts, line_ends))

    in_word = texts.NOT_SPACE[data]
    chars = _per_row(in_word & _CHARACTER[data], at)
    counts = np.stack([n_words, chars, _per_row(_SYMBOLS[data], at), _per_row(later, line_at), _per_row(covered, word_at)], 1)
    steady = n_words + 30  # keeps a single odd word of a short text from standing out
    capitals = _per_row(_UPPER[data], at) / np.maximum(chars, 1)
    lines = counts[:, 3] / (np.diff(line_at) + 3)
    features = np.stack([counts[:, 2] / steady, counts[:, 4] / (n_words + 100), capitals * n_words / steady, lines, _per_row(again, word_at) / steady], 1)
    return counts, features


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Texts of under 20 words, or with over 30 % of their words in repeated windows."""
    return (counts[:, 0] < 20) | (100 * counts[:, 4] > 30 * counts[:, 0])


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees by group: a split ``feature`` and ``value`` per inner node, a ``path`` per leaf.

    Each group has its own threshold.
    """

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray
    norm: float
    thresholds: np.ndarray

    def scores(self, rows: np.ndarray, group: int) -> np.ndarray:
        """Anomaly scores from 0 to 1 by the trees of a group: the shorter the mean path, the higher."""
        depth, total, index = int(np.log2(self.path.shape[2])), np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, path in zip(self.feature[group], self.value[group], self.path[group], strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[index, feature[node]] >= value[node])
            total += path[node - (2**depth - 1)]
        return 2 ** (-total / self.path.shape[1] / self.norm)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """The highest score of any group as a multiple of its threshold; over 1 a document is rejected."""
        return np.max([self.scores(rows, group) / limit for group, limit in enumerate(self.thresholds)], axis=0)


def _mean_path(n: int) -> float:
    """The mean path length of a search for a missing key in a random tree of ``n`` keys."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(max(0, n - 1))


def grow_trees(rows: np.ndarray, reach: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The splits' features and values, and the leaves' paths, of one tree a group over ``rows``.

    A split point is drawn from the range of the node's rows, stretched by ``reach`` on
    both sides, so that values which no row has also end on short paths. The order of
    ``rows`` doesn't matter.
    """
    feature = np.zeros((len(GROUPS), 2**depth - 1), np.int8)
    value = np.full(feature.shape, np.inf)
    path = np.zeros((len(GROUPS), 2**depth))
    for group, choices in enumerate(GROUPS):
        nodes, steps = {0: rows}, {0: 0}
        for node in range(2 ** (depth + 1) - 1):
            own, at = nodes.pop(node), steps.pop(node)
            if node >= 2**depth - 1:
                path[group, node - (2**depth - 1)] = at + _mean_path(len(own))
                continue
            if len(own) > 1:
                f = int(rng.choice(choices))
                feature[group, node], value[group, node] = f, rng.uniform(own[:, f].min() - reach[f], own[:, f].max() + reach[f])
                at += 1
            right = own[:, feature[group, node]] >= value[group, node]
            nodes[2 * node + 1], nodes[2 * node + 2] = own[~right], own[right]
            steps[2 * node + 1] = steps[2 * node + 2] = at
    return feature, value, path


def grow_forest(good: DataFrame, reach: np.ndarray, trees: int = 100, tree_rows: int = 256, seed: int = 7) -> IsolationForest:
    """A forest over all rows of ``good`` (``doc_id`` and ``FEATURES``) with ``trees`` trees a group.

    Rows are dealt to the trees by a hash of their id, each to one or, where a tree would get
    fewer than ``tree_rows``, to several. Trees are spread over as many tasks as there are
    trees. Without rows every document has the same score.
    """
    n = good.count()
    times = min(trees, -(-trees * tree_rows // max(n, 1)))
    depth = max(1, int(np.ceil(np.log2(max(min(tree_rows, n), 2)))))

    def grow(part: pd.DataFrame) -> pd.DataFrame:
        tree = int(part["tree"].iloc[0])
        grown = grow_trees(part[[*FEATURES]].to_numpy(), reach, depth, np.random.default_rng([seed, tree]))
        return pd.DataFrame([[tree, *[a.tobytes() for a in grown]]], columns=["tree", "feature", "value", "path"])

    dealt = good.withColumn("_time", F.explode(F.sequence(F.lit(1), F.lit(times))))
    dealt = dealt.select(F.pmod(F.xxhash64("doc_id", "_time"), F.lit(trees)).alias("tree"), *FEATURES)
    grown = dealt.repartition(trees, "tree").groupBy("tree").applyInPandas(grow, "tree long, feature binary, value binary, path binary")
    grown = grown.toPandas().sort_values("tree")
    if not len(grown):
        shape = (len(GROUPS), 1, 2**depth - 1)
        return IsolationForest(np.zeros(shape, np.int8), np.full(shape, np.inf), np.zeros((len(GROUPS), 1, 2**depth)), 1.0, np.ones(len(GROUPS)))
    feature, value, path = (
        np.stack([np.frombuffer(a, kind).reshape(len(GROUPS), -1) for a in grown[name]], 1)
        for name, kind in (("feature", np.int8), ("value", np.float64), ("path", np.float64))
    )
    return IsolationForest(feature, value, path, max(_mean_path(n * times // trees), 1.0), np.ones(len(GROUPS)))


def threshold(scores: DataFrame, score: str, cost: float = 10.0) -> float:
    """The score of least loss on all labelled rows; losing a good one costs ``cost`` bad ones.

    Rows whose scores agree up to one in ``STEPS`` share a verdict.
    """
    loss = F.sum(F.when(F.col("good"), cost).otherwise(-1.0))
    steps = scores.groupBy(F.floor(F.col(score) * STEPS).alias("step")).agg(loss.alias("loss"), F.min(score).alias("low"), F.max(score).alias("high"))
    steps = steps.toPandas().sort_values("step", ascending=False)
    best = int(np.argmin(np.append(0, np.cumsum(steps["loss"]))))
    low, high = steps["low"].to_numpy(), np.append(steps["high"], 0)
    return float((low[best - 1] + high[best]) / 2) if best else 1.0


def calibrated(forest: IsolationForest, rows: DataFrame) -> IsolationForest:
    """``forest`` with a threshold for each group, set on the labelled rows that earlier groups keep."""
    names = [f"score{group}" for group in range(len(GROUPS))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.stack([batch.column(f).to_numpy() for f in FEATURES], 1)
            scores = [pa.array(forest.scores(features, group)) for group in range(len(GROUPS))]
            yield pa.RecordBatch.from_arrays([batch.column("good"), *scores], ["good", *names])

    schema = ", ".join(["good boolean", *[f"{name} double" for name in names]])
    scores, thresholds = written(map_batches(rows.select("good", *FEATURES), score, schema), "labelled_scores"), []
    for name in names:
        thresholds.append(threshold(scores, name))
        scores = scores.where(F.col(name) <= thresholds[-1])
    return replace(forest, thresholds=np.array(thresholds))


def fit_forest(docs: DataFrame, labels: DataFrame) -> IsolationForest:
    """A forest from all labelled documents.

    Documents that fail the plain rules take no part. Rows without id or label are left
    out; without labelled rows the forest rejects nothing.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality").cast("double") > 0.5).alias("good"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.chunks(batch):
                counts, features = statistics(part.column("text"))
                fine = ~base_failed(counts)
                columns = [part.column("doc_id").filter(pa.array(fine)), *map(pa.array, features[fine].T)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *FEATURES])

    # Texts are measured before the join, so that only their features are shuffled.
    schema = ", ".join([f"doc_id {dict(docs.dtypes)['doc_id']}", *[f"{f} double" for f in FEATURES]])
    rows = written(map_batches(docs.select("doc_id", "text"), measure, schema).join(known, "doc_id"), "labelled_features")
    # Rounded, a feature has few values, which their exact percentiles are counted by.
    ends = rows.agg(*[F.percentile(F.round(f, 4), [0.01, 0.99]).alias(f) for f in FEATURES]).first()
    reach = np.array([REACH * (e[1] - e[0]) if e else 0.0 for e in ends])
    return calibrated(grow_forest(rows.where("good"), reach), rows)


def judged(forest: IsolationForest) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """A function of a text column to its counts, failures of the plain rules, scores and keeps."""

    def judge(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        counts, features = statistics(column)
        failed, scores = base_failed(counts), forest.anomaly(features)
        return counts, failed, scores, ~failed & (scores <= 1)

    return judge


def judge_documents(docs: DataFrame, forest: IsolationForest) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and the ``anomaly`` of every document.

    Takes ``doc_id`` and ``text`` and ignores other columns. A null text has no words and
    fails, as an empty one does. Repeated rows are judged alike; an empty table gives an
    empty table.
    """
    judge = judged(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.chunks(batch):
                counts, failed, scores, kept = judge(part.column("text"))
                columns = [part.column("doc_id"), *map(pa.array, counts.T), pa.array(failed), pa.array(kept), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept", "anomaly"])

    schema = ", ".join([f"doc_id {dict(docs.dtypes)['doc_id']}", *[f"{c} bigint" for c in COUNTS], "base_failed boolean, kept boolean, anomaly double"])
    return map_batches(docs.select("doc_id", "text"), run, schema)


def keep_good(docs: DataFrame, forest: IsolationForest) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_documents`` keeps."""
    judge = judged(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.chunks(batch):
                yield part.filter(pa.array(judge(part.column("text"))[3]))

    return map_batches(docs, run, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    docs = read_table(spark, sf_dir, "documents")
    return judge_documents(docs, fit_forest(docs, read_table(spark, sf_dir, "labels")))
