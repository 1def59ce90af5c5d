"""Word collocations of a corpus, mined from a weighted de Bruijn graph.

Nodes are phrases and edges are phrases one word longer. Every word of a text starts one
longest phrase, cut short where its piece of text ends. Only these phrases are counted: a
shorter one occurs as often as the flow out of its node, plus the times a piece ends there.

Texts are read twice. The first reading finds the pairs of neighbours that are frequent
enough; the second ends phrases at all other pairs too, since no collocation spans one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridership.llm import texts
from ridership.llm.shingles import joined_words, phrases
from ridership.llm.storage import map_batches, read_table, written

LONGEST = 5
TIMES = 100
#: A phrase is dropped if a longer one has this share of its occurrences, in hundredths.
SHARE = 100
TOP = 2000
#: Frequent pairs are marked in 2**PAIR_BITS bits, 8 MB whatever the size of the corpus. A
#: pair that shares the bit of a frequent one only makes some phrases longer than needed.
PAIR_BITS = 26

ENDS = texts.byte_class(b".,;:!?\n\v\f\r")
WORD = ~(ENDS | texts.byte_class(b" \t"))


@dataclass(frozen=True)
class Pieces:
    """The words of some texts, and whether each has a neighbour after it in its piece."""

    joined: np.ndarray
    begin: np.ndarray
    at: np.ndarray
    hashes: np.ndarray
    goes_on: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> Pieces:
        """The words of a column of texts, in lower case."""
        data, at = texts.text_bytes(column)
        data = texts.LOWER[data]
        starts, ends, word_at = texts.words(data, at, WORD)
        piece = np.cumsum(ENDS[data], dtype=np.int32)[starts]
        goes_on = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
        goes_on[word_at[1:][word_at[1:] > word_at[:-1]] - 1] = False
        joined, begin = joined_words(data, starts, ends)
        return Pieces(joined, begin, word_at, texts.word_hashes(data, starts, ends), goes_on)

    def pairs(self) -> np.ndarray:
        """A hash of each word with the next one."""
        first = np.arange(max(0, len(self.hashes) - 1))
        return texts.span_hashes(texts.prefix_hashes(self.hashes), first, first + 2)


def frequent_pairs(docs: DataFrame, times: int) -> np.ndarray:
    """A bit for every hash of a pair of neighbours that occurs ``times`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.chunks(batch):
                words = Pieces.of(part.column("text"))
                pairs, n = np.unique(words.pairs()[words.goes_on[:-1]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    counted = map_batches(docs.select("text"), count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    place = F.shiftrightunsigned("pair", 64 - PAIR_BITS)
    marks = counted.where(F.col("n") >= times).groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(pair, {64 - PAIR_BITS}) & 63 as int))")).alias("bits")
    )
    found = marks.toArrow()
    out = np.zeros(1 << (PAIR_BITS - 6), np.uint64)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return out


def longest_phrases(docs: DataFrame, marks: np.ndarray, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: how often each longest phrase starts at a word."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.chunks(batch):
                words = Pieces.of(part.column("text"))
                place = words.pairs() >> np.uint64(64 - PAIR_BITS)
                marked = (marks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0
                strong = np.zeros(len(words.hashes) + longest, bool)
                strong[: len(marked)] = marked & words.goes_on[:-1]
                reach, size = np.ones(len(words.hashes), bool), np.ones(len(words.hashes), np.int64)
                for step in range(longest - 1):
                    reach &= strong[step : step + len(reach)]
                    size += reach
                langs = part.column("lang").fill_null("und").dictionary_encode()
                lang = np.repeat(langs.indices.to_numpy(), np.diff(words.at))
                first = np.arange(len(size))
                spans = texts.span_hashes(texts.prefix_hashes(words.hashes), first, first + size)
                _, sample, n = np.unique(texts.mix(spans + lang.astype(np.uint64)), return_index=True, return_counts=True)
                columns = [langs.dictionary.take(pa.array(lang[sample])), phrases(words.joined, words.begin, sample, size[sample]), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    cut_short = map_batches(docs.select("lang", "text"), cut, "lang string, phrase string, n bigint")
    return cut_short.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def first_words(phrase: str, n: Column) -> Column:
    """The first ``n`` words of a phrase; the last ones, if ``n`` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n)


def node_flow(edges: DataFrame, times: int) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and ``f``, for phrases found ``times`` times or more.

    A phrase's count is the sum over the longest phrases that start with it or are it.
    """
    words = F.size(F.split("phrase", " "))
    prefixes = edges.withColumn("words", F.explode(F.sequence(F.lit(1), words))).select("lang", first_words("phrase", F.col("words")).alias("phrase"), "words", "n")
    return prefixes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f")).where(F.col("f") >= times)


def compact(nodes: DataFrame, share: int) -> DataFrame:
    """The phrases of ``nodes`` that don't pass ``share`` hundredths of their flow to one edge.

    A phrase on a path without branches always has the same neighbours, so the longer phrase
    stands for it. Any longer phrase around it passes through one that is one word longer,
    which occurs as often at least.
    """
    edges = nodes.where("words > 2")
    ends = F.explode(F.array(first_words("phrase", F.col("words") - 1), first_words("phrase", 1 - F.col("words"))))
    heaviest = edges.select("lang", ends.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("heaviest"))
    passed = F.coalesce(100 * F.col("heaviest") >= share * F.col("f"), F.lit(False))
    return nodes.where("words > 1").join(heaviest, ["lang", "phrase"], "left").where(~passed).drop("heaviest")


def find_collocations(
    docs: DataFrame, times: int = TIMES, longest: int = LONGEST, share: int = SHARE, top: int = TOP
) -> DataFrame:
    """Each language's ``top`` phrases that occur far more often than their parts suggest.

    Takes ``lang`` and ``text`` and ignores other columns. A phrase has 2 to ``longest``
    words of one piece of text; it is cut in two where that makes it least surprising, and
    scores ``1000 * a * n / (l * r)``, rounded down: ``a``, ``l`` and ``r`` count the phrase
    and its two parts, ``n`` all words of the language. Returns ``lang``, ``rank``,
    ``phrase``, these counts and ``score``. A null ``lang`` is ``und``; null and empty texts
    have no words; repeated rows count again. An empty table gives an empty table.
    """
    edges = written(longest_phrases(docs, frequent_pairs(docs, times), longest), "longest_phrases")
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    nodes = written(node_flow(edges, times), "frequent_phrases")
    cut = F.col("cut")
    parts = compact(nodes, share).withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    parts = parts.select("lang", "phrase", F.col("f").alias("a"), "cut", first_words("phrase", cut).alias("left"), first_words("phrase", cut - F.col("words")).alias("right"))
    left, right = (nodes.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0])) for side in ("left", "right"))
    counted = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "anlr"}
    score = F.call_function("div", exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"), exact["l"] * exact["r"])
    best = counted.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    best = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share_of = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    leading = best.withColumn("rank", F.row_number().over(share_of)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return find_collocations(read_table(spark, sf_dir, "documents"))
