"""URL rules looked up in a cascade of Bloom filters.

A rule is a host and the start of a path, such as ``example.com/en/``. It fits the host
and all its subdomains. Which rules fit a url is a membership question about its possible
rule keys: every host suffix with every path start of a listed length. A cascade answers
it exactly and without a join. The first Bloom filter holds the listed keys; the second
holds the keys of the corpus that the first lets through by mistake; the third holds the
listed keys that the second lets through; and so on, until no mistake is left. As the
corpus's complete key universe went through the cascade when it was built, no url of the
corpus can meet a false positive.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.llm.storage import read_table, written

#: Largest filter, in bytes, that is handed to the executors within a query plan.
MAX_FILTER_BYTES = 64 << 20

ALLOWED = ("com/", "www.example.com/en/")
BLOCKED = ("example.com/en/", "net/es/", "net/fr/")


@dataclass(frozen=True)
class BloomFilter:
    """``bits`` bits in 64-bit ``words``, ``hashes`` of them set for each key, drawn by ``salt``."""

    words: Sequence[int]
    bits: int
    hashes: int
    salt: int

    def has(self, key: Column) -> Column:
        """Whether ``key`` may be in the filter; true for every key that is."""
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")

        def is_set(at: Column) -> Column:
            word = F.get(words, F.shiftright(at, 6).cast("int"))
            return F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1

        return F.forall(_positions(key, self.bits, self.hashes, self.salt), is_set)


def _positions(key: Column, bits: int, hashes: int, salt: int) -> Column:
    seeds = [F.lit(salt), *map(F.lit, range(hashes))]
    return F.array(*[F.pmod(F.xxhash64(key, seeds[0], i), F.lit(bits).cast("long")) for i in seeds[1:]])


def bloom_filter(keys: DataFrame, count: int, error: float, salt: int) -> BloomFilter:
    """A filter of the ``count`` rows of column ``key`` with false positives at the rate ``error``.

    Filters of different ``salt`` make independent mistakes. Raises ValueError if the
    filter would outgrow ``MAX_FILTER_BYTES``.
    """
    hashes = max(1, math.ceil(math.log2(1 / error)))
    bits = max(64, math.ceil(count * math.log2(1 / error) / math.log(2) / 64) * 64)
    if bits > 8 * MAX_FILTER_BYTES:
        raise ValueError(f"{count} keys need a filter of {bits // 8} bytes; split the list")
    at = keys.select(F.explode(_positions(F.col("key"), bits, hashes, salt)).alias("at"))
    word = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at").bitwiseAND(F.lit(63)).cast("int"))
    words = [0] * (bits // 64)
    for i, value in at.groupBy(F.shiftright("at", 6)).agg(F.bit_or(word)).collect():
        words[i] = value
    return BloomFilter(words, bits, hashes, salt)


def cascade(keys: DataFrame) -> list[BloomFilter]:
    """Filters that tell apart the distinct ``key`` rows by their boolean ``listed``.

    The first filter's error rate falls with the size of the universe, so the cascade
    grows with the listed keys, not with the corpus.
    """
    levels: list[BloomFilter] = []
    inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
    held, others = inside.count(), outside.count()
    error = min(0.5, held / (math.sqrt(2) * max(others, 1)))
    while held:
        levels.append(bloom_filter(inside, held, error, len(levels)))
        inside, outside = written(outside.where(levels[-1].has(F.col("key"))), "url_filter_level"), inside
        held, error = inside.count(), 0.5
    return levels


def listed(levels: list[BloomFilter], key: Column) -> Column:
    """Whether the cascade ``levels`` lists ``key``; exact for every key it was built on."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        answer = F.when(levels[i].has(key), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The text from the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Every rule that could fit, the longest first: host suffixes times path starts of ``lengths``."""
    labels = F.split(host, "\\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths])
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(F.array_compact(starts), lambda p: F.concat(s, p))))
    return F.transform(
        F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("k"))), asc=False),
        lambda x: x["k"],
    )


def judge_urls(pages: DataFrame, allowed: Sequence[str], blocked: Sequence[str]) -> DataFrame:
    """The longest rule that fits each page's ``url``, and its verdict.

    Takes ``page_id`` and ``url`` and ignores other columns. Rules are texts of a host and
    a path start, which begins at the rule's first ``/``; a rule in both lists blocks. A
    url without host fits no rule, and a url that no rule fits is allowed, as no list
    names it. Repeated rows are judged alike; an empty table gives an empty table.
    """
    spark = pages.sparkSession
    rules = sorted({*allowed, *blocked})
    lengths = sorted({len(r) - r.index("/") for r in rules})
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keys = rule_keys(F.col("host"), F.col("path"), lengths)
    named = [F.struct(F.lit(r).alias("key"), F.lit(r in set(blocked)).alias("blocked")) for r in rules]
    table = spark.range(1).select(F.inline(F.array(*named)))
    universe = written(
        split.select(F.explode(keys).alias("key"), F.lit(False).alias("listed"))
        .union(table.select("key", F.lit(True)))
        .groupBy("key")
        .agg(F.bool_or("listed").alias("listed")),
        "url_keys",
    )
    any_rule = cascade(universe)
    blocks = cascade(table.select("key", F.col("blocked").alias("listed")))
    rule = F.get(F.filter(keys, lambda k: listed(any_rule, k)), F.lit(0))
    return split.withColumn("rule", rule).withColumn(
        "verdict", F.when(F.col("rule").isNotNull() & listed(blocks, F.col("rule")), "block").otherwise("allow")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict under the standing rules."""
    return judge_urls(read_table(spark, sf_dir, "pages"), ALLOWED, BLOCKED)
