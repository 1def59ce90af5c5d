"""Secret scan: known credential formats, and random strings found by character models.

Three patterns find assignments of passwords and tokens, access keys and long hexadecimal
strings. Two first-order Markov models of characters find the rest: one learns how random
strings continue, the other how ordinary identifiers do. A string is reported when the
logarithm of its likelihood under the first, over that under the second, exceeds a margin.
"""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.llm.matches import gaps, match_starts
from ridership.llm.storage import first_by_hash, read_table, written

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = "AKIA[A-Z0-9]{14,}+"
HEX = "(?<![0-9a-f])[0-9a-f]{16,}+"
#: Strings that the models compare.
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Words whose continuation the ordinary model learns.
IDENTIFIER = "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{6,}+"
#: The order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
_CODES = 128
#: Share of evenly drawn characters in the ordinary and in the random model: the samples
#: of random strings come from few alphabets, new ones may mix any.
EVEN = (0.02, 0.5)


#: The pattern of each kind.
PATTERNS = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, CANDIDATE), strict=True))


def find_strings(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the spans (start, kind, end, value) of every kind's pattern, a column each.

    The matches are columns of their own before their positions are computed, so that each
    pattern runs over a text once, and twice only where it has a match.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id", text.alias("text"), *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()]
    )
    values = F.when(F.size("assign") > 0, F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(1)))
    split = found.select(
        "doc_id", *KINDS, values.alias("values"), *[gaps(F.col("text"), p, F.col(k)).alias(f"{k}_gaps") for k, p in PATTERNS.items()]
    ).select("doc_id", *KINDS, "values", *[match_starts(F.col(f"{k}_gaps"), F.col(k)).alias(f"{k}_starts") for k in KINDS])

    def spans(order: int, kind: str) -> Column:
        return F.zip_with(
            f"{kind}_starts",
            kind,
            lambda s, m: F.struct(s.alias("start"), F.lit(order).alias("kind"), (s + F.length(m)).alias("end"), m.alias("value")),
        )

    spanned = split.select("doc_id", "values", *[spans(i, k).alias(k) for i, k in enumerate(KINDS)])
    long_values = F.filter("assign", lambda s, i: F.length(F.get("values", i)) >= 12)
    return spanned.withColumn("assign", long_values).drop("values")


def _pairs(token: Column) -> Column:
    """The number of each pair of neighbouring characters of an ASCII token."""
    codes = F.transform(F.split(token, ""), F.ascii)
    n = F.size(codes)
    return F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda a, b: a * _CODES + b)


def train_models(docs: DataFrame, known: DataFrame, max_documents: int = 2000, max_strings: int = 20_000) -> list[float]:
    """Log-likelihood ratio of random over ordinary for each pair of characters.

    The random strings are up to ``max_strings`` access keys and hexadecimal strings of
    ``known``; the ordinary ones are identifiers that several of ``max_documents``
    documents share. Both samples are the first by hash. Copies count once: they share a
    hash, so a large group of them could otherwise fill a sample.
    """
    strings = known.select(F.explode(F.concat("access", "hex")).alias("span")).select(F.col("span.value").alias("token"))
    random = first_by_hash(strings.distinct(), "token", max_strings)
    identifiers = F.array_distinct(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0)))
    hashed = docs.where("text is not null").select(F.xxhash64("text").alias("at"), "text")
    sample = first_by_hash(hashed.select("at").distinct(), "at", max_documents)
    shared = (
        hashed.join(F.broadcast(sample), "at")
        .select("text")
        .distinct()
        .select(F.explode(identifiers).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("texts"))
        .where("texts > 1")
    )
    tokens = random.select("token", F.lit(1).alias("random")).union(shared.select("token", F.lit(0)))
    counts = (
        tokens.select("random", F.explode(_pairs(F.col("token"))).alias("pair"))
        .groupBy("random", "pair")
        .count()
        .collect()
    )
    seen = {(r["random"], r["pair"]): r["count"] for r in counts}
    letters = 66  # characters that CANDIDATE allows
    before, after, total = Counter(), Counter(), Counter()
    for (kind, pair), n in seen.items():
        before[kind, pair // _CODES] += n
        after[kind, pair % _CODES] += n
        total[kind] += n

    def log_p(kind: int, pair: int) -> float:
        """A pair rarely seen falls back on how often its second character is seen at all."""
        alone = (after[kind, pair % _CODES] + 1) / (total[kind] + letters)
        trained = (seen.get((kind, pair), 0) + 5 * alone) / (before[kind, pair // _CODES] + 5)
        return math.log((1 - EVEN[kind]) * trained + EVEN[kind] / letters)

    return [round(log_p(1, p) - log_p(0, p), 4) for p in range(_CODES * _CODES)]


def likelihood_ratio(token: Column, ratios: list[float]) -> Column:
    """The summed log-likelihood ratio of a token's character pairs."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def scan_secrets(docs: DataFrame, margin: float = 14.0) -> DataFrame:
    """Each document's known secrets, and the random strings found beside them.

    Takes ``doc_id`` and ``text`` and ignores other columns; a null text counts as empty
    and has no spans. Returns ``doc_id``, the spans of each known kind, and ``random``:
    strings that overlap no known secret and whose log-likelihood ratio is over ``margin``
    (14: random strings may be a millionth of all). Positions are code points, the end
    exclusive. Repeated rows are scanned alike; an empty table gives an empty table.
    """
    found = written(find_strings(docs), "secret_spans")
    ratios = train_models(docs, found)
    known = F.concat(*KINDS[:3])
    random = F.filter(
        "random",
        lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        & (likelihood_ratio(s["value"], ratios) > margin),
    )
    return found.withColumn("random", random)


def joined_spans(*spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            F.array_sort(F.concat(*spans)),
            lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = scan_secrets(read_table(spark, sf_dir, "documents"))
    known = [F.col(k) for k in KINDS[:3]]
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{name}") for k, name in zip(known, KINDS, strict=False)],
        F.sha2(joined_spans(*known), 256).alias("base_sha256"),
        joined_spans(*known, F.col("random")).alias("spans"),
    )
