"""Ranked search equals scoring every document for every query."""

import math
import random
import re

import numpy as np

from ridership.llm import ranked_search
from ridership.llm.storage import written

TERM = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def terms_of(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, best):
    held = [(i, terms_of(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    total, length = len(held), sum(len(t) for _, t in held)
    df = {}
    for _, terms in held:
        for t in set(terms):
            df[t] = df.get(t, 0) + 1
    out = []
    for item, text in queries:
        scored = []
        for i, terms in held:
            m = 100 - 90 + (90 * len(terms) * total) // length
            score = 0
            for t in set(terms_of(text)) & set(terms):
                tf = terms.count(t)
                score += math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * ((1000000000 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, i is None, i or 0))
        out += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=repr)


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Über", "naïve", "x-ray"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(rng.choices(words, weights, k=rng.randrange(1, 60))) for _ in range(n)]


def test_packed_numbers_round_trip():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**28 - 1, 2**28, 2**34])
    assert (ranked_search.unpack(ranked_search.pack(values)[0]) == values).all()


def test_ranking_equals_scoring_every_document(spark, odd_docs):
    """Queries go in several blocks, and each task merges the results of several shards."""
    docs = odd_docs(*made_up_texts(800, 1))
    queries = [(i, t) for i, t in enumerate(made_up_texts(25, 2))] + [(100, "!!"), (101, "cat word Über"), (102, "nowhere")]
    want = plain_ranking([tuple(r) for r in docs.select("doc_id", "text").collect()], queries, 10)
    asked = spark.createDataFrame([*queries, (None, "cat"), (103, None)], "item_id bigint, text string")
    assert sorted(map(tuple, ranked_search.rank_documents(docs, asked, at_once=10).collect()), key=repr) == want

    index = written(ranked_search.build_index(docs.repartition(12)), "test_index").coalesce(1)
    stats = ranked_search.Statistics(*index.selectExpr("sum(n_docs)", "sum(n_terms)").first())
    one_task = ranked_search.search_index(index, queries, stats, 10, "bigint").collect()
    assert index.count() == 12
    assert sorted((i, s) for i, _, s in one_task) == sorted((i, s) for i, _, _, s in want)


def test_blocks_that_cannot_matter_are_not_read():
    """The best documents of the first shard keep most blocks of a common term closed."""
    rng = np.random.default_rng(1)
    lengths = rng.integers(5, 50, 4000)
    hashes = rng.zipf(1.3, lengths.sum()).astype(np.uint64)
    arrays = ranked_search.build_postings(hashes, lengths)
    stats = ranked_search.Statistics(len(lengths), int(lengths.sum()))
    terms = np.array([0, 1, 2, 200, 300])
    weights = stats.weights(arrays["df"][terms])
    shard = ranked_search.Shard(arrays, stats)
    docs, scores = shard.search(terms, weights, 0)
    least = int(np.sort(scores)[-10])
    again = ranked_search.Shard(arrays, stats)
    read = []
    inner = ranked_search.Shard.read
    again.read = lambda term, blocks: (read.append(len(blocks)), inner(again, term, blocks))[1]
    found, best = again.search(terms, weights, least)
    assert dict(zip(found, best)) == {d: s for d, s in zip(docs, scores) if s >= least}
    assert sum(read) < sum(-(-arrays["df"][terms] // ranked_search.BLOCK)) / 2


def test_no_documents_and_no_queries(spark, odd_docs, no_docs):
    asked = spark.createDataFrame([(1, "cat")], "item_id bigint, text string")
    assert ranked_search.rank_documents(no_docs, asked).collect() == []
    assert ranked_search.rank_documents(odd_docs(), asked.limit(0)).collect() == []
