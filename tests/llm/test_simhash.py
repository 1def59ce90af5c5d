"""Fingerprint groups equal those of a plain comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from ridership.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The least id that each id reaches, by repeated comparison of all pairs."""
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 4 and group[j] < group[i]:
                    group[i] = group[j]
                    changed = True
    return group


def near_copies(n):
    rng = random.Random(3)
    words = [f"w{rng.randrange(400)}" for _ in range(300)]
    out = []
    for _ in range(n):
        copy = list(words)
        copy[rng.randrange(len(copy))] = "changed"
        out.append(" ".join(copy))
    return out


def test_every_pair_within_the_radius_shares_a_bucket():
    masks = [m % 2**64 for m in simhash.covering_masks()]
    rng = random.Random(1)
    for _ in range(2000):
        apart = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not m & apart for m in masks)
    assert all(28 <= m.bit_count() <= 36 for m in masks)


@pytest.mark.parametrize("bucket", [1, simhash.BUCKET])
def test_groups_equal_a_comparison_of_all_pairs(spark, odd_docs, bucket):
    """Also where every bucket counts as crowded."""
    docs = odd_docs("", "One two", "one  TWO", "Ein Satz mit fünf Wörtern", *near_copies(12))
    got = simhash.group_near_duplicates(docs, bucket=bucket).collect()
    rows = [(i, plain_fingerprint(t)) for i, t in docs.select("doc_id", "text").collect()]
    group = plain_groups([r for r in rows if r[0] is not None])
    by_print = {p: group[i] for i, p in rows if i is not None}
    want = [(i, p, by_print[p]) for i, p in rows]
    assert sorted(map(repr, want)) == sorted(repr((r[0], r[1] % 2**64, r[2])) for r in got)
    assert len({group[i] for i in group if i >= 1004}) < 12


def test_close_fingerprints_are_linked_through_what_lies_halfway(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-(2**62), 2**62, 3)
    prints = sorted({int(b ^ (1 << int(x)) ^ (1 << int(y))) for b in base for x, y in rng.integers(0, 62, (15, 2))})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    links = {tuple(r) for r in simhash.linked_halfway(frame, 4).collect()}
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    group = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups([(p, p) for p in prints])


def test_no_documents(spark, no_docs):
    assert simhash.group_near_duplicates(no_docs).collect() == []
