import random
from collections import Counter

from ridership.llm import ngram_join
from ridership.llm.ngram_join import banding, first_of_each_class, join_similar


def grams(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_join(rows):
    """Links by comparing all pairs of different texts, and classes by following them."""
    distinct = list({t for _, t in rows if grams(t)})
    sets = {t: grams(t) for t in distinct}
    near = {t: {u for u in distinct if u != t and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u])} for t in distinct}
    out = []
    for i, text in rows:
        seen, todo = {text}, [text]
        while todo and text in near:
            todo += [u for u in near[todo.pop()] if u not in seen and not seen.add(u)]
        out.append((i, frozenset(seen) if text in near else None, len(near.get(text, ()))))
    return out


def near_copies(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(2000)]
    rows = []
    for size in (1, 2, 3, 1, 40, 5, 1, n):
        base = rng.choices(words, k=rng.randint(60, 120))
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    return rows


def check(docs):
    given = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    rows = join_similar(docs).collect()
    expected = plain_join(given)
    assert Counter((r["doc_id"], r["n_links"]) for r in rows) == Counter((i, n) for i, _, n in expected)
    classes, plain = {}, {}
    for r in rows:
        classes.setdefault(r["class_id"], set()).add(r["doc_id"])
    for i, members, _ in expected:
        plain.setdefault(members or i, set()).add(i)
    if None not in {i for i, _ in given}:
        assert sorted(map(sorted, classes.values())) == sorted(map(sorted, plain.values()))


def test_links_and_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(near_copies(90, 3))), "doc_id long, text string").repartition(3)
    check(docs.cache())
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 16)
    check(docs)


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    docs = odd_docs("one two", "One TWO", "one two")
    check(docs)
    kept = first_of_each_class(docs)
    assert kept.columns == docs.columns
    texts = Counter(r["text"] for r in kept.collect())
    assert texts[None] == 2 and texts[""] == 1 and max(n for t, n in texts.items() if t) == 1
    assert join_similar(no_docs).count() == 0


def test_bands_reach_the_wanted_recall():
    bands, rows = banding(0.8, 0.9999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9999
