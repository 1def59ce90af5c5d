"""Collocations equal those of plain counting in Python."""

import random
import re
from collections import Counter

import pytest

from ridership.llm import collocations


def plain_collocations(rows, times, longest, share, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= times}
        kept = []
        for p, a in found.items():
            around = [q for q in found if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * found[q] >= share * a for q in around):
                continue
            cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def texts(n, seed):
    rng = random.Random(seed)
    stock = ["new York City", "the", "of", "in the middle of nowhere", "Straße", "naïve Bayes", "a", "b", "c", "well known fact,"]
    return [(rng.choice(["en", "de", None]), " ".join(rng.choices(stock, k=rng.randrange(60))) + rng.choice(["", ".", "\nthe of"])) for _ in range(n)]


@pytest.mark.parametrize(("times", "longest", "share"), [(3, 5, 100), (8, 3, 60), (1, 5, 100)])
def test_collocations_equal_plain_counting(spark, odd_docs, times, longest, share):
    odd = [tuple(r) for r in odd_docs().select("lang", "text").collect() if len(r["text"] or "") < 1000]
    rows = [*odd, *texts(60, times)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(map(tuple, collocations.find_collocations(docs, times, longest, share, 40).collect()))
    assert got == plain_collocations(rows, times, longest, share, 40)
    assert got


def test_odd_rows_and_no_documents(spark, odd_docs, no_docs):
    found = collocations.find_collocations(odd_docs()).where("phrase = 'word word'")  # a text of 30,000 times "word"
    assert [tuple(r) for r in found.select("lang", "a", "l", "r").collect()] == [("und", 29999, 30000, 30000)]
    assert collocations.find_collocations(no_docs).collect() == []
