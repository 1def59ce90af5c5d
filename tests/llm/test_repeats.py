import random
from collections import Counter

from ridership.llm.repeats import remove_repeats


def plain_removal(texts, length):
    """Spans and kept bytes by counting every string of ``length`` bytes."""
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        starts = sorted(i for i in gone if i - 1 not in gone)
        ends = sorted(i + 1 for i in gone if i + 1 not in gone)
        out.append((len(d), tuple(zip(starts, ends, strict=True)), bytes(b for i, b in enumerate(d) if i not in gone)))
    return out


def test_removal_equals_a_count_of_all_strings(spark):
    rng = random.Random(4)
    shared = ["".join(rng.choices("abcdeé \n", k=k)) for k in (19, 20, 21, 35, 60, 200)]
    texts = [None, "", "ab", "a" * 70, "ab" * 40, "x" * 20, "x" * 19]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(shared)
            cut = rng.randint(0, len(passage) // 2)
            parts.append(rng.choice([passage, passage[cut:], passage[: cut + 20], "".join(rng.choices("abcdeé \n", k=rng.randint(1, 40)))]))
        texts.append("".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for length, seed in ((20, 10), (30, 8)):
        found = {r["doc_id"]: (r["n_bytes"], tuple((s["start"], s["end"]) for s in r["spans"]), bytes(r["kept"])) for r in remove_repeats(docs, length, seed).collect()}
        assert [found[i] for i in range(len(texts))] == plain_removal(texts, length)


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    docs = odd_docs()
    texts = [r["text"] for r in docs.collect()]
    rows = remove_repeats(docs).collect()
    assert Counter((r["n_bytes"], len(bytes(r["kept"]))) for r in rows) == Counter((len((t or "").encode()), 0 if len(t or "") > 1000 else len((t or "").encode())) for t in texts)
    assert remove_repeats(no_docs).count() == 0
