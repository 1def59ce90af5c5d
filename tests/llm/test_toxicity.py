import random

import pyarrow as pa
from pyspark.sql import functions as F

from ridership.llm.toxicity import features, fit_toxicity, held_out, score_documents, within_total


def test_held_out_accuracy(spark):
    """Documents with one of three made-up slurs, or a pair of words harmless on their own."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    rows = []
    for i in range(1500):
        text = rng.choices(words, k=rng.randint(20, 60))
        toxic = i % 5 == 0
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["Zorkle", "blarg", "fnoodle", f"{words[0]} {words[1]}"]))
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = score_documents(docs, fit_toxicity(docs.drop("toxic"), docs)).join(docs, "doc_id").where(held_out(F.col("doc_id")))
    result = scores.selectExpr("score >= 0.7 said", "toxic = 1 is").collect()
    assert sum(r["said"] == r["is"] for r in result) >= 0.95 * len(result)


def test_features_are_words_pairs_and_skips():
    found, at = features(pa.array(["One two, three", None, "", "one", "THREE two"]))
    rows = [set(found[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    assert [len(r) for r in rows] == [6, 0, 0, 1, 3]
    assert rows[3] < rows[0] and len(rows[4] & rows[0]) == 2


def test_features_come_sorted_and_once_a_text():
    """Repeated words, pairs and whole texts, among empty and null ones."""
    texts = ["a b a b a b c", None, "a b a b a b c", "", " ", "c c c c", "b"]
    found, at = features(pa.array(texts))
    rows = [found[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]
    assert rows == [sorted(set(r)) for r in rows]
    assert [len(r) for r in rows] == [9, 0, 9, 0, 0, 3, 1] and rows[0] == rows[2]
    for empty in ([], [None], [""]):
        found, at = features(pa.array(empty, pa.string()))
        assert len(found) == 0 and at.tolist() == [0] * (len(empty) + 1)


def test_the_longest_texts_are_left_out_beyond_the_limit(spark):
    rows = spark.createDataFrame([(n, list(range(n))) for n in (0, 2, 2, 3, 9)], "n int, found array<int>")
    kept = {limit: sorted(r["n"] for r in within_total(rows, "found", limit).collect()) for limit in (1, 4, 8, 16)}
    assert kept == {1: [0], 4: [0, 2, 2], 8: [0, 2, 2, 3], 16: [0, 2, 2, 3, 9]}


def test_odd_rows_and_no_rows(odd_docs, no_docs, spark):
    docs = odd_docs()
    labels = spark.createDataFrame([(4, None), (None, 1)], "doc_id long, toxic int")
    scores = [r["score"] for r in score_documents(docs, fit_toxicity(docs, labels)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert score_documents(no_docs, fit_toxicity(no_docs, labels)).count() == 0
