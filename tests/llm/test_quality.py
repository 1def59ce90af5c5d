import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridership.llm.quality_forest import COUNTS, fit_forest, judge_documents, keep_good, statistics

TEXTS = [
    "a b c d e f g h " * 4 + "\nunique line\nunique line\n\n\nother *** $$ é",
    "one two three four five six seven eight nine\nx\none two three four five six seven eight ten\nx\nx ",
    "\x0b tab\tsplit\x0cform ß😀 #*$%&|<> \r\n\r\n",
]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_count(odd_docs):
    texts = [r["text"] for r in odd_docs(*TEXTS).collect()]
    assert [tuple(c) for c in statistics(pa.array(texts))[0]] == [plain_counts(t) for t in texts]


def corpus(n, seed):
    """Prose, and prose with symbols stuck to its words, made up for these tests."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]
    prose = [" ".join(rng.choices(words, k=rng.randint(40, 200))).capitalize() for _ in range(n)]
    return [(i, t.replace(" ", "*** ") if i % 10 == 0 else t) for i, t in enumerate(prose)]


def test_forest_rejects_unseen_anomalies(spark):
    docs = spark.createDataFrame(corpus(1200, 1), "doc_id long, text string")
    labels = docs.where("doc_id < 800").selectExpr("doc_id", "int(doc_id % 10 != 0) quality")
    forest = fit_forest(docs, labels)
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(docs, forest).collect()}
    unseen = range(800, 1200)
    assert sum(kept[i] == (i % 10 != 0) for i in unseen) >= 0.98 * len(unseen)


def stuttered(rng, words):
    """Each word five to seven times in a row, which repeats no passage of eight words."""
    return " ".join(" ".join([w] * rng.randint(5, 7)) for w in rng.sample(words, 15))


def with_repeated_lines(rng, words):
    """Short lines that return between new ones, far apart, made up for these tests."""
    lines = [" ".join(rng.sample(words, 5)) for _ in range(60)]
    return "\n".join(x for i, line in enumerate(lines) for x in (line, lines[i % 30]))


@pytest.mark.parametrize("junk", [stuttered, with_repeated_lines])
def test_forest_rejects_repeated_words_and_lines(spark, junk):
    """Texts are made up: prose of the same lengths, and one text in ten of junk."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(4, 8))) for _ in range(3000)]

    def prose():
        return "\n".join(" ".join(rng.choices(words, k=5)) for _ in range(rng.randint(15, 130)))

    rows = [(i, prose() if i % 10 else junk(rng, words)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    forest = fit_forest(docs, docs.where("doc_id < 800").selectExpr("doc_id", "int(doc_id % 10 != 0) quality"))
    judged = {r["doc_id"]: r for r in judge_documents(docs, forest).collect()}
    assert not any(r["base_failed"] for r in judged.values())
    unseen = range(800, 1200)
    assert sum(judged[i]["kept"] == (i % 10 != 0) for i in unseen) >= 0.98 * len(unseen)


def test_forest_learns_from_every_labelled_document(spark):
    """Also from the few bad ones among many, whatever the order of ids or of their hashes."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(500)]
    rows = [(i, " ".join(rng.choices(words, k=30))) for i in range(7000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    place = Window.orderBy(F.desc(F.shiftrightunsigned(F.xxhash64("doc_id"), 1)))
    last = docs.withColumn("bad", F.row_number().over(place) <= 300)
    # Symbols stuck to the words of bad texts are made up for this test.
    docs = last.select("doc_id", F.when(F.col("bad"), F.replace("text", F.lit(" "), F.lit("*** "))).otherwise(F.col("text")).alias("text"), "bad")
    forest = fit_forest(docs, docs.selectExpr("doc_id", "int(not bad) quality"))
    wrong = judge_documents(docs, forest).join(docs, "doc_id").where("kept = bad").count()
    assert wrong <= 10


def test_odd_rows_and_no_rows(odd_docs, no_docs, spark):
    docs = odd_docs()
    labels = spark.createDataFrame([(4, None), (None, 1)], "doc_id long, quality int")
    forest = fit_forest(docs, labels)
    rows = judge_documents(docs, forest).collect()
    assert len(rows) == docs.count() and set(COUNTS) < set(rows[0].asDict())
    assert all(r["kept"] is (not r["base_failed"]) for r in rows)
    assert keep_good(docs, forest).schema == docs.schema
    assert judge_documents(no_docs, fit_forest(no_docs, labels)).count() == 0
