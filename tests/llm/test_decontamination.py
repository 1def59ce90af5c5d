import re

import pyarrow as pa

from ridership.llm.decontamination import Segment, find_contaminated, passage_windows

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PASSAGE = "Why does the old Lighthouse keeper étude count twelve grey gulls before the morning ferry leaves?"
ITEMS = [("b", PASSAGE), ("a", "Short answer: forty-two"), ("a", "again and again and again and again and again and again"),
         ("c", None), (None, "the cat sat on the mat"), ("d", " ?! "), ("10", PASSAGE.upper())]
TEXTS = [
    f"Before. {PASSAGE} After.",
    "x " + " ".join(PASSAGE.split()[2:12]) + " y " + " ".join(PASSAGE.split()[:9]),
    "SHORT ANSWER -- FORTY TWO, short answer forty",
    "again and " * 20,
    "why does the old lighthouse keeper étude",
]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_hits(text, items=ITEMS):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        passage = words(item)
        size = min(10, len(passage))
        if name is None or not size:
            continue
        windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(name)
    return len(doc), len(hit), sorted(found)


def test_hits_equal_a_plain_search(spark, odd_docs, monkeypatch):
    docs = odd_docs(*TEXTS)
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    expected = sorted(((r["doc_id"], *plain_hits(r["text"])) for r in docs.collect()), key=str)
    assert sorted(map(tuple, find_contaminated(docs, benchmark).collect()), key=str) == expected
    monkeypatch.setattr("ridership.llm.decontamination.BLOCK_ITEMS", 2)
    assert sorted(map(tuple, find_contaminated(docs, benchmark).collect()), key=str) == expected


def test_slop_finds_words_near_their_places(spark):
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "one two x three four five"), (3, "five one two three"), (4, "one two three x x x four five")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    found = {r["doc_id"] for r in find_contaminated(docs, benchmark, slop=1).where("n_hit > 0").collect()}
    assert found == {1, 2}


def test_slop_marks_the_words_that_matched():
    segment = Segment.of(pa.array(["w", "one two x three four", "one two three four"]))
    window = passage_windows([("a", "one two three four")])[4][0]
    found = {tuple(map(int, places)) for _, rows in segment.find(window, slop=1) for places in rows}
    assert found == {(1, 2, 4, 5), (6, 7, 8, 9)}


def test_no_rows(no_docs, odd_docs, spark):
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert find_contaminated(no_docs, nothing).count() == 0
    assert find_contaminated(odd_docs(), nothing).where("n_hit > 0 or size(items) > 0").count() == 0
