import re

from pyspark.sql import functions as F

from ridership.llm import surrogates
from ridership.llm.surrogates import replace_personal_data

# Personal data below is made up for these tests.
TEXTS = [
    "Write to jo.doe12@mail5.example.com or call +1 (625) 555-7196, not 78.118.65.158.",
    "Mrs. Anna Weber paid with 4405240589021364; Herr Schmidt didn't. Version 2.0, 1999.",
    "jo.doe12@mail5.example.com",
    "Госпожа Анна Петрова и Señor Luis García",
]


def test_surrogates_keep_type_and_format_and_hide_the_value(odd_docs):
    docs = odd_docs(*TEXTS)
    out = replace_personal_data(docs, "k")
    assert out.columns == docs.columns
    new = {r["doc_id"]: r["text"] for r in out.collect()}
    a, b, c, d = (new[1000 + i] for i in range(4))
    m = re.fullmatch(r"Write to ([a-z]{2}\.[a-z]{3}\d\d@[a-z]{4}\d\.[a-z]{7}\.com) or call (\+1 \(\d{3}\) \d{3}-\d{4}), not (\d+(?:\.\d+){3})\.", a)
    assert m and c == m[1]
    assert not any(v in a for v in ("jo.doe12", "555-7196", "78.118.65.158"))
    given = "|".join(surrogates.GIVEN["f"]["latin"])
    assert re.fullmatch(rf"Mrs\. (?:{given}) [A-Z][a-z]+ paid with 4\d{{15}}; Herr [A-Z][a-z]+ didn't\. Version 2\.0, 1999\.", b)
    assert "4405240589021364" not in b and "Weber" not in b
    assert re.fullmatch(rf"Госпожа (?:{'|'.join(surrogates.GIVEN['f']['cyrillic'])}) [А-Я][а-я]+ и Señor (?:{'|'.join(surrogates.GIVEN['m']['latin'])}) [A-Z][a-z]+", d)


def is_card(number):
    digits = [int(c) for c in reversed(re.sub("[ -]", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_only_numbers_with_a_right_check_digit_are_cards(spark):
    """Numbers are made up; the second and third text have a card and an address behind digits that look like a card's."""
    texts = ["Order 4405240589021365 and 4405-2405-8902-1365.", "Row 3112 4111 1111 1111 1111 end", "Row 3782 8224 6310 192.168.1.17 end"]
    texts += [f"Card {n}" for n in ("4111-1111-1111-1111", "5555555555554444", "3782 8224 6310 005", "6011111111111117")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r["text"] for r in replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    assert new[0] == texts[0]
    card = re.fullmatch(r"Row 3112 (4\d{3}(?: \d{4}){3}) end", new[1])
    assert card and card[1] != "4111 1111 1111 1111" and is_card(card[1])
    assert re.fullmatch(r"Row 3782 8224 6310 \d+(?:\.\d+){3} end", new[2]) and "192.168.1.17" not in new[2]
    for old, text in zip(texts[3:], new[3:], strict=True):
        assert text != old and is_card(text[5:])
        assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", old) and text[5] == old[5]


def test_search_skips_what_no_entity_starts_with_and_finds_all_kinds(odd_docs):
    """Made-up entities of every kind, also right behind and before other characters."""
    names = [f"{title} {name}" for titles in surrogates.TITLES.values() for title in titles for name in ("Anna Weber", "Петрова")]
    found = [*names, "+1 (625) 555-7196", "4405240589021364", "78.118.65.158", "9.9.9.9", "%a@b.c", "Mr.@b.c", "+49@b.c"]
    docs = odd_docs(*TEXTS, *found, *(f"{a}{e}{b}" for e in found for a, b in (("x", "."), ("1", "1"), ("é", " "), (" +", "@"), ("\n.", "-"))))
    pattern = surrogates.entity_pattern(F.col("text"))
    every = "|".join((surrogates.EMAIL, surrogates.PHONE, surrogates.CARD, surrogates.ADDRESS, surrogates.NAME))
    kinds = F.regexp_extract_all("text", F.lit(every), F.lit(0))
    rows = docs.select("text", pattern.alias("pattern"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"), kinds.alias("expected")).collect()
    assert all(r["found"] == r["expected"] for r in rows)
    assert {r["text"] for r in rows if r["found"] == [r["text"]]} >= set(found)
    assert all(r["pattern"].startswith(surrogates.EMAIL) == ("@" in r["text"]) for r in rows if r["text"] is not None)


def test_texts_without_personal_data_stay(odd_docs):
    docs = odd_docs()
    before = sorted(docs.select("doc_id", "text").collect(), key=str)
    assert sorted(replace_personal_data(docs, "k").select("doc_id", "text").collect(), key=str) == before


def test_colliding_draws_are_drawn_again(spark):
    """Addresses of one letter have 26 surrogates, so 12 of them collide on the first draw."""
    values = [f"{c}@1.com" for c in "abcdefghijkl"]
    docs = spark.createDataFrame([(i, f"{v} {v}") for i, v in enumerate(values)], "doc_id long, text string")
    assert surrogates.redrawn_identities(docs.select(F.split("text", " ")[0].alias("value")), "k") is not None
    texts = [r["text"].split(" ") for r in replace_personal_data(docs, "k").collect()]
    assert all(a == b for a, b in texts)
    assert len({a for a, _ in texts}) == len(values)
    assert not {a for a, _ in texts} & set(values)


def test_mentions_of_one_entity_stay_one(spark):
    """Made-up persons and numbers, each written in several ways and in two documents."""
    first = "Mrs. Anna Weber met Mrs. Weber's son. Anna Weber called +49 30 1234-5678; Mrs. Eva Weber called +493012345678."
    second = "Mrs. Anna Weber, +49 (30) 1234 5678, card 4111 1111 1111 1111 or 4111111111111111. Anna stayed."
    docs = spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")
    a, b = (r["text"] for r in replace_personal_data(docs, "k").orderBy("doc_id").collect())
    name = r"(\w+(?:-\w+)*)"
    m = re.fullmatch(rf"Mrs\. {name} (\w+) met Mrs\. (\w+)'s son\. {name} (\w+) called (\+49 \d\d \d{{4}}-\d{{4}}); Mrs\. {name} (\w+) called (\+49\d{{10}})\.", a)
    assert m and m[2] == m[3] == m[5] == m[8] != "Weber"
    assert m[1] == m[4] != m[7]
    assert re.sub("[ -]", "", m[6]) == m[9] != "+493012345678"
    n = re.fullmatch(rf"Mrs\. {name} (\w+), (\+49 \(\d\d\) \d{{4}} \d{{4}}), card (\d{{4}} \d{{4}} \d{{4}} \d{{4}}) or (\d{{16}})\. Anna stayed\.", b)
    assert n and (n[1], n[2]) == (m[1], m[2]) and re.sub("[ ()]", "", n[3]) == m[9]
    assert n[4].replace(" ", "") == n[5] != "4111111111111111" and is_card(n[5])


def test_surrogates_are_drawn_in_one_step(odd_docs):
    """The step that puts them into the text only formats them; a draw there would be repeated for each character."""
    plan = surrogates.replaced(odd_docs(*TEXTS), "k")._jdf.queryExecution().optimizedPlan().toString().split("\n")
    assert [i for i, step in enumerate(plan) if "sha2(" in step] == [1]


def test_no_rows(no_docs):
    assert replace_personal_data(no_docs, "k").count() == 0
