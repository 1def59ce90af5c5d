"""Personal data replaced by surrogates.

Found entities are replaced by invented ones of the same type and format: a phone number
keeps its country code and punctuation, an address its shape, a name its title, gender and
script, a card number a right check digit.

Each entity has an identity that doesn't depend on how it is written: the digits of a number,
the given and the family name of a person. What is drawn depends on a key and on the identity
alone, so "Mrs. Anna Weber", "Mrs. Weber" and a later "Anna Weber" stay one person, and a
number stays one number, in every document. Two identities never get the same draw, and
none gets another's real value: a dictionary of all identities is checked for such
collisions, and the later one draws again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.llm.storage import read_table, written

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
PHONE = r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
CARD = r"(?<![0-9A-Za-z])[3-6][0-9]{3}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{3,4}(?![0-9A-Za-z])"
ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"
#: Titles that make the next one or two capitalised words a name, by the gender they state.
TITLES = {
    "f": ("Mrs.", "Ms.", "Frau", "Madame", "Mme", "Señora", "Sra.", "Госпожа"),
    "m": ("Mr.", "Herr", "Monsieur", "M.", "Señor", "Sr.", "Господин"),
}
#: Given names of the surrogates, by gender and script.
GIVEN = {
    "f": {"latin": ("Ada", "Clara", "Elena", "Greta", "Ida", "Lena", "Marta", "Nora"), "cyrillic": ("Анна", "Вера", "Дарья", "Елена", "Зоя", "Мария", "Нина", "Ольга")},
    "m": {"latin": ("Adam", "Bruno", "David", "Emil", "Hugo", "Leon", "Oscar", "Victor"), "cyrillic": ("Борис", "Виктор", "Глеб", "Иван", "Лев", "Максим", "Олег", "Пётр")},
}
#: Syllables of surrogate family names.
SYLLABLES = {
    "latin": ("ba", "den", "fi", "gor", "hal", "ki", "lan", "mer", "no", "pel", "ro", "sen", "ti", "ul", "ver", "win"),
    "cyrillic": ("ба", "вер", "го", "дан", "ел", "жи", "ко", "лан", "мир", "но", "пе", "рин", "со", "тал", "ус", "шин"),
}
NAME = (
    r"(?<![\p{L}])(?:" + "|".join(t.replace(".", r"\.") for ts in TITLES.values() for t in ts)
    + r")\x20\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?"
)
#: Country codes of phone numbers, with the plus sign.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: First characters of all entities but e-mail addresses: few characters of a text, so one look rules out the others.
STARTS = "[+0-9" + "".join(sorted({t[0] for ts in TITLES.values() for t in ts})) + "]"
#: All entities but e-mail addresses.
NO_EMAIL = f"(?={STARTS})(?:" + "|".join((PHONE, CARD, ADDRESS, NAME)) + ")"


def entity_pattern(text: Column) -> Column:
    """The pattern that finds the entities of ``text``.

    E-mail addresses may start at any word, so they are only sought in a text with an "@".
    Numbers of this text with a wrong check digit are no cards. The pattern passes over them
    instead of matching them, as a card or an address may start within: four digits before a
    card look like its first ones.
    """
    numbers = F.regexp_extract_all(text, F.lit(f"(?=[3-6])(?=({CARD}))"), F.lit(1))
    wrong = F.array_distinct(F.filter(numbers, lambda n: ~F.call_function("luhn_check", _digits(n))))
    before, after = NO_EMAIL.split(CARD)
    passing = F.concat(F.lit(before + "(?!(?:"), F.array_join(wrong, "|"), F.lit(")(?![0-9A-Za-z]))" + CARD + after))
    email = F.when(text.contains("@"), EMAIL + "|").otherwise("")
    return F.concat(email, F.when(F.size(wrong) > 0, passing).otherwise(F.lit(NO_EMAIL)))


def _digits(number: Column) -> Column:
    """A phone or card number without its punctuation."""
    return F.translate(number, " -.()", "")


def _byte(seed: Column, i: Column) -> Column:
    """The ``i``-th byte of the hexadecimal digest ``seed``, starting over at its end."""
    return F.conv(F.substr(seed, F.pmod(i, F.lit(32)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _same_format(value: Column, seed: Column, keep: Column) -> Column:
    """``value`` from character ``keep`` on with digits and letters drawn anew, each in its class."""
    lower, upper = F.lit("abcdefghijklmnopqrstuvwxyz"), F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ")

    def drawn(c: Column, i: Column) -> Column:
        n = _byte(seed, i)
        return (
            F.when(i < keep, c)
            .when(c.rlike("[0-9]"), F.pmod(n, F.lit(10)).cast("string"))
            .when(c.rlike("[a-z]"), F.substr(lower, F.pmod(n, F.lit(26)) + 1, F.lit(1)))
            .when(c.rlike("[A-Z]"), F.substr(upper, F.pmod(n, F.lit(26)) + 1, F.lit(1)))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), drawn), "")


def _card(digits: Column, seed: Column) -> Column:
    """As many digits, with the same first one and a right check digit."""
    drawn = _same_format(F.substr(digits, F.lit(1), F.length(digits) - 1), seed, F.lit(1))
    right = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(drawn, d)))
    return F.concat(drawn, F.get(right, F.lit(0)))


def identities(value: Column) -> Column:
    """What an entity is, however it is written: one text, or of a name ``family ...`` and ``f ...`` or ``m ...``."""
    words = F.split(value, " ")
    gender = F.when(F.get(words, F.lit(0)).isin(*TITLES["f"]), "f").otherwise("m")
    family = F.concat(F.lit("family "), F.element_at(words, -1))
    number = value.rlike(r"^\+|^[0-9]+(?!\.|[0-9])")
    return (
        F.when(value.contains("@"), F.array(value))
        .when(number, F.array(_digits(value)))
        .when(value.rlike("^[0-9]"), F.array(value))
        .when(F.size(words) > 2, F.array(family, F.concat_ws(" ", gender, F.get(words, F.lit(1)))))
        .otherwise(F.array(family))
    )


def draw(identity: Column, key: str, attempt: Column) -> Column:
    """The identity that takes the place of ``identity`` at its ``attempt``-th draw.

    Digits and letters are drawn within their class. A phone number keeps its country code,
    a card its first digit, and an e-mail address its top domain; octets are drawn whole.
    """
    seed = F.sha2(F.concat_ws("\u0000", F.lit(key), attempt.cast("string"), identity), 256)
    octets = F.array_join(F.transform(F.array(*map(F.lit, range(4))), lambda i: (F.pmod(_byte(seed, i), F.lit(254)) + 1).cast("string")), ".")
    top = F.regexp_extract(identity, r"\.[A-Za-z0-9-]+$", 0)
    email = F.concat(_same_format(F.substr(identity, F.lit(1), F.length(identity) - F.length(top)), seed, F.lit(0)), top)
    cyrillic = identity.rlike(r"\p{IsCyrillic}")

    def pick(options: dict[str, tuple[str, ...]], i: Column) -> Column:
        at = F.pmod(_byte(seed, i), F.lit(len(options["latin"])))
        return F.when(cyrillic, F.get(F.array(*map(F.lit, options["cyrillic"])), at)).otherwise(F.get(F.array(*map(F.lit, options["latin"])), at))

    def given(gender: str) -> Column:
        return F.concat(F.lit(f"{gender} "), F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: pick(GIVEN[gender], i)), "-"))

    family = F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), attempt + 3), lambda i: pick(SYLLABLES, i)), ""))
    return (
        F.when(identity.contains("@"), email)
        .when(identity.startswith("+"), _same_format(identity, seed, F.length(F.regexp_extract(identity, COUNTRY, 0))))
        .when(identity.contains("."), octets)
        .when(identity.rlike("^[0-9]"), _card(identity, seed))
        .when(identity.startswith("family "), F.concat(F.lit("family "), family))
        .when(identity.startswith("f "), given("f"))
        .otherwise(given("m"))
    )


def surrogate(value: Column, drawn: Column) -> Column:
    """The replacement of the entity ``value``, written with what was ``drawn`` for its identities."""
    first = F.get(drawn, F.lit(0))

    def digit(c: Column, i: Column) -> Column:
        return F.when(c.rlike("[ .()-]"), c).otherwise(F.substr(first, F.length(_digits(F.substr(value, F.lit(1), i + 1))), F.lit(1)))

    formatted = F.array_join(F.transform(F.split(value, ""), digit), "")
    names = F.transform(F.reverse(drawn), lambda n: F.substring_index(n, " ", -1))
    return (
        F.when(first.contains("@"), first)
        .when(first.startswith("+") | first.rlike("^[0-9]+$"), formatted)
        .when(first.rlike("^[0-9]"), first)
        .otherwise(F.concat_ws(" ", F.substring_index(value, " ", 1), F.array_join(names, " ")))
    )


def full_names(found: Column) -> Column:
    """The persons among the entities of a text that have a title, a given and a family name."""
    return F.array_distinct(F.filter(found, lambda m: ~m.rlike("[0-9@]") & (F.size(F.split(m, " ")) > 2)))


def mention_pattern(persons: Column) -> Column:
    """What to add to a pattern to find these persons where their title is missing."""
    names = F.array_join(F.transform(persons, lambda p: F.substring_index(p, " ", -2)), "|")
    return F.concat(F.lit(r"|(?<![\p{L}])(?:"), names, F.lit(r")(?![\p{L}])"))


def redrawn_identities(known: DataFrame, key: str) -> DataFrame | None:
    """Identities (column ``value``) whose first draw collides, with the ``attempt`` that doesn't.

    A draw collides if it is a real identity or another one's draw; of the identities that
    share one, the least value at the lowest attempt keeps it. Returns None if there are none.
    """
    drawn = written(
        known.distinct().select("value", F.lit(0).alias("attempt")).withColumn("new", draw(F.col("value"), key, F.col("attempt"))),
        "surrogates",
    )
    start = drawn
    redrawn = None
    while True:
        taken = drawn.select("new", F.struct("attempt", "value").alias("by")).unionByName(
            drawn.select(F.col("value").alias("new"), F.struct(F.lit(-1).alias("attempt"), F.lit("").alias("value")).alias("by"))
        )
        keepers = taken.groupBy("new").agg(F.min("by").alias("by"), F.count(F.lit(1)).alias("n")).where("n > 1")
        again = written(
            drawn.join(keepers, "new").where((F.col("by.attempt") != F.col("attempt")) | (F.col("by.value") != F.col("value"))).select("value", F.col("attempt") + 1),
            "surrogates_again",
        ).toDF("value", "attempt")
        if again.isEmpty():
            return redrawn
        fresh = again.withColumn("new", draw(F.col("value"), key, F.col("attempt")))
        earlier = fresh if redrawn is None else fresh.unionByName(redrawn.join(again, "value", "left_anti"))
        redrawn = written(earlier, "surrogates_redrawn")
        drawn = start.join(redrawn, "value", "left_anti").unionByName(redrawn)


def replaced(docs: DataFrame, key: str) -> DataFrame:
    """Each row of ``docs`` as ``doc``, its text replaced, and the entities ``found`` in it."""
    found = F.regexp_extract_all("text", entity_pattern(F.col("text")), F.lit(0))
    known = docs.select(F.explode(found).alias("entity")).distinct().select(F.explode(identities(F.col("entity"))).alias("value"))
    redrawn = redrawn_identities(known, key)
    attempts = F.lit(None).cast("map<string,int>")
    held = docs.select(F.struct("*").alias("doc"))
    if redrawn is not None:
        own = F.array_distinct(F.flatten(F.transform(found, identities)))
        ids = written(
            docs.select(F.sha2("text", 256).alias("of"), F.explode(own).alias("value")).join(redrawn, "value")
            .groupBy("of").agg(F.map_from_entries(F.collect_set(F.struct("value", "attempt"))).alias("attempts")),
            "surrogates_of_texts",
        )
        held = held.join(ids, F.sha2("doc.text", 256) == F.col("of"), "left")
        attempts = F.col("attempts")
    text = F.col("doc.text")
    sought = held.select("doc", attempts.alias("attempts"), entity_pattern(text).alias("pattern"))
    titled = sought.select("*", F.regexp_extract_all(text, F.col("pattern"), F.lit(0)).alias("titled"))
    persons = titled.select("*", full_names(F.col("titled")).alias("persons"))
    named = F.size("persons") > 0
    wider = persons.withColumn("pattern", F.when(named, F.concat("pattern", mention_pattern(F.col("persons")))).otherwise(F.col("pattern")))
    matched = wider.select("*", F.when(named, F.regexp_extract_all(text, F.col("pattern"), F.lit(0))).otherwise(F.col("titled")).alias("found"))
    between = matched.select("*", F.when(F.size("found") > 0, F.split(text, F.col("pattern"), -1)).alias("gaps"))

    def whole(mention: Column) -> Column:
        return F.coalesce(F.get(F.filter("persons", lambda p: F.substring_index(p, " ", -2) == mention), F.lit(0)), mention)

    def drawn(entity: Column) -> Column:
        return F.transform(identities(entity), lambda i: draw(i, key, F.coalesce(F.col("attempts")[i], F.lit(0))))

    # Columns of their own, as a lambda works out an expression anew wherever it names it.
    entities = between.select("*", F.transform("found", whole).alias("entities"))
    draws = entities.select("*", F.transform("entities", drawn).alias("drawn"))

    def new(entity: Column, i: Column) -> Column:
        written_out = surrogate(entity, F.get("drawn", i))
        return F.when(entity == F.get("found", i), written_out).otherwise(F.substring_index(written_out, " ", -2))

    pieces = F.zip_with("gaps", F.transform("entities", new), lambda g, n: F.concat(g, F.coalesce(n, F.lit(""))))
    new_text = F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(text)
    return draws.select(F.col("doc").withField("text", new_text).alias("doc"), "found")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by surrogates.

    All columns stay, whatever their names; a null or empty text stays as it is. Repeated
    rows are replaced alike, and an empty table gives an empty table. Documents only move
    between executors if some identity had to draw again.
    """
    return replaced(docs, key).select("doc.*")


def documents_with_surrogates(spark: SparkSession, sf_dir: str, key: str = "surrogates") -> DataFrame:
    """Every document with its personal data replaced, and the number of entities found."""
    found = replaced(read_table(spark, sf_dir, "documents"), key)
    return found.select("doc.doc_id", "doc.text", F.when(F.col("doc.text").isNull(), 0).otherwise(F.size("found")).alias("n_entities"))
