"""Small documents that every text operator must take: nulls, blanks, repeats and clashing columns."""

import pytest

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "size int, shard string, value string, key string, kept string, words string"
)


def odd_rows(texts=()):
    """The given texts as rows with ids from 1000 on, among null, empty, repeated and long ones."""
    plain = "The cat sat on the mat and looked at the quiet rain outside.\nIt was late."
    cases = [(1, None), (2, ""), (3, " \n\t "), (4, plain), (5, plain), (5, plain), (None, plain), (None, None),
             (6, "Grüße 😀 naïve café Москва"), (7, "word " * 30_000), (8, "x" * 50_000)]
    cases += [(1000 + i, t) for i, t in enumerate(texts)]
    return [(i, t, None, "s", None, 1, "a", "b", "c", "d", None) for i, t in cases]


@pytest.fixture()
def odd_docs(spark):
    def make(*texts):
        return spark.createDataFrame(odd_rows(texts), SCHEMA)

    return make


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
