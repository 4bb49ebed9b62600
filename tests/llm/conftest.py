import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up rows with what real tables also hold: nulls, blank texts, repeated rows,
# and words of one letter or of many thousand.
ODD = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \t\n", None, "a", 3), (4, "One", "en", None, 3),
       (5, "One", "en", "b", 3), (5, "One", "en", "b", 3), (6, "123 !? 456", "en", "b", 10),
       (None, "no id here", "en", "b", 10), (7, "x" * 50_000, "en", "a", 50_000), (8, "é ß 你好 the", "de", "a", 10)]


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
